"""Test CSV file ingestion against a reference implementation built on Python's `csv` module."""

import csv
import io
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.shops import csv_bytes, make_dataframe, write_shop
from tests.support import assert_same_rows, data_dir, sql_pandas, sql_rows
from tillscope import Shop
from tillscope.functions.dates import parse_export_time
from tillscope.functions.delimited import decode_utf8
from tillscope.incremental.ingest import OrderIngest
from tillscope.plans.customers.jobs import address_book_read
from tillscope.plans.orders import jobs
from tillscope.sources.deliveries import (
    ADDRESS_BOOK_HEADERS,
    EXPORT_HEADERS,
    read_records,
)
from tillscope.sources.schemas import EXPORT_COLUMNS, EXPORT_FIELDS, LONG, MONEY, TEXT
from tillscope.sources.tables import write_table

TIME_FORMATS = (
    "%Y-%m-%d %H:%M:%S %z",
    "%Y-%m-%d %H:%M:%S",
    "%m/%d/%Y %H:%M",
    "%m/%d/%Y",
)


def parse_csv_file(content: bytes, encoding: str) -> tuple[list[str], list[list[str]]]:
    records = [
        record
        for record in csv.reader(io.StringIO(content.decode(encoding), newline=""))
        if record
    ]
    return (records[0], records[1:]) if records else ([], [])


def reference_parse_value(text: str, data_type):
    if data_type == TEXT:
        return text or None
    if data_type == LONG:
        return int(text) if re.fullmatch(r"-?[0-9]{1,18}", text) else None
    if data_type == MONEY:
        return (
            Decimal(text)
            if re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", text)
            else None
        )
    for time_format in TIME_FORMATS:
        try:
            return datetime.strptime(text, time_format).replace(tzinfo=None)
        except ValueError:
            continue
    return None


def reference_read_exports(folder: str) -> tuple[list[tuple], list[tuple]]:
    """Parse a folder's export files and return the typed rows and one audit row per file."""
    rows, audit, first_id_by_content = [], [], {}
    for file_id, file_name, content in sql_rows(
        folder, "SELECT * FROM export_files ORDER BY file_id"
    ):
        header, records = parse_csv_file(content, "utf-8-sig")
        if first_id_by_content.setdefault(content, file_id) != file_id:
            audit.append(
                (file_id, file_name, "duplicate", first_id_by_content[content], 0, 0, 0)
            )
        elif set(EXPORT_HEADERS) - set(header):
            audit.append((file_id, file_name, "missing_columns", None, 0, 0, 0))
        else:
            valid_records = [
                (record_no, record)
                for record_no, record in enumerate(records, 1)
                if len(record) == len(header)
            ]
            parse_error_count = 0
            for record_no, record in valid_records:
                raw_values = [
                    record[header.index(column_name)] for column_name in EXPORT_HEADERS
                ]
                values = [
                    reference_parse_value(text, data_type)
                    for text, (_, _, data_type) in zip(raw_values, EXPORT_FIELDS)
                ]
                parse_error_count += sum(
                    text != "" and value is None
                    for text, value in zip(raw_values, values)
                )
                rows.append((file_id, record_no, *values))
            audit.append(
                (
                    file_id,
                    file_name,
                    "loaded",
                    None,
                    len(valid_records),
                    len(records) - len(valid_records),
                    parse_error_count,
                )
            )
    return rows, audit


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.01")


def test_ingest_audit_and_quarantine_match_reference(spark, folder, tmp_path):
    rows, audit = reference_read_exports(folder)
    assert_same_rows(jobs.order_export_ingest(spark, folder, str(tmp_path)), rows)
    assert_same_rows(jobs.export_file_audit(spark, folder), audit)
    rejections = Counter(status for _, _, status, *_ in audit if status != "loaded")
    rejections["wrong_field_count"] = sum(entry[5] for entry in audit)
    assert_same_rows(
        OrderIngest(spark, str(tmp_path)).quarantine().groupBy("reason").count(),
        rejections.items(),
    )


def extra_cells(folder: str) -> list[tuple]:
    files = {
        file_id: parse_csv_file(content, "utf-8-sig")
        for file_id, _, content in sql_rows(folder, "FROM export_files")
    }
    return [
        (
            file_id,
            record_no,
            order_id,
            column_name,
            records[record_no - 1][header.index(column_name)] or None,
        )
        for file_id, record_no, order_id, *_ in reference_read_exports(folder)[0]
        for header, records in [files[file_id]]
        for column_name in set(header) - {*EXPORT_HEADERS, ""}
    ]


def test_extra_fields_are_preserved(spark, folder):
    assert_same_rows(jobs.export_extra_fields(spark, folder), extra_cells(folder))


def test_extra_fields_are_resolved_by_name_under_schema_drift(spark, tmp_path):
    def make_export_file(file_id, leading_fields, trailing_fields):
        standard_fields = dict.fromkeys(EXPORT_HEADERS, "") | {"Name": f"#{file_id}"}
        header, values = zip(
            *leading_fields, *standard_fields.items(), *trailing_fields
        )
        return {
            "file_id": file_id,
            "file_name": "kiosk.csv",
            "file_bytes": csv_bytes([header, values], "utf-8-sig"),
        }

    special_char_column = 'a.b `"c",\n'
    first_file = make_export_file(
        1,
        [("Tags", "left"), ("", "nameless")],
        [("Tags", "right"), ("tags", ""), ("Name", "again")],
    )
    both_files_dir = write_shop(
        tmp_path / "both",
        export_files=[
            first_file,
            make_export_file(
                2, [], [(special_char_column, ' é\\"\r\n'), ("email", "x")]
            ),
        ],
    )
    jobs.export_extra_fields(
        spark, write_shop(tmp_path / "first", export_files=[first_file]), str(tmp_path)
    )
    assert_same_rows(
        jobs.export_extra_fields(spark, both_files_dir, str(tmp_path)),
        extra_cells(both_files_dir),
    )

    ingest = OrderIngest(spark, str(tmp_path))
    extra_values = [
        record[-2:]
        for record in sorted(ingest.orders("Tags", special_char_column).collect())
    ]
    assert extra_values == [("left", None), (None, ' é\\"\r\n')]
    assert_same_rows(ingest.extra_cells("tags"), [(1, 1, "#1", "tags", None)])
    assert_same_rows(
        write_table(ingest.extra_fields(), str(tmp_path / "as_json"), "csv"),
        ingest.extra_fields(),
    )


def test_transactions_from_files_match_transaction_master_in_file_order(
    spark, folder, tmp_path
):
    rows, _ = reference_read_exports(folder)
    reference_dir = write_shop(
        tmp_path,
        order_export=[dict(zip(EXPORT_COLUMNS, values)) for _, _, *values in rows],
        staff_rules=sql_pandas(folder, "SELECT * FROM staff_rules").to_dict("records"),
    )
    transactions = sql_rows(reference_dir, "SELECT * FROM transaction_master")
    expected = [
        (*rows[position - 1][:2], *values) for position, *values in transactions
    ]
    assert_same_rows(jobs.export_files_to_transactions(spark, folder), expected)


def test_address_books_match_reference(spark, folder):
    entry_counts = Counter()
    for (content,) in sql_rows(folder, "SELECT file_bytes FROM address_books"):
        header, records = parse_csv_file(content, "latin-1")
        valid_records = (
            dict(zip(header, record))
            for record in records
            if len(record) == len(header)
        )
        entry_counts.update(
            tuple(
                record.get(column_name) or None for column_name in ADDRESS_BOOK_HEADERS
            )
            for record in valid_records
        )
    assert_same_rows(
        address_book_read(spark, folder),
        [(*entry, count) for entry, count in entry_counts.items()],
    )


def test_ingest_is_idempotent_across_reruns_and_interruptions(
    spark, awkward_dir, tmp_path
):
    export_files = Shop(spark, awkward_dir).read("export_files")
    ingest = OrderIngest(spark, str(tmp_path))
    ingest.load(export_files.where(col("file_id") < 20))
    ingest.load(export_files)
    # Delete the last _SUCCESS marker to simulate the second load being interrupted just before it commits.
    max(tmp_path.glob("*/*/_SUCCESS")).unlink()
    ingest.load(export_files)
    ingest.load(export_files)
    ingest.load(export_files.withColumn("file_id", -1 - col("file_id")))
    assert_same_rows(ingest.orders(), reference_read_exports(awkward_dir)[0])


def parse_fields_with_spark(spark, content: bytes) -> list[list[str]]:
    export_files = make_dataframe(
        spark, "export_files", [{"file_id": 1, "file_bytes": content}]
    )
    records = read_records(
        export_files, decode_utf8(col("file_bytes")), {"A": "a", "B": "b"}
    )
    return [
        [record.a or "", record.b or ""]
        for record in sorted(records.where("fits").collect())
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a", \\\r\né\U0001f9f4', max_size=6), min_size=2, max_size=2),
        min_size=40,
    ),
    encoding=st.sampled_from(["utf-8", "utf-8-sig"]),
)
def test_arbitrary_text_round_trips_through_csv_quoting(spark, records, encoding):
    assert (
        parse_fields_with_spark(
            spark, csv_bytes([["A", "B"], *records], encoding, "\r\n")
        )
        == records
    )


def test_very_long_fields_are_not_truncated(spark):
    record = ['x"\n,' * 200_000, "y" * 1_000_000]
    assert parse_fields_with_spark(spark, csv_bytes([["A", "B"], record])) == [record]


def test_quote_inside_unquoted_field_is_literal(spark):
    assert parse_fields_with_spark(spark, b'"A",B\nHat 22",x\nHat 23",y') == [
        ['Hat 22"', "x"],
        ['Hat 23"', "y"],
    ]


def test_timestamps_are_parsed_without_timezone_conversion(spark):
    cases = [
        ("2023-03-10 22:30:11 -0500", datetime(2023, 3, 10, 22, 30, 11)),
        ("2023-03-12 02:30:00", datetime(2023, 3, 12, 2, 30)),
        ("3/1/2023 9:05", datetime(2023, 3, 1, 9, 5)),
        ("2/29/2024", datetime(2024, 2, 29)),
        *(
            (text, None)
            for text in [
                "2/29/2023",
                "2023-03-10",
                "2023-03-10 25:00:00",
                "3/1/23",
                "3/1/2023\n",
                None,
            ]
        ),
    ]
    input_df = spark.createDataFrame([case[:1] for case in cases], "text string")
    assert_same_rows(input_df.withColumn("time", parse_export_time(col("text"))), cases)
