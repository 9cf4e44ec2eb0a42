"""Input readers, table writers, and merge and append tables."""

import csv
import io
import itertools
import random
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from tests.shops import csv_bytes
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_result,
    get_query_plan,
    count_shuffled_rows,
)
from tillscope import Settings, Shop
from tillscope.scaling import scratch
from tillscope.settings import LATIN_1
from tillscope.sources.csv_files import (
    EncodingError,
    numbered,
    read_text_csv,
    read_typed_csv,
)
from tillscope.sources.deliveries import EXPORT_HEADERS
from tillscope.sources.inputs import SHEET_HEADERS, read_order_export
from tillscope.sources.partitioned import (
    AppendTable,
    MergeTable,
    partition_by_hash,
    partition_by_order,
)
from tillscope.sources.schemas import LONG, TEXT, MissingColumnsError, build_schema
from tillscope.sources.tables import MissingTableError, read_master_table, write_table


def test_csv_round_trip_is_lossless(spark, tmp_path):
    special_chars = '#",\\ \r\né'
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product(special_chars, repeat=length)
        ),
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, [text], [], timestamp, Decimal("-0.10"), 0.1 + 0.2, text)
        for text in texts
    ] + [(None,) * 6 + ("x",)]
    schema = "a string, `b.c` array<string>, d array<string>, e timestamp_ntz, f decimal(18,2), g double, h string"
    df = spark.createDataFrame(rows, schema)
    write_table(df, str(tmp_path), "csv")
    assert_same_rows(write_table(df, str(tmp_path), "csv"), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_latin1_csv(spark, tmp_path, line_end):
    records = [["note", "name", "orders"], ["", "Zoë,\r\nÅsa\n", 2]]
    (tmp_path / "saved.csv").write_bytes(csv_bytes(records, "latin-1", line_end))
    df = read_typed_csv(
        spark,
        str(tmp_path),
        build_schema(orders=LONG, name=TEXT),
        Settings(csv_encoding=LATIN_1),
    )
    assert_same_rows(df, [(2, "Zoë,\r\nÅsa\n")])


def test_latin1_sheet_preserves_accents_and_is_rejected_as_utf8(spark, tmp_path):
    records = [["Event Name", "Product SKU"], ["Été", 'é"'], ["Àté", " A\\"]]
    (tmp_path / "promo_products.csv").write_bytes(csv_bytes(records, "latin-1", "\r\n"))
    assert_same_rows(
        Shop(spark, str(tmp_path), Settings(csv_encoding=LATIN_1)).promo_products,
        records[1:],
    )
    with pytest.raises(EncodingError, match="promo_products.csv is not valid UTF-8"):
        Shop(spark, str(tmp_path)).read("promo_products")


def test_rejects_table_without_success_marker(spark, tmp_path):
    df = write_table(spark.range(3), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(MissingTableError):
        read_master_table(spark, str(tmp_path), df.schema)


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_errors_name_missing_inputs_and_columns(spark, tmp_path):
    spark.createDataFrame([("X",)], "event_name string").write.parquet(
        str(tmp_path / "promo_products.parquet")
    )
    shop = Shop(spark, str(tmp_path))
    with pytest.raises(
        MissingColumnsError, match="promo_products lacks required columns: sku"
    ):
        shop.read("promo_products")
    with pytest.raises(MissingTableError, match="order_export"):
        shop.read("order_export")


@pytest.mark.parametrize("name", [*SHEET_HEADERS, "order_export"])
def test_reads_csv_inputs_with_source_headers(spark, tmp_path, name):
    typed_df = Shop(spark, data_dir("sf0.001")).read(name)

    def sort_rows(df):
        return (
            df.orderBy("row_seq").drop("row_seq")
            if "row_seq" in df.columns
            else df.orderBy(df.columns)
        )

    dtypes, rows = collect_result(sort_rows(typed_df.replace("", None)))
    header_by_column = {
        column: header
        for header, column in SHEET_HEADERS.get(name, EXPORT_HEADERS).items()
    }
    header = [header_by_column.get(column, column) for column, _ in dtypes]
    (tmp_path / f"{name}.csv").mkdir()
    for part, records in enumerate([rows[:3], rows[3:]]):
        (tmp_path / f"{name}.csv" / f"{part}.csv").write_bytes(
            csv_bytes([header, *records], "utf-8-sig")
        )
    assert collect_result(sort_rows(Shop(spark, str(tmp_path)).read(name))) == (
        dtypes,
        rows,
    )


def test_export_row_order_is_preserved_across_splits(spark, tmp_path):
    order_ids = [f"#{i}" for i in range(3000)]
    records = [[order_id] + [""] * (len(EXPORT_HEADERS) - 1) for order_id in order_ids]
    (tmp_path / "export.csv").write_bytes(csv_bytes([list(EXPORT_HEADERS), *records]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    assert read_text_csv(session, str(tmp_path)).rdd.getNumPartitions() > 10
    export = read_order_export(session, str(tmp_path))
    assert "Sort" not in get_query_plan(export)
    assert_same_rows(
        export.select("row_seq", "transaction_id"), enumerate(order_ids, start=1)
    )


@pytest.mark.parametrize(
    "encoding, line_end", [("utf-8-sig", "\n"), ("latin-1", "\r\n")]
)
def test_multiline_csv_is_read_in_parallel(spark, tmp_path, encoding, line_end):
    rng = random.Random(0)
    tokens = ['"', ",", "\n", "\r\n", "\\", " ", "é", "word"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(1500)
    ]
    records[700][1] = 'one of many lines, longer than "several" splits\n' * 200
    content = csv_bytes(
        [["a", "b.c", "d"], *records[:9], [], *records[9:]], encoding, line_end
    )
    (tmp_path / "export.csv").write_bytes(content.removesuffix(line_end.encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "997")
    df = read_text_csv(
        session,
        str(tmp_path),
        Settings(csv_encoding=LATIN_1 if encoding == "latin-1" else "UTF-8"),
    )
    assert df.select("row_seq.split").distinct().count() > 25
    assert_same_rows(
        numbered(df),
        [
            (n, *(text or None for text in record))
            for n, record in enumerate(records, 1)
        ],
    )


def test_lines_of_large_split_are_distributed_across_tasks(spark, tmp_path):
    records = ([i, f'{i}\n"and"\nmore'] for i in range(1, 80_001))
    (tmp_path / "export.csv").write_bytes(csv_bytes([["a", "b"], *records]))
    df = read_text_csv(spark, str(tmp_path))
    lines_per_task = [spark.read.parquet(path).count() for path in df.inputFiles()]
    assert sum(lines_per_task) == 240_001 and max(lines_per_task) < 120_000
    is_correct = (col("row_seq") == col("a")) & (
        col("b") == concat("a", lit('\n"and"\nmore'))
    )
    assert_same_rows(numbered(df).groupBy(is_correct).count(), [(True, 80_000)])


def test_quotes_in_unquoted_fields_do_not_merge_records(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text('a,b\n5" pipe,1\n"two\nlines",2\n6" pipe,3\n')
    expected = [(1, '5" pipe', "1"), (2, "two\nlines", "2"), (3, '6" pipe', "3")]
    assert_same_rows(numbered(read_text_csv(spark, str(tmp_path))), expected)


def make_small_split_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "997")
    return session


def test_multiline_csv_with_unescaped_quotes_is_read_in_parallel(spark, tmp_path):
    fields = [
        '5" tube',
        'a""b',
        'end"',
        "plain",
        "",
        '"two\nlines"',
        '"\n"',
        '",\n""x"",\n\n,"',
        '"a,""b"""',
    ]
    rng = random.Random(1)
    records = [",".join(rng.choices(fields, k=3)) for _ in range(1500)]
    records[700] = '6" jar,"' + 'longer than ""several"" splits,\n' * 200 + '",7" jar'
    content = "\n".join(["a,b,c", *records])
    (tmp_path / "export.csv").write_text(content)
    df = read_text_csv(make_small_split_session(spark), str(tmp_path))
    assert df.select("row_seq.split").distinct().count() > 25
    expected = list(csv.reader(io.StringIO(content)))[1:]
    assert_same_rows(
        numbered(df),
        [
            (n, *(text or None for text in record))
            for n, record in enumerate(expected, 1)
        ],
    )


def test_detects_multiline_record_when_each_line_has_even_quote_count(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text('a,b,c\n5" tube,"two\nlines",6" tube\n')
    assert_same_rows(
        numbered(read_text_csv(spark, str(tmp_path))),
        [(1, '5" tube', "two\nlines", '6" tube')],
    )


@pytest.mark.parametrize("broken", ['"closed"early,3\n', 'last,"never\nclosed\n'])
def test_malformed_quoting_is_parsed_like_spark_multiline_reader(
    spark, tmp_path, broken
):
    (tmp_path / "sheet.csv").write_text(f'a,b\n"two\nlines",2\n{broken}')
    expected_df = read_text_csv(spark, str(tmp_path), Settings(csv_multi_line=True))
    assert_same_rows(
        numbered(read_text_csv(spark, str(tmp_path))),
        collect_result(numbered(expected_df))[1],
    )


def test_multiline_csv_master_is_read_losslessly_in_parallel(spark, tmp_path):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product('#",\\ \r\né', repeat=length)
        ),
    ]
    rows = [
        (
            text,
            [text],
            datetime(2024, 3, 10, 2, 30, 0, 123456),
            Decimal("-0.10"),
            None,
            text,
        )
        for text in texts
    ]
    df = spark.createDataFrame(
        rows,
        "a string, b array<string>, c timestamp_ntz, d decimal(18,2), e long, f string",
    )
    write_table(df.coalesce(1), str(tmp_path), "csv")
    actual_df = read_typed_csv(
        make_small_split_session(spark), str(tmp_path), df.schema
    )
    assert actual_df.select(spark_partition_id()).distinct().count() > 4
    assert_same_rows(actual_df, rows)


@pytest.mark.parametrize("misfit", ["x,many", "x", "x,1,2"])
def test_multiline_csv_master_fails_on_malformed_record(spark, tmp_path, misfit):
    (tmp_path / "master.csv").write_text(f'name,orders\n"two\nlines",2\n{misfit}\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_typed_csv(
            spark, str(tmp_path), build_schema(name=TEXT, orders=LONG)
        ).collect()


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_dir(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_scratch_dir_falls_back_to_warehouse_unless_local(monkeypatch):
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    monkeypatch.setattr(
        scratch.files, "warehouse_folder", lambda _: "hdfs://store/work"
    )
    assert scratch.get_shared_dir(mock_session) == "hdfs://store/work/tillscope-scratch"
    monkeypatch.setattr(scratch.files, "warehouse_folder", lambda _: "file:/work")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(mock_session)


TEN_ORDERS_PER_PARTITION = Settings(orders_per_partition=10)


def make_keyed_df(spark, *rows):
    return spark.createDataFrame(
        list(rows), "transaction_id string, value int"
    ).coalesce(1)


@pytest.mark.parametrize("in_ranges", [True, False])
def test_merge_inserts_updates_and_deletes(spark, tmp_path, in_ranges):
    partitioning = (
        partition_by_order(TEN_ORDERS_PER_PARTITION)
        if in_ranges
        else partition_by_hash("transaction_id")
    )
    table = MergeTable(spark, str(tmp_path), partitioning)
    table.replace_all(
        make_keyed_df(spark, ("#1", 1), ("#1", 2), ("#20", 1), ("#2", 1), (None, 0))
    )
    initial_snapshot = table.read()
    table.merge(
        make_keyed_df(spark, ("#1", 3), ("odd", 1)),
        make_keyed_df(spark, ("#1", 0), ("odd", 0), ("#20", 0)),
    )
    table.merge(make_keyed_df(spark, ("odd", 2), ("odd", 2)))
    assert_same_rows(
        table.read(), [("#1", 3), ("#2", 1), ("odd", 2), ("odd", 2), (None, 0)]
    )

    table.merge(
        make_keyed_df(spark, ("#20", 5)), make_keyed_df(spark, ("#20", 0), ("odd", 0))
    )
    assert_same_rows(
        MergeTable(spark, str(tmp_path), partitioning).read(),
        [("#1", 3), ("#20", 5), ("#2", 1), (None, 0)],
    )
    table.replace_all(make_keyed_df(spark))
    assert (
        MergeTable(spark, str(tmp_path), partitioning).read().isEmpty()
        and initial_snapshot.count() == 5
    )


def test_uncommitted_merge_is_invisible_and_versioned_writes_are_idempotent(
    spark, tmp_path
):
    merge_table = MergeTable(
        spark, str(tmp_path / "merged"), partition_by_order(TEN_ORDERS_PER_PARTITION)
    )
    merge_table.merge(make_keyed_df(spark, ("a", 1)), version=0)
    merge_table.merge(make_keyed_df(spark, ("a", 2)), version=1)
    max(tmp_path.glob("merged/*/_SUCCESS")).unlink()
    assert_same_rows(merge_table.read(), [("a", 1)])
    append_table = AppendTable(spark, str(tmp_path / "log"))
    for value in (3, 4):
        merge_table.merge(make_keyed_df(spark, ("a", value)), version=1)
        append_table.append(make_keyed_df(spark, ("a", value)), version=0)
    assert_same_rows(merge_table.read(), [("a", 3)])
    assert_same_rows(append_table.read(), [("a", 3)])


def test_rejects_rows_outside_merge_scope_and_mismatched_partitioning(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), partition_by_order(TEN_ORDERS_PER_PARTITION)
    )
    table.replace_all(make_keyed_df(spark, ("#1", 1), ("#20", 1)))
    with pytest.raises(SparkRuntimeException, match="not among the touched"):
        table.merge(make_keyed_df(spark, ("#21", 1)), make_keyed_df(spark, ("#1", 0)))
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="check the settings"):
        MergeTable(spark, str(tmp_path), partition_by_order())


def test_merging_recent_orders_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_orders(*range_args, value):
        ids_df = spark.range(*range_args, numPartitions=2)
        return ids_df.selectExpr(
            "concat('#', id) AS transaction_id", f"{value} AS value"
        )

    table = MergeTable(
        spark, str(tmp_path), partition_by_order(Settings(orders_per_partition=5000))
    )
    table.replace_all(make_orders(0, 200_000, value=0))
    initial_files = set(table.read().inputFiles())
    recent_orders = make_orders(192_000, 201_000, 9, value=1)
    assert len(table.rows_for(recent_orders).inputFiles()) == len(initial_files) / 20
    table.merge(recent_orders)
    assert (
        len(initial_files - set(table.read().inputFiles())) == len(initial_files) / 20
    )
    assert_same_rows(
        table.read().groupBy("value").count(), [(0, 200_000 - 889), (1, 1000)]
    )


@pytest.mark.parametrize(
    "limit_bytes", [10**6, 16_000], ids=["broadcast keys", "sieve"]
)
def test_merge_into_all_partitions_shuffles_few_unchanged_rows(
    spark, tmp_path, monkeypatch, limit_bytes
):
    def make_orders(step, value):
        return spark.range(0, 100_000, step, 2).selectExpr(
            "concat('#', id) AS transaction_id", f"{value} AS value"
        )

    monkeypatch.setattr(
        "tillscope.sources.partitioned.BROADCAST_LIMIT_BYTES", limit_bytes
    )
    table = MergeTable(
        spark, str(tmp_path), partition_by_order(Settings(orders_per_partition=20_000))
    )
    table.replace_all(make_orders(1, value=0).union(make_keyed_df(spark, (None, 0))))
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert (
        1000
        <= count_shuffled_rows(spark, lambda: table.merge(make_orders(100, value=1)))
        < 20_000
    )
    assert_same_rows(table.read().groupBy("value").count(), [(0, 99_001), (1, 1000)])
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size


def test_repeated_merges_compact_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillscope.sources.partitioned.FILES_PER_PARTITION", 2)
    table = MergeTable(spark, str(tmp_path), partition_by_order())
    for i in range(4):
        table.merge(make_keyed_df(spark, (f"#{i}", i)))
    assert len(table.read().inputFiles()) <= 3
    assert_same_rows(table.read(), [(f"#{i}", i) for i in range(4)])


def test_appended_rows_can_be_read_by_version_and_by_key(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), partition_by_order(TEN_ORDERS_PER_PARTITION)
    )
    for version in range(3):
        table.append(make_keyed_df(spark, ("#1", version), ("#20", version)))
    reopened = AppendTable(
        spark, str(tmp_path), partition_by_order(TEN_ORDERS_PER_PARTITION)
    )
    assert_same_rows(reopened.added_by(1), [("#1", 1), ("#20", 1)])
    assert_same_rows(
        reopened.rows_for(make_keyed_df(spark, ("#1", 0))),
        [("#1", version) for version in range(3)],
    )
