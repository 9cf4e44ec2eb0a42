"""Readers for CSV order exports and address books delivered as rows of `file_id`, `file_name` and `file_bytes`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    decode,
    floor,
    get,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    sha2,
    size,
    transform,
    transform_values,
    when,
)

from tillscope.functions.delimited import (
    field_text,
    parse_header,
    parse_value,
    split_fields,
    split_records,
    decode_utf8,
)
from tillscope.functions.measures import total
from tillscope.scaling.joins import lookup_table, skew_join, spread
from tillscope.scaling.scratch import materialize
from tillscope.settings import LATIN_1
from tillscope.sources.schemas import EXPORT_COLUMNS, EXPORT_FIELDS, TEXT

EXPORT_HEADERS = {header: column for header, column, _ in EXPORT_FIELDS}
ADDRESS_BOOK_HEADERS = {
    "EMAIL": "email",
    "Billing Name": "billing_name",
    "Billing Zip": "billing_zip",
    "Billing Province": "billing_province",
}
RECORD_ORDER = ("file_id", "record_no")
# Consecutive records are shuffled in batches of this size, which keeps an order's rows adjacent.
RECORDS_PER_RUN = 256


def read_records(
    deliveries: DataFrame, text: Column, headers: Mapping[str, str]
) -> DataFrame:
    """Parse the files into one row per record, with a string column for each requested header, matched by name.

    `record_no` numbers a file's records from 1, and `fits` is true if the `record` has as many fields as its header.
    `extra_fields` maps all other non-empty headers to their values; for duplicate headers the first is used.
    Records are repartitioned before their fields are parsed, so a large file does not cause a straggler task.
    """
    indices = array(
        *(array_position("names", header).cast("int") - 1 for header in headers)
    )
    extra_names = array_except(array_compact("names"), lit(list(headers)))
    extra_indices = map_from_arrays(
        extra_names,
        transform(
            extra_names, lambda name: array_position("names", name).cast("int") - 1
        ),
    )
    layout_columns = ["places", "extra_places", "width"]
    records = (
        deliveries.select("file_id", text.alias("text"))
        .withColumn("names", parse_header(col("text")))
        .withColumns(dict(zip(layout_columns, [indices, extra_indices, size("names")])))
        .select(
            "file_id",
            *layout_columns,
            posexplode(split_records(col("text"))).alias("record_no", "record")
        )
        .filter(col("record_no") > 0)
        .withColumn("record_no", col("record_no").cast("long"))
        .withColumn("run", floor(col("record_no") / RECORDS_PER_RUN))
    )
    columns = [
        col("texts")[position].alias(column)
        for position, column in enumerate(headers.values())
    ]
    return (
        spread(records, "file_id", "run")
        .withColumn("fields", split_fields(col("record")))
        # Use one expression for all fields: one per field generates code that is too large for the JVM to compile.
        .withColumn(
            "texts", transform("places", lambda i: field_text(get("fields", i)))
        )
        .withColumn(
            "extra_fields",
            transform_values("extra_places", lambda _, i: field_text(get("fields", i))),
        )
        .select(
            *RECORD_ORDER,
            "record",
            (size("fields") == col("width")).alias("fits"),
            *columns,
            "extra_fields"
        )
    )


def get_file_statuses(
    deliveries: DataFrame, previous_statuses: DataFrame | None = None
) -> DataFrame:
    """Return each export file's `digest` and `status`: 'duplicate' of another file, 'missing_columns' or 'loaded'.

    Args:
        deliveries: The files to validate.
        previous_statuses: Statuses from earlier runs. Those files take precedence over duplicates delivered later.
    """
    header_names = parse_header(decode_utf8(col("file_bytes")))
    file_metadata = materialize(
        deliveries.select(
            "file_id",
            "file_name",
            sha2("file_bytes", 256).alias("digest"),
            array_except(lit(list(EXPORT_HEADERS)), header_names).alias(
                "missing_headers"
            ),
        )
    )
    candidates = file_metadata.select("digest", "file_id", lit(True).alias("is_new"))
    if previous_statuses is not None:
        previous_originals = previous_statuses.filter(col("status") != "duplicate")
        candidates = candidates.union(
            previous_originals.select("digest", "file_id", lit(False))
        )
    previous_file_id = F.min(when(~col("is_new"), col("file_id")))
    originals = candidates.groupBy("digest").agg(
        coalesce(previous_file_id, F.min("file_id")).alias("original")
    )
    duplicate_of = nullif("original", "file_id")
    status = (
        when(duplicate_of.isNotNull(), "duplicate")
        .when(size("missing_headers") > 0, "missing_columns")
        .otherwise("loaded")
    )
    return skew_join(file_metadata, originals, "digest").select(
        "file_id",
        "file_name",
        status.alias("status"),
        duplicate_of.alias("duplicate_of"),
        "missing_headers",
        "digest",
    )


def read_export_records(deliveries: DataFrame, statuses: DataFrame) -> DataFrame:
    """Parse the export files with `read_records`, skipping those rejected in `statuses`."""
    rejected_files = lookup_table(
        statuses.filter(col("status") != "loaded").select("file_id")
    )
    accepted_files = deliveries.join(rejected_files, "file_id", "left_anti")
    return read_records(accepted_files, decode_utf8(col("file_bytes")), EXPORT_HEADERS)


def parse_export_values() -> dict[str, Column]:
    """Return expressions that parse the export's quantity, money and time columns from strings, keyed by name."""
    return {
        name: parse_value(col(name), dtype)
        for name, dtype in EXPORT_COLUMNS.items()
        if dtype != TEXT
    }


def audit_export_files(deliveries: DataFrame) -> DataFrame:
    """Report each export file's status and its counts of accepted records, rejected records and unparseable values."""
    statuses = get_file_statuses(deliveries)
    parse_error_count = sum(
        (col(name).isNotNull() & value.isNull()).cast("long")
        for name, value in parse_export_values().items()
    )
    counts = (
        read_export_records(deliveries, statuses)
        .groupBy("file_id")
        .agg(
            count_if("fits").alias("accepted_records"),
            count_if(~col("fits")).alias("rejected_records"),
            total(parse_error_count, where=col("fits")).alias("unreadable_values"),
        )
    )
    return (
        statuses.drop("missing_headers", "digest")
        .join(counts, "file_id", "left")
        .fillna(0, counts.columns)
    )


def read_address_book_entries(deliveries: DataFrame) -> DataFrame:
    """Return the distinct (email, name, zip, province) entries in Latin-1 address books, with their record counts."""
    records = read_records(
        deliveries, decode("file_bytes", LATIN_1), ADDRESS_BOOK_HEADERS
    )
    # Filtering on `fits` first would make Spark split every record twice.
    entries = records.groupBy(*ADDRESS_BOOK_HEADERS.values()).agg(
        count_if("fits").alias("record_count")
    )
    return entries.filter(col("record_count") > 0)
