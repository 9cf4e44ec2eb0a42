"""Read and write result tables, as Parquet for the jobs and as CSV for other tools."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, from_json, inline, to_json
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tillscope.functions.text import named
from tillscope.sources import files
from tillscope.sources.schemas import TEXT

# Standard CSV: quotes are doubled, backslashes and whitespace are preserved, and timestamps keep microsecond precision.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
SPARK_FILE_PREFIXES = ("part-", "_temporary", files.SUCCESS_MARKER)
# Columns with a distinct value for nearly every order or customer.
HIGH_CARDINALITY_COLUMNS = {
    "transaction_id",
    "created_timestamp",
    "paid_timestamp",
    "sku_revenue",
    "sku_shipping_cost",
    *(
        f"{kind}_{part}"
        for kind in ("billing", "shipping")
        for part in ("name", "street", "address1", "zip", "phone")
    ),
}
# These have high cardinality in tables with the columns above, but low cardinality in the promotion plan tables.
ROW_KEYS = {"row_seq", "email"}


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing or only partially written."""


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))


def _parquet_options(schema: StructType) -> dict[str, bool]:
    """Return options that disable Parquet features that add per-value write cost without benefiting readers.

    Dictionary encoding of high-cardinality columns overflows and falls back to plain encoding. String min/max
    statistics allow no page skipping, as large results are in hash order. Numeric and temporal statistics are kept.
    """
    high_card = HIGH_CARDINALITY_COLUMNS.intersection(schema.names)
    dictionary_keys = [
        f"parquet.enable.dictionary#{name}"
        for name in (high_card | ROW_KEYS if high_card else ())
    ]
    statistics_keys = [
        f"parquet.column.statistics.enabled#{field.name}"
        for field in schema
        if field.dataType == TEXT
    ]
    return dict.fromkeys([*dictionary_keys, *statistics_keys], False)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` contains anything other than a stored table."""
    unexpected = [
        name
        for name in files.children(spark, path)
        if not name.startswith(SPARK_FILE_PREFIXES)
    ]
    if unexpected:
        raise FileExistsError(
            f"Will not replace {path}: {unexpected[0]} is not part of a stored table"
        )


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` to `path` and read it back. For CSV, nested columns are serialized as JSON.

    Overwrites an existing table, but raises `FileExistsError` if the path contains anything else.
    """
    require_replaceable(df.sparkSession, path)
    if file_format == "csv":
        json_columns = {
            field.name: to_json(named(field.name))
            for field in df.schema
            if _is_nested(field)
        }
        writer = df.withColumns(json_columns).write.options(**CSV_DIALECT, lineSep="\n")
    else:
        writer = df.write.options(**_parquet_options(df.schema))
    writer.save(
        path, format=file_format, mode="overwrite", **files.SUCCESS_MARKER_OPTIONS
    )
    return read_master_table(df.sparkSession, path, df.schema, file_format)


def read_master_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by `write_table`, raising `MissingTableError` if it is missing or incomplete.

    For Parquet, `schema` may be a subset of the columns, or None; for CSV it must list all columns in file order.
    """
    if not files.is_complete(spark, path):
        raise MissingTableError(f"No complete table at {path}: build it first")
    if file_format == "csv":
        return read_csv_table(
            spark, path, schema, {**CSV_DIALECT, "multiLine": True, "lineSep": "\n"}
        )
    return spark.read.load(path, format=file_format, schema=schema)


def _strict_csv_options() -> dict[str, str]:
    """Return options that fail on malformed records and read empty fields as null, or as empty strings if quoted.

    Spark distinguishes the two only if `nullValue` is non-empty, so it is set to a random sentinel found in no file.
    """
    return {"mode": "FAILFAST", "nullValue": uuid.uuid4().hex}


def _to_flat_schema(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(field.name, TEXT) if _is_nested(field) else field
            for field in schema
        ]
    )


def _parse_nested_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return df.withColumns(
        {
            field.name: from_json(named(field.name), field.dataType)
            for field in schema
            if _is_nested(field)
        }
    )


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, object]
) -> DataFrame:
    """Read CSV files whose header matches `schema`, failing on malformed records."""
    reader = spark.read.options(**options, **_strict_csv_options())
    return _parse_nested_columns(
        reader.csv(path, schema=_to_flat_schema(schema), enforceSchema=False), schema
    )


def parse_csv_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the raw CSV strings in the `record` column into the rows that `read_csv_table` would return."""
    options = {
        **CSV_DIALECT,
        "header": False,
        "multiLine": True,
        **_strict_csv_options(),
    }
    parsed = from_csv("record", _to_flat_schema(schema).toDDL(), options)
    # The `inline` generator ensures each record is parsed once, however many downstream filters and columns use it.
    return _parse_nested_columns(records.select(inline(array(parsed))), schema)
