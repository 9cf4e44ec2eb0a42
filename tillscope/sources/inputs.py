"""Readers for input tables: typed Parquet, or raw CSV exported from the shop system and the planner's workbook."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.settings import DEFAULTS, Settings
from tillscope.sources import files
from tillscope.sources.csv_files import numbered, read_text_csv
from tillscope.sources.deliveries import EXPORT_HEADERS, parse_export_values
from tillscope.sources.schemas import INPUT_SCHEMAS, require_columns
from tillscope.sources.tables import MissingTableError

# Header-to-column mappings for the manually maintained tables that may be supplied as CSV.
SHEET_HEADERS = {
    "promo_sheet": {
        "Event": "event_name",
        "Start Date": "start_date",
        "End Date": "end_date",
        "Code": "code",
        "Content": "content",
        "# of Audience": "stated_audience",
    },
    "promo_products": {"Event Name": "event_name", "Product SKU": "sku"},
    "product_catalog": {"SKU": "sku", "Hier1_Type": "hier1_type"},
    "audience_sheet": {},
    "staff_rules": {},
}


def resolve_input_path(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve an input to `<folder>/<name>.parquet`, falling back to `<folder>/<name>.csv` (file or directory)."""
    formats = (
        ["parquet", "csv"] if name in (*SHEET_HEADERS, "order_export") else ["parquet"]
    )
    candidates = [f"{folder}/{name}.{suffix}" for suffix in formats]
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise MissingTableError(
        f"Input {name} is missing: nothing at {' or '.join(candidates)}"
    )


def read_input(
    spark: SparkSession, path: str, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read an input, as CSV unless `path` ends in `.parquet`, and check that it has the required columns."""
    if path.endswith(".parquet"):
        df = spark.read.parquet(path)
    elif name == "order_export":
        df = read_order_export(spark, path, settings)
    else:
        df = read_sheet(spark, path, name, settings)
    return require_columns(df, INPUT_SCHEMAS[name].names, name)


def read_order_export(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read a CSV order export into typed columns, with `row_seq` ordered by file name and position in the file."""
    columns = INPUT_SCHEMAS["order_export"].names
    raw_df = require_columns(
        read_text_csv(spark, path, settings).withColumnsRenamed(dict(EXPORT_HEADERS)),
        columns,
        path,
    )
    return numbered(raw_df.withColumns(parse_export_values()).select(*columns))


def read_sheet(
    spark: SparkSession, path: str, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read a manually maintained table from CSV. All values are strings, and extra columns are preserved."""
    sheet = read_text_csv(spark, path, settings).withColumnsRenamed(SHEET_HEADERS[name])
    return (
        numbered(sheet)
        if "row_seq" in INPUT_SCHEMAS[name].names
        else sheet.drop("row_seq")
    )
