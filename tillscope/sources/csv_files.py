"""Readers for external CSV files where only the encoding is known in advance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    decode,
    get,
    is_valid_utf8,
    min_by,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillscope.functions.delimited import field_text, split_fields
from tillscope.scaling.joins import lookup_table
from tillscope.scaling.scratch import materialize_as_table
from tillscope.settings import DEFAULTS, UTF_8, Settings
from tillscope.sources.csv_records import has_unclosed_quote, reassemble_records
from tillscope.sources.schemas import TEXT, require_columns, build_schema
from tillscope.sources.tables import CSV_DIALECT, parse_csv_records, read_csv_table


class EncodingError(ValueError):
    """Raised when a file contains bytes that are invalid in the configured encoding."""


def _read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read each `line` with its file `split`, its position (`place`) and an `is_valid` encoding flag."""
    line = col("value")
    return spark.read.text(path, lineSep="\n").select(
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        (is_valid_utf8(line) | (encoding != UTF_8)).alias("is_valid"),
        (line if encoding == UTF_8 else decode(line.cast("binary"), encoding)).alias(
            "line"
        ),
    )


def _infer_reader_options(spark: SparkSession, path: str, settings: Settings) -> dict:
    """Validate the encoding and infer the CSV reader options in a single parallel scan.

    Spark's parser would turn invalid bytes into replacement characters, making distinct names compare equal.
    """
    line = col("line")
    position = when(col("split.file_block_start") == 0, col("place"))
    file_stats = (
        _read_lines(spark, path, settings.csv_encoding)
        .groupBy("split.file_path")
        .agg(
            bool_and("is_valid").alias("is_valid"),
            bool_or(has_unclosed_quote(line)).alias("has_open_quote"),
            min_by(line.endswith("\r"), position).alias("has_crlf"),
        )
    )
    invalid_file, has_open_quote, crlf_flags = file_stats.agg(
        F.min(when(~col("is_valid"), col("file_path"))),
        bool_or("has_open_quote"),
        collect_set("has_crlf"),
    ).first()
    if invalid_file:
        raise EncodingError(
            f"{invalid_file} is not valid {settings.csv_encoding}: check the setting csv_encoding"
        )
    multi_line = (
        bool(has_open_quote)
        if settings.csv_multi_line is None
        else settings.csv_multi_line
    )
    # The parser preserves line breaks within fields exactly only if the record separator is set explicitly.
    line_sep_option = (
        {"lineSep": "\r\n" if crlf_flags[0] else "\n"}
        if multi_line and len(crlf_flags) == 1
        else {}
    )
    return {
        **CSV_DIALECT,
        "encoding": settings.csv_encoding,
        "multiLine": multi_line,
        **line_sep_option,
    }


def _read_multiline_records(
    spark: SparkSession, path: str, options: dict, settings: Settings
) -> DataFrame | None:
    """Apply `reassemble_records` to multiline files, which Spark cannot split, unless `csv_multi_line` is set."""
    if options["multiLine"] and settings.csv_multi_line is None:
        return reassemble_records(_read_lines(spark, path, settings.csv_encoding))
    return None


def read_text_csv(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read CSV files that share a header as string columns, plus a `row_seq` for `numbered`. Empty fields are null.

    Large files are read in parallel even if their fields contain line breaks. A multiline file with a malformed
    quoted field falls back to Spark's CSV reader, which reads it in a single task.
    """
    options = _infer_reader_options(spark, path, settings)
    df = spark.read.options(**options).csv(path, enforceSchema=False)
    if (records := _read_multiline_records(spark, path, options, settings)) is not None:
        parsed = records.select(
            "row_seq", transform(split_fields(col("record")), field_text).alias("texts")
        )
        return parsed.select(
            "row_seq",
            *(get("texts", index).alias(name) for index, name in enumerate(df.columns)),
        )
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    return df.select(
        struct(split, monotonically_increasing_id().alias("place")).alias("row_seq"),
        "*",
    )


def numbered(df: DataFrame) -> DataFrame:
    """Materialize the output of `read_text_csv` and renumber `row_seq` from 1, by file name and position in the file.

    The rows are neither sorted nor shuffled: each file split is offset by the number of rows that precede it.
    """
    position_columns = {"_split": col("row_seq.split"), "row_seq": col("row_seq.place")}
    rows = materialize_as_table(df.withColumns(position_columns))
    split_stats = rows.groupBy("_split").agg(
        count("*").alias("rows"), F.max("row_seq").alias("last_place")
    )
    offset = F.sum("rows").over(Window.orderBy("_split")) - col("last_place")
    with_offsets = rows.join(
        lookup_table(split_stats.select("_split", offset.alias("_shift"))), "_split"
    )
    return with_offsets.withColumn("row_seq", col("row_seq") + col("_shift")).drop(
        "_split", "_shift"
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the columns of `schema`, matched by header name. A value that does not parse as its type is an error.

    Large files are read in parallel, as in `read_text_csv`.
    """
    options = _infer_reader_options(spark, path, settings)
    header = require_columns(
        spark.read.options(**options).csv(path), schema.names, path
    ).columns
    file_schema = build_schema(
        **dict.fromkeys(header, TEXT) | {field.name: field.dataType for field in schema}
    )
    if (records := _read_multiline_records(spark, path, options, settings)) is not None:
        return parse_csv_records(records, file_schema).select(*schema.names)
    return read_csv_table(spark, path, file_schema, options).select(*schema.names)
