"""Join sparse per-text findings back to the full document table, independently of its IDs and other columns."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from tillscope.llm.expressions import text_or_empty
from tillscope.scaling.joins import lookup_table, skew_join


def text_key() -> Column:
    """Return a 128-bit text hash as `text_key`. It is the join key for findings, so IDs may be null or duplicated."""
    hashes = (F.hex(xxhash64(lit(seed), text_or_empty())) for seed in (1, 2))
    return concat_ws(":", *hashes).alias("text_key")


def make_temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"work_{uuid.uuid4().hex}"


def join_findings(
    docs: DataFrame, findings: DataFrame, output_column: str
) -> DataFrame:
    """Left join `findings` on `text_key`, adding each document's `finding` as `output_column` (null if unmatched).

    `findings` must have at most one row per key. Documents are shuffled only if it is too large to broadcast.
    """
    join_key = make_temp_column_name()
    finding_column = make_temp_column_name()
    lookup = lookup_table(
        findings.select(
            col("text_key").alias(join_key), col("finding").alias(finding_column)
        )
    )
    joined = skew_join(docs.withColumn(join_key, text_key()), lookup, join_key, "left")
    return joined.withColumn(output_column, col(finding_column)).drop(
        join_key, finding_column
    )
