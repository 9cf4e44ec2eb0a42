"""Merge overlapping or nearby intervals into chains (gaps and islands), for example to sessionize events.

An interval has integer `start` and `end` columns. Intervals that start within one gap of each other always share a
chain, so they are first aggregated into buckets of that width. The window size for a key is then bounded by the range
of its start values rather than its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from tillscope.scaling.joins import skew_join


def _bucket_start(max_gap: int) -> Column:
    return (col("start") - pmod("start", max_gap + 1)).alias("cell")


def _assign_buckets_to_chains(
    intervals_df: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    buckets_df = intervals_df.groupBy(*keys, _bucket_start(max_gap)).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    window = Window.partitionBy(*keys).orderBy("cell")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    chain_starts_df = buckets_df.withColumn(
        "chain",
        when(coalesce(col("start") - prev_max_end > max_gap, lit(True)), col("start")),
    )
    return chain_starts_df.withColumn("chain", F.max("chain").over(window))


def with_chain(intervals_df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add a `chain` column with the start of each interval's chain. A gap larger than `max_gap` starts a new chain."""
    chains_df = _assign_buckets_to_chains(intervals_df, keys, max_gap).select(
        *keys, "cell", "chain"
    )
    return skew_join(
        intervals_df.withColumn("cell", _bucket_start(max_gap)),
        chains_df,
        [*keys, "cell"],
    ).drop("cell")


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge each key's intervals that are at most `max_gap` apart, returning one interval per chain."""
    return (
        _assign_buckets_to_chains(intervals_df, keys, max_gap)
        .groupBy(*keys, col("chain").alias("start"))
        .agg(F.max("end").alias("end"))
    )
