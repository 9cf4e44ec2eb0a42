"""Count item co-occurrences in sets without a self-join.

Identical sets are first collapsed into one weighted row. Each set's pairs are then generated and partially aggregated
within a task, so only the per-pair counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from tillscope.scaling.joins import spread

# Large sets are split into chunks of this many left-hand items to distribute them across tasks.
ITEMS_PER_CHUNK = 128


def split_into_chunks(itemsets_df: DataFrame, column: str) -> DataFrame:
    """Replicate each non-empty set once per chunk, indexed by `strip`, so a shuffle can distribute a large set's pairs."""
    last_chunk_index = ((size(column) - 1) / ITEMS_PER_CHUNK).cast("int")
    return itemsets_df.filter(size(column) > 0).withColumn(
        "strip", explode(sequence(lit(0), last_chunk_index))
    )


def explode_chunk_pairs(
    chunks_df: DataFrame, column: str, left: str, right: str, with_itself: bool = False
) -> DataFrame:
    """Explode each chunk of a sorted set into pairs: a `left` item from the chunk and a later `right` item in the set."""
    chunk_offset = col("strip") * ITEMS_PER_CHUNK
    left_items = F.slice(column, chunk_offset + 1, ITEMS_PER_CHUNK)
    right_items = F.slice(
        column, chunk_offset + col("place") + (1 if with_itself else 2), size(column)
    )
    return (
        chunks_df.select("*", posexplode(left_items).alias("place", left))
        .withColumn(right, explode(right_items))
        .drop(column, "strip", "place")
    )


def count_pairs(
    itemsets_df: DataFrame, keys: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Count the sets that contain each (`ind_item`, `dep_item`) pair as `cross_count`, including self-pairs.

    Args:
        itemsets_df: One row per set, with a sorted, deduplicated `items` array.
        keys: Columns to group the counts by.
        weight: Weight of each set, 1 by default. A negative weight retracts a set.
    """
    weighted_df = (
        split_into_chunks(itemsets_df, "items")
        .groupBy(*keys, "items", "strip")
        .agg((count("*") if weight is None else F.sum(weight)).alias("weight"))
    )
    pair_counts_df = (
        explode_chunk_pairs(
            spread(weighted_df, "items", "strip"),
            "items",
            "low",
            "high",
            with_itself=True,
        )
        .groupBy(*keys, "low", "high")
        .agg(F.sum("weight").alias("cross_count"))
    )
    dep_item = when(col("ind_item") == col("low"), col("high")).otherwise(col("low"))
    symmetric_df = pair_counts_df.withColumn(
        "ind_item", explode(array_distinct(array("low", "high")))
    )
    return symmetric_df.select(
        *keys, "ind_item", dep_item.alias("dep_item"), "cross_count"
    )
