"""Join strategies for skewed keys and small lookup tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from tillscope.functions.text import named
from tillscope.scaling.scratch import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)
# A key's salts must fit in a 64-bit mask. Adaptive query execution (AQE) splits a salt further if needed.
NUM_SALTS = 48
# Runs of 2**8 consecutive rows share a salt.
SALT_RUN_LOG2 = 8
# In-memory size of one Bloom filter row, which holds a 64-bit word.
BLOOM_FILTER_ROW_BYTES = 64


def _clear_output_partitioning(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return table.withColumns({key: least(key, key) for key in keys})


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that hot keys, such as a marketplace's shared email, are split across tasks.

    AQE splits a skewed partition only if both sides come directly from a shuffle and nothing downstream relies on the
    join's output partitioning. That excludes the common case of joining rows to an aggregate over the same key.
    Wrapping the join keys in an identity expression re-enables it, at the cost of an extra shuffle of the aggregate.
    """
    keys = [on] if isinstance(on, str) else on
    joined_df = _clear_output_partitioning(rows, keys).join(
        _clear_output_partitioning(other, keys), keys, how
    )
    return _clear_output_partitioning(joined_df, keys)


def shuffle_join(
    rows: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge `skew_join` of two growing tables. Neither is broadcast, even if its compressed size is small."""
    return skew_join(rows, other.hint("merge"), on, how)


def with_salt(rows: DataFrame, position: Sequence[str]) -> DataFrame:
    """Add a `salt` shared by runs of consecutive rows, so a small key usually gets one salt and a hot key gets all.

    The last column of `position` must be a sequential row number.
    """
    run_hash = xxhash64(*position[:-1], shiftright(position[-1], SALT_RUN_LOG2))
    return rows.withColumn("salt", pmod(run_hash, NUM_SALTS).cast("int"))


def salt_bitmask() -> Column:
    """Return an aggregate expression that combines a key's salts into a bitmask named `salts`."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def salted_join(rows: DataFrame, summary_df: DataFrame, key: str) -> DataFrame:
    """Left-join rows salted by `with_salt` to their per-`key` summary, which must include `salt_bitmask`.

    Each summary row is replicated only for the salts its key uses. This splits a hot key even when it is below AQE's
    skew threshold, at no extra cost for other keys. The summary grows with the input, so it is never broadcast,
    regardless of the compressed size of its source.
    """
    single_salt = array(bit_count(col("salts") - 1))
    candidate_salts = when(bit_count("salts") == 1, single_salt).otherwise(
        sequence(lit(0), lit(NUM_SALTS - 1))
    )
    replicated_df = summary_df.withColumn("salt", explode(candidate_salts)).filter(
        bit_get("salts", "salt") == 1
    )
    return skew_join(rows, replicated_df.hint("merge"), [key, "salt"], "left").drop(
        "salt", "salts"
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per column and 8 of overhead, plus its variable-width values."""
    variable_sizes = [
        coalesce(octet_length(named(field.name).cast("string")), lit(0))
        for field in table.schema
        if not isinstance(field.dataType, FIXED_WIDTH_TYPES)
    ]
    return sum(variable_sizes, lit(8 * (len(table.schema) + 1)))


def lookup_table_with_metrics(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `lookup_table`, but also return aggregate metrics computed over all rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        table, bytes=F.sum(_estimate_row_bytes(table)), **metric_exprs
    )
    return (
        broadcast(materialized_df)
        if (metrics["bytes"] or 0) <= limit_bytes
        else materialized_df
    ), metrics


def lookup_table(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize `table` and add a broadcast hint if it fits in `limit_bytes`; larger tables use shuffle joins.

    Spark overestimates the size of join outputs, and would shuffle the sales before finding that it could broadcast.
    """
    return lookup_table_with_metrics(table, limit_bytes)[0]


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], limit_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `other`, without shuffling them.

    Each key in `other` sets one bit of a broadcast Bloom filter, which stays within `limit_bytes` regardless of the
    key count. More keys only increase the false positive rate.
    """
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    word_index = pmod(
        shiftright(key_hash, 6), max(limit_bytes // BLOOM_FILTER_ROW_BYTES, 1)
    )
    bit_index = pmod(key_hash, 64).cast("int")
    bitmask = bit_or(expr("shiftleft(1L, bit)")).alias("_bits")
    bloom_df = (
        other.select(word_index.alias("_word"), bit_index.alias("bit"))
        .groupBy("_word")
        .agg(bitmask)
    )
    probed_df = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
    might_match = bit_get("_bits", bit_index).eqNullSafe(1)
    return probed_df.filter(might_match).drop(*bloom_df.columns), probed_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def sparse_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner-join when few `rows` match. If `other` is too large to broadcast, Bloom-filter `rows` before the shuffle."""
    other, metrics = lookup_table_with_metrics(other, limit_bytes)
    if (metrics["bytes"] or 0) <= limit_bytes:
        return skew_join(rows, other, key)
    return shuffle_join(
        split_by_bloom_filter(rows, other, [key], limit_bytes)[0], other, key
    )


class SparseLookup:
    """A materialized lookup `table` that covers a small fraction of `key` values, such as amended orders.

    The table still grows with the data. Once it is too large to broadcast, only rows that may match are shuffled.
    """

    def __init__(self, table: DataFrame, key: str) -> None:
        self._table, metrics = lookup_table_with_metrics(table, BROADCAST_LIMIT_BYTES)
        self._key = key
        self._is_broadcast = (metrics["bytes"] or 0) <= BROADCAST_LIMIT_BYTES

    def drop_from(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have no match in the lookup table (left anti join)."""
        return self._join(rows, "left_anti").select(*map(named, rows.columns))

    def attach_to(self, rows: DataFrame) -> DataFrame:
        """Left-join `rows` to the lookup table."""
        return self._join(rows, "left")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if self._is_broadcast:
            return skew_join(rows, self._table, self._key, how)
        candidates_df, unmatched_df = split_by_bloom_filter(
            rows, self._table, [self._key], BROADCAST_LIMIT_BYTES
        )
        return shuffle_join(candidates_df, self._table, self._key, how).unionByName(
            unmatched_df, allowMissingColumns=True
        )


def get_shuffle_partitions(table: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(table: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies rows or is expensive per row.

    AQE sizes tasks by their input and would otherwise give such a step too little parallelism. The columns are hashed
    explicitly so that Spark does not optimize away the shuffle after an aggregation on the same columns.
    """
    return table.repartition(get_shuffle_partitions(table), xxhash64(*columns))
