"""Range-partition a table into shards of near-equal byte size by histogram sort (Kale and Krishnan, 1993), without UDFs.

Spark's own range partitioning relies on sampling, which balances row counts, and only approximately. This module
instead computes the exact number of bytes below a set of candidate boundaries (probes) across all partitions. If no
probe is close enough to a target boundary, the bin containing it is subdivided and the histogram is recomputed. These
passes read only keys and sizes; the full rows are shuffled once, after all splitters are known.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    lpad,
    octet_length,
    row_number,
    split,
    when,
    xxhash64,
)

from tillscope.llm.expressions import let, text_or_empty
from tillscope.scaling.joins import get_shuffle_partitions
from tillscope.scaling.scratch import materialize_as_table

PROBES_PER_CELL = 64
SIGN_BIT = -(2**63)
ID_BYTES = 8


class Splitter(NamedTuple):
    """A range boundary just below `key`, with the exact byte and row counts before it."""

    key: str
    bytes_below: int
    rows_below: int


class SplitTarget(NamedTuple):
    """A target boundary with `share` of the total bytes below it, plus or minus `tolerance` of the total bytes."""

    share: float
    tolerance: float


class HistogramBin(NamedTuple):
    """The rows between two adjacent probes, with keys from `start.key` to `highest` inclusive."""

    start: Splitter
    end: Splitter
    highest: str

    def finer_probes(self) -> set[str]:
        """Return probes that preserve the bin's edges and subdivide its key range evenly."""
        low = int(self.start.key, 16)
        high = int(self.highest, 16)
        probe_keys = (
            low + (high - low) * step // PROBES_PER_CELL
            for step in range(PROBES_PER_CELL + 1)
        )
        return {f"{key:0{len(self.highest)}X}" for key in probe_keys} | {self.end.key}


def _sort_key(columns: Sequence[Column]) -> Column:
    """Encode integer columns as one order-preserving, fixed-width hex string, treating null as the minimum integer."""
    unsigned = (
        coalesce(column.cast("long").bitwiseXOR(lit(SIGN_BIT)), lit(0))
        for column in columns
    )
    return concat(*(lpad(F.hex(column), 16, "0") for column in unsigned))


def _literal_array(values: Sequence) -> Column:
    return split(lit(",".join(map(str, values))), ",")


def _bisect_right(key: Column, probes: Sequence[str]) -> Column:
    """Count the sorted `probes` that are less than or equal to `key`, using binary search."""
    if not probes:
        return lit(0)
    probe_array = _literal_array(probes)
    strides = lit([1 << bit for bit in reversed(range(len(probes).bit_length()))])

    def search(value: Column) -> Column:
        def advance(rank: Column, stride: Column) -> Column:
            return when(
                get(probe_array, rank + stride - 1) <= value, rank + stride
            ).otherwise(rank)

        return aggregate(strides, lit(0), advance)

    return let(key, search)


def _build_histogram(sizes_df: DataFrame, probes: Sequence[str]) -> list[HistogramBin]:
    """Return the non-empty bins in key order. There are at most `len(probes) + 1`."""
    stats_df = sizes_df.groupBy(_bisect_right(col("key"), probes).alias("cell")).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    bins, bytes_below, rows_below = [], 0, 0
    for _, min_key, max_key, n_bytes, n_rows in sorted(stats_df.collect()):
        start = Splitter(min_key, bytes_below, rows_below)
        bytes_below = bytes_below + n_bytes
        rows_below = rows_below + n_rows
        # Appending a digit gives a key that sorts after `max_key` and before every greater key.
        bins.append(
            HistogramBin(
                start, Splitter(max_key + "0", bytes_below, rows_below), max_key
            )
        )
    return bins


def find_splitters(
    sizes_df: DataFrame, targets: Sequence[SplitTarget]
) -> dict[SplitTarget, Splitter]:
    """Find a splitter of the (key, size) rows for each target, within its tolerance or as close as the keys allow."""
    bins = _build_histogram(sizes_df, [])
    if not bins:
        return dict.fromkeys(targets, Splitter("0", 0, 0))
    total_bytes = bins[-1].end.bytes_below
    splitters = {}
    while True:
        bin_starts = [hist_bin.start.bytes_below for hist_bin in bins]
        probes = set()
        for target in set(targets) - set(splitters):
            target_bytes = target.share * total_bytes
            hist_bin = bins[bisect_right(bin_starts, target_bytes) - 1]
            error, nearest = min(
                (abs(edge.bytes_below - target_bytes), edge)
                for edge in (hist_bin.start, hist_bin.end)
            )
            if (
                error <= target.tolerance * total_bytes
                or hist_bin.start.key == hist_bin.highest
            ):
                splitters[target] = nearest
            else:
                probes |= hist_bin.finer_probes()
        if not probes:
            return splitters
        bins = _build_histogram(sizes_df, sorted(probes))


def shard_by_bytes(
    df: DataFrame,
    order_by: Sequence[Column],
    size: Column,
    n_shards: int,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add each row's zero-based `shard` and its contiguous, zero-based `slot` in that shard, both following `order_by`.

    Rows that tie on `order_by` go to the same shard, in arbitrary slot order. A null or negative size counts as 0,
    empty input gives empty output, and existing `shard` or `slot` columns are overwritten. No task has to sort a
    whole shard: each is subdivided into ranges whose slot offsets are known from the exact row counts.

    Args:
        order_by: Integer columns to sort by, nulls first.
        size: The row size in bytes.
        tolerance: Maximum relative deviation from the mean shard size, unless individual rows are larger than that.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    key = _sort_key(order_by)
    sizes_df = materialize_as_table(
        df.select(key.alias("key"), greatest(size.cast("long"), lit(0)).alias("size"))
    )
    ranges_per_shard = math.ceil(get_shuffle_partitions(df) / n_shards)
    n_ranges = n_shards * ranges_per_shard
    shard_targets = [
        SplitTarget(i / n_shards, tolerance / 2 / n_shards) for i in range(1, n_shards)
    ]
    range_targets = [
        SplitTarget(i / n_ranges, 0.25 / n_ranges)
        for i in range(n_ranges)
        if i % ranges_per_shard
    ]
    splitters = find_splitters(sizes_df, shard_targets + range_targets)

    bounds = sorted(splitters.values())
    shard_bounds = sorted(splitters[target] for target in shard_targets)
    shard_starts = [0, *(bound.rows_below for bound in shard_bounds)]
    range_to_shard = [0, *(bisect_right(shard_bounds, bound) for bound in bounds)]
    slot_offsets = [
        0,
        *(
            bound.rows_below - shard_starts[shard]
            for bound, shard in zip(bounds, range_to_shard[1:])
        ),
    ]

    # Until the final step, `shard` holds the range index and `slot` holds the sort key.
    ranged_df = df.withColumn("slot", key).withColumn(
        "shard", _bisect_right(col("slot"), [b.key for b in bounds])
    )
    index_in_range = row_number().over(Window.partitionBy("shard").orderBy("slot")) - 1
    output_columns = {
        "shard": _literal_array(range_to_shard)[col("shard")].cast("int"),
        "slot": _literal_array(slot_offsets)[col("shard")].cast("long")
        + index_in_range,
    }
    return ranged_df.repartitionById(n_ranges, "shard").withColumns(output_columns)


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text (0 if null) plus its id."""
    return octet_length(text_or_empty()).cast("long") + ID_BYTES


def text_sort_key() -> Column:
    """Return a text hash to sort documents by, which mixes sources evenly and keeps duplicate texts adjacent."""
    return xxhash64(text_or_empty())


def write_document_shards(
    docs_df: DataFrame, output_dir: str, n_shards: int
) -> DataFrame:
    """Write `docs_df` as Parquet to a new directory, partitioned by `shard` and including each row's `slot`.

    Duplicate texts share a shard unless balancing requires splitting them. Returns the rows read back from storage.
    """
    sharded_df = shard_by_bytes(
        docs_df, [text_sort_key(), col("doc_id")], document_size(), n_shards
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
