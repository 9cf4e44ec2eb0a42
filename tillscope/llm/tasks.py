"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, pmod, xxhash64

from tillscope.llm.arrays import mark_run_starts
from tillscope.scaling.joins import get_shuffle_partitions

# Spark sizes batches by row count, and the intermediate arrays for a text are many times larger than the text itself.
SLICE_SIZE = 2 * 1024 * 1024
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * SLICE_SIZE,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}
SUM_BLOCK_VALUES = 16 * 1024
# Large jobs pre-aggregate each block's partial sums in groups, with one group per this many shuffle partitions.
PARTITIONS_PER_SUM = 128


def use_small_batches(spark: SparkSession) -> None:
    """Configure the session to read texts and send them to Python in batches of a few megabytes instead of tens."""
    for key, value in SMALL_BATCH_CONFIG.items():
        spark.conf.set(key, value)


@contextmanager
def batch_sizes_restored(spark: SparkSession) -> Iterator[None]:
    """Undo `use_small_batches` on exit, so that later jobs on narrow tables use large batches again."""
    original_config = {key: spark.conf.get(key) for key in SMALL_BATCH_CONFIG}
    try:
        yield
    finally:
        for key, value in original_config.items():
            spark.conf.set(key, value)


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_slices(column: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Iterate over row slices of about `size` bytes or list elements each. An oversized row is never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(column).fill_null(0).to_numpy(), dtype=np.int64)
    start_rows = np.flatnonzero(mark_run_starts(end_offsets // size)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*start_rows, len(column)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices that each hold about `size` bytes of `column`."""
    yield from (
        batch[rows] for batch in batches for rows in iter_slices(batch[column], size)
    )
    release_memory()


def apply_arrow_udf(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply `func` to `column` one slice at a time, as an Arrow UDF that returns `return_type`."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(batch, size):
                yield func(batch[rows])
        release_memory()

    return arrow_udf(run, return_type)(column)


def sum_batches(
    table: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum all batches of `table` into an array of doubles, calling `accumulate` to add each batch in place.

    Each task computes its own partial sum. The partial sums are split into blocks and merged by separate tasks, so
    the driver collects only one copy of the array, regardless of the number of tasks.
    """
    schema = "block int, values binary"

    def to_record_batch(block: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": pa.array([block], pa.int32()), "values": [values.tobytes()]}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            accumulate(partial_sum, batch)
        for block, start in enumerate(range(0, partial_sum.size, SUM_BLOCK_VALUES)):
            values = partial_sum.ravel()[start : start + SUM_BLOCK_VALUES]
            if values.any():
                yield to_record_batch(block, values)

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, values in zip(batch["block"].to_pylist(), batch["values"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(values.as_buffer())
        return (to_record_batch(block, values) for block, values in sums.items())

    sums_df = table.mapInArrow(sum_partition, schema)
    if (n_groups := get_shuffle_partitions(table) // PARTITIONS_PER_SUM) > 1:
        sums_df = sums_df.repartition(
            "block", pmod(xxhash64("values"), n_groups)
        ).mapInArrow(merge_sums, schema)
    sums_df = sums_df.repartition("block").mapInArrow(merge_sums, schema)
    total = np.zeros(shape)
    for block, values in sums_df.collect():
        total.ravel()[block * SUM_BLOCK_VALUES : (block + 1) * SUM_BLOCK_VALUES] = (
            np.frombuffer(values)
        )
    return total
