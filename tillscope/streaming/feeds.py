"""Streaming sources backed by directories of incoming Parquet files."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillscope.scaling.scratch import materialize
from tillscope.sources import files

FILES_PER_BATCH = 1000


class ChangedInputError(ValueError):
    """Raised when already ingested rows are changed or removed in the input, since a stream cannot retract them."""


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the files that land anywhere under `feed_dir`. A backlog is processed in batches of bounded size."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(feed_dir)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start or resume a streaming query and block until it has processed all available data."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def _split_into_deliveries(
    df: DataFrame, count: int, in_order: bool
) -> list[DataFrame]:
    """Assign each row a `delivery`: by hash in one DataFrame, or with one DataFrame per `row_seq` range if ordered."""
    if not in_order:
        return [df.withColumn("delivery", pmod(xxhash64("row_seq"), count))]
    min_seq, max_seq = df.agg(F.min("row_seq"), F.max("row_seq")).first()
    bounds = (
        []
        if min_seq is None
        else [min_seq + (max_seq + 1 - min_seq) * i // count for i in range(count + 1)]
    )
    chunks = (
        df.filter(col("row_seq").between(start, stop - 1))
        for start, stop in pairwise(bounds)
    )
    return [chunk.withColumn("delivery", lit(i)) for i, chunk in enumerate(chunks)]


def _append_new_rows(
    df: DataFrame, path: str, num_deliveries: int, in_order: bool
) -> int:
    """Append the rows of `df` that are not yet stored at `path`, and return the number of files added for them."""
    spark = df.sparkSession

    def read_stored() -> DataFrame:
        return spark.read.schema(df.schema).parquet(path, recursiveFileLookup=True)

    files.touch(spark, f"{path}/_started")
    existing_file_count = len(read_stored().inputFiles())
    new_rows = df
    if existing_file_count:
        if not read_stored().exceptAll(df).isEmpty():
            raise ChangedInputError(
                f"Rows that {path} has fed to the stream are changed or gone: use a new folder"
            )
        new_rows = materialize(df.exceptAll(read_stored()))
    for delivery in _split_into_deliveries(new_rows, num_deliveries, in_order):
        delivery.write.parquet(path, mode="append", partitionBy="delivery")
    if not (new_file_count := len(read_stored().inputFiles()) - existing_file_count):
        # Force a batch with an empty file: only a batch creates a stream's tables or fires timers left due at shutdown.
        df.limit(0).write.parquet(path, mode="append")
    return new_file_count


def create_replay_stream(
    df: DataFrame, feed_dir: str, num_batches: int = 3, in_order: bool = False
) -> DataFrame:
    """Write `df` unchanged to `feed_dir` and return a stream that reads it in several batches.

    As with real deliveries, batches ignore order boundaries and event time, unless `in_order` makes them follow
    `row_seq`. Repeated calls append only new rows. Other files may land in the feed at any time.
    """
    new_file_count = _append_new_rows(df, f"{feed_dir}/replayed", num_batches, in_order)
    return read_feed(
        df.sparkSession,
        feed_dir,
        df.schema,
        math.ceil(new_file_count / num_batches) or FILES_PER_BATCH,
    )


def replay(
    df: DataFrame,
    build_sink: Callable[[DataFrame], DataStreamWriter],
    path: str,
    num_batches: int = 3,
    in_order: bool = False,
) -> None:
    """Backfill a stream by replaying `df` through `<path>/feed`, or resume it from `<path>/checkpoint`."""
    run_available_now(
        build_sink(create_replay_stream(df, f"{path}/feed", num_batches, in_order)),
        f"{path}/checkpoint",
    )
