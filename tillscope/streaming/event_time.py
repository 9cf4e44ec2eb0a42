"""Event-time handling for the shop's wall-clock timestamps, and tracking of rows that arrive behind the watermark.

Spark's stateful operators drop late rows with no side output. Each stream therefore also sends every input row directly
to the sink, which identifies the late ones by the same rule that Spark uses to set its watermark.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    when,
)

from tillscope.functions.dates import from_micros, to_micros
from tillscope.scaling.scratch import materialize_with_metrics, new_scratch_dir
from tillscope.sources.partitioned import AppendTable

MICROS_PER_MINUTE = 60_000_000


def with_event_time(
    df: DataFrame, time_col: str, event_time_col: str, delay_minutes: int
) -> DataFrame:
    """Add a watermarked event-time column, reading the wall-clock `time_col` as UTC to avoid daylight saving shifts."""
    event_time = timestamp_micros(to_micros(col(time_col)))
    return df.withColumn(event_time_col, event_time).withWatermark(
        event_time_col, f"{delay_minutes} minutes"
    )


def union_with_arrivals(results: DataFrame, input_rows: DataFrame) -> DataFrame:
    """Union an operator's results with its input rows, flagging the input rows with `is_arrival`."""
    arrivals = input_rows.withColumn("is_arrival", lit(True))
    return results.withColumn("is_arrival", lit(False)).unionByName(
        arrivals, allowMissingColumns=True
    )


class IngestedBatch(NamedTuple):
    """A materialized `batch` with an `is_late` column, and each feed's `latest` event time so far, in microseconds."""

    batch: DataFrame
    latest: dict[str, int | None]


class ArrivalLog:
    """A `log` with one row per batch and feed: its `row_count`, its `late_count` and the `latest` event time so far.

    A row is late if it is at least `delay_minutes` behind the latest event time of the feed's earlier batches. Spark's
    watermark starts at the Unix epoch and never exceeds that threshold, so every row Spark drops is flagged as late.
    """

    def __init__(self, spark: SparkSession, path: str, delay_minutes: int) -> None:
        self._spark = spark
        self._delay = delay_minutes * MICROS_PER_MINUTE
        self.log = AppendTable(spark, path)

    def admit(
        self, batch: DataFrame, batch_id: int, **event_times: Column
    ) -> IngestedBatch:
        """Materialize and log a `union_with_arrivals` batch. Each feed's event time must be null for other feeds."""
        latest = dict.fromkeys(event_times)
        metric_exprs = {}
        is_late = lit(False)
        if batch_id > 0:
            latest.update(
                self.log.added_by(batch_id - 1)
                .select("feed", to_micros(col("latest")))
                .collect()
            )
        for feed, event_time in event_times.items():
            micros = when(col("is_arrival"), to_micros(event_time))
            is_late_for_feed = (
                micros <= max((latest[feed] or 0) - self._delay, 0)
            ).eqNullSafe(True)
            is_late |= is_late_for_feed
            max_event_time = greatest(F.max(micros), lit(latest[feed]))
            metric_exprs[feed] = array(
                count(micros), count_if(is_late_for_feed), max_event_time
            )
        stored, metrics = materialize_with_metrics(
            batch.withColumn("is_late", is_late), self._store, **metric_exprs
        )
        entries = array(
            *(_build_log_entry(batch_id, feed, *metrics[feed]) for feed in event_times)
        )
        self.log.append(
            self._spark.range(1, numPartitions=1).select(inline(entries)),
            version=batch_id,
        )
        return IngestedBatch(stored, {feed: metrics[feed][-1] for feed in event_times})

    def _store(self, batch: DataFrame) -> DataFrame:
        """Write the batch and read it back in the caller's session, since a stateful stream's session disables AQE."""
        scratch_dir = new_scratch_dir(self._spark, "batch")
        batch.write.parquet(scratch_dir)
        return self._spark.read.schema(batch.schema).parquet(scratch_dir)


def _build_log_entry(
    batch_id: int, feed: str, row_count: int, late_count: int, latest: int | None
) -> Column:
    entry = struct(
        *map(lit, (batch_id, feed, row_count, late_count)),
        from_micros(lit(latest).cast("long")),
    )
    return entry.cast(
        "struct<batch_id: long, feed: string, row_count: long, late_count: long, latest: timestamp_ntz>"
    )
