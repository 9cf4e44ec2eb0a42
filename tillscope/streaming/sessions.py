"""Sessionize the stream of export rows into shopping sessions.

Spark's session window tracks open sessions and evicts each once the watermark passes it. State holds only start and
end times, so even a continuously active marketplace email needs just one small entry. Orders and amounts are aggregated
from the received rows when a session closes, and recomputed if a late row extends it or merges it with another.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    session_window,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tillscope.functions.dates import from_micros, to_micros
from tillscope.functions.measures import total
from tillscope.functions.money import line_gross
from tillscope.operators.transactions import has_email, is_priceable
from tillscope.scaling.chains import with_chain
from tillscope.scaling.joins import lookup_table_with_metrics, shuffle_join, skew_join
from tillscope.scaling.scratch import materialize, materialize_as_table
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources.partitioned import (
    AppendTable,
    MergeTable,
    PartitionedTable,
    partition_by_time,
)
from tillscope.sources.schemas import MONEY_TOTAL, TIMESTAMP
from tillscope.streaming.event_time import (
    MICROS_PER_MINUTE,
    ArrivalLog,
    union_with_arrivals,
    with_event_time,
)
from tillscope.streaming.sinks import write_batches

MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def _build_interval_columns(start_col: str, end_col: str) -> Sequence[Column]:
    return (
        col("email"),
        to_micros(col(start_col)).alias("start"),
        to_micros(col(end_col)).alias("end"),
    )


def _read_rows_in_range(
    table: PartitionedTable,
    time_col: str,
    intervals: DataFrame,
    lower_bound: Column,
    upper_bound: Column,
) -> DataFrame:
    """Read each email's rows between the inclusive bounds, which are aggregates over `intervals` in microseconds.

    The table must be partitioned by `time_col`. A null `upper_bound` leaves the range open-ended.
    """
    bounds = intervals.groupBy("email").agg(
        from_micros(lower_bound).alias(time_col),
        from_micros(upper_bound).alias("latest"),
    )
    bounds, metrics = lookup_table_with_metrics(
        bounds, partition=F.min(table.layout.partition)
    )
    recent_rows = table.in_partitions(
        () if metrics["partition"] is None else range(metrics["partition"], sys.maxsize)
    )
    joined = skew_join(
        recent_rows, bounds.withColumnRenamed(time_col, "earliest"), "email"
    )
    return joined.filter(
        col(time_col).between(col("earliest"), coalesce("latest", time_col))
    ).drop("earliest", "latest")


class ShoppingSessions:
    """Manages the session stream's tables under `base_path`. The checkpoint must be at `<base_path>/checkpoint`.

    Attributes:
        closed: Sessions closed by the watermark or created from late rows.
        arrivals: Per-batch counts of received rows and late rows.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, settings: Settings = DEFAULTS
    ) -> None:
        self._spark = spark
        self._folder = base_path
        self._settings = settings
        self._gap = settings.session_gap_minutes * MICROS_PER_MINUTE
        self._received = AppendTable(
            spark,
            f"{base_path}/received",
            partition_by_time("created_timestamp", settings=settings),
        )
        self.closed = MergeTable(
            spark,
            f"{base_path}/table",
            partition_by_time("session_end", "email", settings=settings),
        )
        self.arrivals = ArrivalLog(
            spark, f"{base_path}/arrivals", settings.stream_delay_minutes
        )

    def keep(self, export: DataFrame) -> DataStreamWriter:
        """Build a stream writer for export rows, using those with a transaction ID, timestamp, price and email.

        Enables `MERGE_BEFORE_SHUFFLE` on the Spark session, which does not affect results. Without it, every row for
        a hot email would be shuffled to the single task that holds its state.
        """
        export.sparkSession.conf.set(MERGE_BEFORE_SHUFFLE, True)
        valid_rows = export.dropna(
            subset=["transaction_id", "created_timestamp"]
        ).filter(is_priceable() & has_email())
        events = valid_rows.select(
            "email", "created_timestamp", "transaction_id", line_gross().alias("gross")
        )
        watermarked = with_event_time(
            events, "created_timestamp", "instant", self._settings.stream_delay_minutes
        )
        windows = watermarked.groupBy(
            "email",
            session_window("instant", f"{self._settings.session_gap_minutes} minutes"),
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            batch = self.arrivals.admit(
                batch, batch_id, order_export=col("created_timestamp")
            ).batch
            self._received.append(
                batch.filter("is_arrival").select(*events.columns), version=batch_id
            )
            late_intervals = batch.filter("is_late").select(
                *_build_interval_columns("created_timestamp", "created_timestamp")
            )
            sessions, affected_keys = self._around(
                batch.filter(~col("is_arrival"))
                .select(*late_intervals.columns)
                .union(late_intervals)
            )
            self.closed.merge(sessions, affected_keys, version=batch_id)

        stream = union_with_arrivals(self._spans_of(windows.count()), events)
        return write_batches(
            stream, [self.arrivals.log, self._received, self.closed], process_batch
        )

    def still_open(self) -> DataFrame:
        """Read open sessions from the last batch's state store as `email`, `start` and `end` (in microseconds)."""
        state = self._spark.read.format("statestore").load(f"{self._folder}/checkpoint")
        return self._spans_of(state.select("value.*"))

    def read(self) -> DataFrame:
        """Return all sessions, including open ones. The stream must be stopped and its last run must have completed."""
        sessions, affected_keys = self._around(materialize(self.still_open()))
        return sessions.unionByName(
            self.closed.read().join(affected_keys, self.closed.keys, "left_anti")
        )

    def _spans_of(self, windows: DataFrame) -> DataFrame:
        start, end = (
            unix_micros(col("session_window")[field]) for field in ("start", "end")
        )
        return windows.select(
            "email", start.alias("start"), (end - self._gap).alias("end")
        )

    def _around(self, intervals: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the sessions containing `intervals`, plus their keys and those of stored sessions merged into them.

        Rows later than all of an email's intervals and stored sessions belong to open sessions and are counted on close.
        """
        all_intervals = intervals.withColumns(
            {"is_new": lit(True), "stored_end": lit(None).cast(TIMESTAMP)}
        )
        if self.closed.exists():
            merge_candidates = _read_rows_in_range(
                self.closed,
                "session_end",
                intervals,
                F.min("start") - self._gap,
                lit(None).cast("long"),
            )
            all_intervals = all_intervals.union(
                merge_candidates.select(
                    *_build_interval_columns("session_start", "session_end"),
                    lit(False),
                    "session_end",
                )
            )
        events = _read_rows_in_range(
            self._received,
            "created_timestamp",
            all_intervals,
            F.min("start"),
            F.max("end"),
        )
        event_intervals = events.select(
            *_build_interval_columns("created_timestamp", "created_timestamp"),
            "transaction_id",
            "gross",
        )
        sessionized = with_chain(
            all_intervals.unionByName(event_intervals, allowMissingColumns=True),
            ["email"],
            self._gap,
        )
        # Keep each stored session as a separate row alongside the merged totals. Collecting a list would force a sort.
        totals = sessionized.groupBy(
            "email", from_micros(col("chain")).alias("session_start"), "stored_end"
        ).agg(
            from_micros(F.max("end")).alias("session_end"),
            count_distinct("transaction_id").alias("orders"),
            count("transaction_id").alias("line_count"),
            total("gross").cast(MONEY_TOTAL).alias("gross"),
            bool_or("is_new").alias("is_new"),
        )
        totals = materialize_as_table(totals.filter(col("is_new").isNotNull()))
        sessions = totals.filter("is_new").drop("is_new", "stored_end")
        superseded_sessions = shuffle_join(
            totals.filter(~col("is_new")),
            sessions,
            ["email", "session_start"],
            "left_semi",
        )
        return sessions, sessions.select("email", "session_end").union(
            superseded_sessions.select("email", "stored_end")
        )
