"""Overdue refill alerts per customer and category, triggered by event-time timers.

A customer's purchases in a category are grouped into streaks, where each purchase is on or before the previous one's
due date. Only the last purchase in a streak can be overdue, so only streaks are stored. A late-arriving line that
merges two streaks retracts the alert between them.

Purchases with the same category and date have the same due date and share one timer, so state size is independent of
the number of customers. A timer fires and is removed once any customer's lines advance event time past its due date.
"""

from collections import deque
from collections.abc import Iterator
from datetime import date

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lead,
    lit,
    timestamp_seconds,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillscope.functions.dates import from_micros
from tillscope.operators.products import attach_product_group
from tillscope.operators.transactions import retail_lines
from tillscope.scaling.chains import merge_intervals
from tillscope.scaling.joins import lookup_table, skew_join
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources.partitioned import MergeTable, partition_by_hash
from tillscope.sources.schemas import TIMESTAMP
from tillscope.streaming.event_time import ArrivalLog, union_with_arrivals
from tillscope.streaming.sinks import union_with_stored_rows, write_batches

CUSTOMER_CATEGORY_KEY = ["email", "hier1_type"]
TIMER_KEY = ["hier1_type", "day"]
TIMER_SCHEMA = "hier1_type string, day int"
UNIX_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


def get_expired_timers(purchases: DataFrame, refill_days: int) -> DataFrame:
    """Return a stream that emits each purchased category and `purchase_date` once it is older than `refill_days`.

    Dates are encoded as one second per day since year 1, which keeps any date within the range supported by Spark
    watermarks and pandas. The watermark delay is the refill period plus half a day, so the watermark passes a purchase
    exactly when it becomes overdue. Only purchases that are overdue on arrival are dropped, and these need no timer.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(TIMER_KEY).aggregate(
                []
            ).to_batches()

    def update_timer_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        deque(pdf_iter, maxlen=0)
        if (expiry_ms := 1000 * int(key[1])) < state.getCurrentWatermarkMs():
            state.remove()
            yield pd.DataFrame([key], columns=TIMER_KEY)
        else:
            state.update((expiry_ms,))
            state.setTimeoutTimestamp(expiry_ms)

    timer_keys = purchases.select(
        "hier1_type", (unix_date("purchase_date") + UNIX_EPOCH_ORDINAL).alias("day")
    )
    # Spark does no partial aggregation before a custom stateful operator, so deduplicate hot keys before the shuffle.
    deduplicated = timer_keys.mapInArrow(deduplicate_within_batches, TIMER_SCHEMA)
    watermarked = deduplicated.withColumn(
        "tick", timestamp_seconds("day")
    ).withWatermark("tick", f"{refill_days}.5 seconds")
    timeout = GroupStateTimeout.EventTimeTimeout
    expired = watermarked.groupBy(*TIMER_KEY).applyInPandasWithState(
        update_timer_state, TIMER_SCHEMA, "expiry_ms long", "append", timeout
    )
    return expired.select(
        "hier1_type",
        date_from_unix_date(col("day") - UNIX_EPOCH_ORDINAL).alias("purchase_date"),
    )


class RefillAlerts:
    """Manages the refill alert stream's tables under `base_path`.

    Attributes:
        streaks: One row per streak, with its `first_date`, last `purchase_date`, `due_date`, `refilled_on` (the start
            of the next streak) and `is_overdue` flag.
        arrivals: Per-batch counts of purchases received and of those already overdue on arrival.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, settings: Settings = DEFAULTS
    ) -> None:
        self._days = settings.refill_days
        self.streaks = MergeTable(
            spark,
            f"{base_path}/table",
            partition_by_hash(*CUSTOMER_CATEGORY_KEY, buckets=settings.key_buckets),
        )
        self.arrivals = ArrivalLog(
            spark, f"{base_path}/arrivals", delay_minutes=(self._days + 1) * 24 * 60
        )

    def keep(self, lines: DataFrame, catalog: DataFrame) -> DataStreamWriter:
        """Build a stream writer for priced lines, using retail lines with a date, category and positive quantity."""
        categories = catalog.select("sku", "hier1_type")
        sales = attach_product_group(
            retail_lines(lines).where(col("sku_qty") > 0), categories
        )
        purchases = sales.select(
            *CUSTOMER_CATEGORY_KEY, to_date("created_timestamp").alias("purchase_date")
        ).dropna()
        stream = union_with_arrivals(
            get_expired_timers(purchases, self._days), purchases
        )
        return write_batches(stream, [self.arrivals.log, self.streaks], self._store)

    def read(self) -> DataFrame:
        """Return all alerts to date. A repurchase after the due date keeps the alert and sets its `refilled_on`."""
        return (
            self.streaks.read()
            .where("is_overdue")
            .select(*CUSTOMER_CATEGORY_KEY, "purchase_date", "due_date", "refilled_on")
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute and upsert the streaks of each customer and category with a new purchase or an expired timer."""
        batch, max_event_times = self.arrivals.admit(
            batch, batch_id, lines=col("purchase_date").cast(TIMESTAMP)
        )
        purchases = batch.where("is_arrival").select(
            *CUSTOMER_CATEGORY_KEY,
            col("purchase_date").alias("first_date"),
            "purchase_date",
        )
        keys = purchases.select(*CUSTOMER_CATEGORY_KEY)
        expired_timers = batch.where(~col("is_arrival")).select(
            "hier1_type", "purchase_date"
        )
        if self.streaks.exists() and not expired_timers.isEmpty():
            expired_streaks = skew_join(
                self.streaks.read(),
                lookup_table(expired_timers),
                expired_timers.columns,
                "left_semi",
            )
            keys = keys.union(
                expired_streaks.where(~col("is_overdue")).select(*CUSTOMER_CATEGORY_KEY)
            )
        affected_keys = self.streaks.locate(keys)
        intervals = union_with_stored_rows(
            purchases, self.streaks, affected_keys
        ).select(
            *CUSTOMER_CATEGORY_KEY,
            unix_date("first_date").alias("start"),
            unix_date("purchase_date").alias("end"),
        )
        first_date = date_from_unix_date("start")
        last_date = date_from_unix_date("end")
        streaks = merge_intervals(intervals, CUSTOMER_CATEGORY_KEY, self._days).select(
            *CUSTOMER_CATEGORY_KEY,
            first_date.alias("first_date"),
            last_date.alias("purchase_date"),
            (last_date + self._days).alias("due_date"),
            lead(first_date)
            .over(Window.partitionBy(*CUSTOMER_CATEGORY_KEY).orderBy("start"))
            .alias("refilled_on"),
            (
                last_date + self._days
                < to_date(from_micros(lit(max_event_times["lines"]).cast("long")))
            ).alias("is_overdue"),
        )
        self.streaks.merge(streaks, affected_keys, version=batch_id)
