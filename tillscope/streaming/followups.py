"""Stream-stream join of orders with their follow-up exports.

A full outer join emits matches as they occur, and unmatched rows once both watermarks have passed them, which also
evicts their state. A row that arrives behind its watermark never enters that join. It is matched against the stored
rows of its order instead and written immediately, as unmatched if there is no match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tillscope.scaling.joins import SALT_RUN_LOG2, skew_join
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources.partitioned import AppendTable, MergeTable, partition_by_order
from tillscope.sources.schemas import TIMESTAMP
from tillscope.streaming.event_time import (
    ArrivalLog,
    union_with_arrivals,
    with_event_time,
)
from tillscope.streaming.sinks import union_with_stored_rows, write_batches

PAIR_COLUMNS = ORDER, PLACED, FOLLOWED = (
    "transaction_id",
    "created_timestamp",
    "exported_at",
)
# An order's placements are salted into this many buckets of join state, and each follow-up is replicated to all.
LANES = 8


def _resolve_pair_statuses(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs, drop unmatched rows superseded by a match, and add `status` and `days_after`."""
    placed = col(PLACED)
    followed = col(FOLLOWED)
    null_ts = lit(None).cast(TIMESTAMP)

    def build_entry(placed_at: Column, followed_at: Column, is_valid: bool) -> Column:
        return struct(
            placed_at.alias(PLACED),
            followed_at.alias(FOLLOWED),
            lit(is_valid).alias("stands"),
        )

    entry = build_entry(placed, followed, True)
    with_retractions = array(
        entry,
        build_entry(placed, null_ts, False),
        build_entry(null_ts, followed, False),
    )
    is_match = placed.isNotNull() & followed.isNotNull()
    entries = pairs.select(
        ORDER, inline(when(is_match, with_retractions).otherwise(array(entry)))
    )
    valid_pairs = (
        entries.groupBy(*PAIR_COLUMNS)
        .agg(bool_and("stands").alias("stands"))
        .filter("stands")
    )
    status = (
        when(placed.isNull(), "followup_only")
        .when(followed.isNull(), "order_only")
        .otherwise("matched")
    )
    days_after = datediff(to_date(followed), to_date(placed))
    return valid_pairs.select(
        *PAIR_COLUMNS, status.alias("status"), days_after.alias("days_after")
    )


class OrderFollowups:
    """The follow-up join and its tables, stored under `base_dir`.

    A placement is an order ID and a creation time from its rows. A follow-up is an order ID and a re-export time.

    Attributes:
        decided: All matches, plus the placements and follow-ups no longer pending in the join, keyed by order.
        arrivals: Total and late row counts for each batch and input stream.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self._settings = settings
        self._received = AppendTable(
            spark, f"{base_dir}/received", partition_by_order(settings)
        )
        self.decided = MergeTable(
            spark, f"{base_dir}/table", partition_by_order(settings)
        )
        self.arrivals = ArrivalLog(
            spark, f"{base_dir}/arrivals", settings.stream_delay_minutes
        )

    def keep(self, export: DataFrame, reexports: DataFrame) -> DataStreamWriter:
        """Return a writer that joins the two streams. Rows with a null order ID or timestamp are ignored."""
        salt = (
            pmod(xxhash64(shiftright("row_seq", SALT_RUN_LOG2)), LANES)
            .cast("int")
            .alias("lane")
        )
        placements = export.select(ORDER, PLACED, salt).dropna()
        followups = reexports.select(ORDER, FOLLOWED).dropna()
        input_rows = placements.drop("lane").unionByName(
            followups, allowMissingColumns=True
        )
        stream = union_with_arrivals(self._joined(placements, followups), input_rows)
        return write_batches(
            stream, [self.arrivals.log, self._received, self.decided], self._store
        )

    def read(self) -> DataFrame:
        """Return all resolved pairs, with rows still pending in the join reported as unmatched."""
        return _resolve_pair_statuses(
            self.decided.read()
            .select(*PAIR_COLUMNS)
            .union(self._received.read().select(*PAIR_COLUMNS))
        )

    def _is_in_time(self) -> Column:
        """Check the exact time window as an equality, since Spark tries to derive watermarks from join inequalities."""
        deadline = col(PLACED) + expr(f"INTERVAL {self._settings.followup_days} DAYS")
        return least(greatest(FOLLOWED, PLACED), deadline) == col(FOLLOWED)

    def _joined(self, placements: DataFrame, followups: DataFrame) -> DataFrame:
        delay = self._settings.stream_delay_minutes
        left = with_event_time(placements, PLACED, "placed", delay).dropDuplicates()
        right = with_event_time(
            followups.withColumnRenamed(ORDER, "amended"), FOLLOWED, "followed", delay
        )
        right = right.dropDuplicates().withColumn(
            "visited", explode(lit(list(range(LANES))))
        )
        # This bound lets Spark evict state. It has an extra day, as daylight saving affects adding days to an instant.
        upper_bound = col("placed") + expr(
            f"INTERVAL {self._settings.followup_days + 1} DAYS"
        )
        is_in_range = (col("followed") >= col("placed")) & (
            col("followed") <= upper_bound
        )
        keys_match = (col(ORDER) == col("amended")) & (col("lane") == col("visited"))
        joined = left.join(
            right, keys_match & is_in_range & self._is_in_time(), "full_outer"
        )
        return joined.select(coalesce(ORDER, "amended").alias(ORDER), PLACED, FOLLOWED)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.arrivals.admit(
            batch, batch_id, order_export=col(PLACED), order_reexports=col(FOLLOWED)
        ).batch
        self._received.append(
            batch.filter("is_arrival").select(*PAIR_COLUMNS, "is_late").distinct(),
            version=batch_id,
        )
        affected = self.decided.locate(batch)
        late_pairs = self._late_pairs(self._received.rows_for(affected))
        pairs = batch.filter(~col("is_arrival")).select(*PAIR_COLUMNS).union(late_pairs)
        self.decided.merge(
            _resolve_pair_statuses(
                union_with_stored_rows(pairs, self.decided, affected)
            ),
            affected,
            version=batch_id,
        )

    def _late_pairs(self, received: DataFrame) -> DataFrame:
        """Return the pairs that the streaming join misses: late rows, and every match involving a late row."""
        placements = received.select(
            ORDER, PLACED, col("is_late").alias("placed_late")
        ).dropna()
        pairs = skew_join(
            placements, received.select(ORDER, FOLLOWED, "is_late").dropna(), ORDER
        )
        matches = pairs.filter(
            (col("placed_late") | col("is_late")) & self._is_in_time()
        )
        return matches.select(*PAIR_COLUMNS).union(
            received.filter("is_late").select(*PAIR_COLUMNS)
        )
