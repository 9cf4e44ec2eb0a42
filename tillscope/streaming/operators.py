"""Streaming versions of the batch operators. Each takes a stream and returns a writer for the caller to start.

Per-order state is stored in tables versioned by batch ID, and a batch looks up only the orders that it affects. Nothing
depends on processing time, and no order has to fit into a single state value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillscope.functions.dates import sale_day
from tillscope.functions.measures import sorted_set, total
from tillscope.functions.money import line_gross
from tillscope.operators.attribution import CONVERSION_COLUMNS, RECIPIENT_KEYS
from tillscope.operators.baskets import map_lines_to_items
from tillscope.operators.products import attach_product_group
from tillscope.operators.staff import StaffRules
from tillscope.operators.transactions import (
    is_priceable,
    retail_lines,
    transaction_master,
)
from tillscope.scaling.joins import get_shuffle_partitions, skew_join
from tillscope.scaling.pairs import count_pairs
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources.partitioned import AppendTable, MergeTable
from tillscope.streaming.sinks import (
    deduplicate_across_batches,
    merge_increments,
    upsert_into,
    write_batches,
)

ORDER_STATUS_FEED_COLUMNS = [
    "row_seq",
    "transaction_id",
    "exported_at",
    "sku_qty",
    "subtotal",
    "financial_status",
]
# Each partition's orders are priced in this many buckets. Buckets over LOT_ROWS (e.g. a huge order) are redistributed.
BUCKETS_PER_PARTITION = 4
LOT_ROWS = 500_000


def upsert_transaction_master(
    export: DataFrame,
    received: AppendTable,
    master: MergeTable,
    staff: StaffRules,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Reprice an order whenever new rows arrive for it, and replace its lines in `master`, which is keyed by order.

    Input rows accumulate in `received`, which has the same layout. They are shuffled once, into buckets that are priced
    and written without another shuffle. If a batch has too many orders to broadcast, their partitions are repriced in
    full, which is cheaper than filtering both tables by order.
    """
    bucket = received.layout.partition * BUCKETS_PER_PARTITION + pmod(
        F.hash("transaction_id"), BUCKETS_PER_PARTITION
    )

    def reprice_batch(batch: DataFrame, batch_id: int) -> None:
        received.append(batch, version=batch_id)
        affected = received.locate(received.added_by(batch_id))
        df = (
            received.rows_for(affected)
            if affected.are_broadcast
            else received.in_partitions(affected.partitions)
        )
        df = df.withColumn("lot", bucket)
        hot_buckets = [
            row.lot
            for row in df.groupBy("lot")
            .count()
            .filter(col("count") > LOT_ROWS)
            .collect()
        ]
        is_hot = col("lot").isin(hot_buckets)
        bucketed = df.filter(~is_hot).repartition(
            max(get_shuffle_partitions(df), len(affected.partitions)), "lot"
        )
        prepartitioned = [transaction_master(bucketed, staff, settings, lot="lot")]
        skewed = (
            transaction_master(df.filter(is_hot), staff, settings)
            if hot_buckets
            else prepartitioned[0].limit(0)
        )
        if affected.are_broadcast:
            master.merge(skewed, affected, batch_id, prepartitioned)
        else:
            master.replace_partitions(
                skewed, affected.partitions, batch_id, prepartitioned
            )

    return write_batches(
        export.filter(col("transaction_id").isNotNull()),
        [received, master],
        reprice_batch,
    )


def upsert_weekly_demand(
    export: DataFrame, target: MergeTable, window_days: int = 7
) -> DataStreamWriter:
    """Upsert line count, units and gross per SKU over windows that slide daily, keyed by `sku` and `window_start`."""
    totals = (
        export.filter(
            col("sku").isNotNull()
            & col("created_timestamp").isNotNull()
            & is_priceable()
        )
        .select("sku", "sku_qty", sale_day(), line_gross().alias("gross"))
        .withColumn(
            "window_start",
            explode(
                array(*(col("sale_date") - offset for offset in range(window_days)))
            ),
        )
        .groupBy("sku", "window_start")
        .agg(
            count("*").alias("line_count"),
            total("sku_qty").alias("units"),
            total("gross").alias("gross"),
        )
    )
    return upsert_into(target, totals)


def append_promo_conversions(
    export: DataFrame,
    promo_days: DataFrame,
    audience: DataFrame,
    conversions: AppendTable,
) -> DataStreamWriter:
    """Append a row as soon as a recipient orders a promoted product, without waiting for the order's header.

    Args:
        export: A stream of export rows.
        promo_days: Each promotion name, SKU and `sale_date` on offer. Every batch reads it, so materialize it.
        audience: One row per mailing list and recipient. Should also be materialized.
        conversions: The table to append to.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        promoted_lines = batch.withColumn("sale_date", sale_day()).join(
            promo_days, ["sku", "sale_date"]
        )
        matches = skew_join(promoted_lines, audience, RECIPIENT_KEYS, "left_semi")
        conversions.append(matches.select(*CONVERSION_COLUMNS), version=batch_id)

    return write_batches(
        export.filter(col("transaction_id").isNotNull() & is_priceable()),
        [conversions],
        append_batch,
    )


def upsert_customer_stats(
    lines: DataFrame, catalog: DataFrame, seen: AppendTable, stats: MergeTable
) -> DataStreamWriter:
    """Upsert each customer's order count and latest purchase time, keyed by `email`.

    Each (order, email) pair is counted once, when it is first added to `seen`, which is keyed by order.
    """
    dedup_keys = ["transaction_id", "email"]

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        return df.groupBy("email").agg(
            total("tot_trans_count").alias("tot_trans_count"),
            F.max("last_trans_date").alias("last_trans_date"),
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        orders = deduplicate_across_batches(
            batch.select(*dedup_keys), seen, batch_id, dedup_keys
        ).withColumn("tot_trans_count", lit(1))
        purchase_times = batch.select(
            "email", col("created_timestamp").alias("last_trans_date")
        )
        increments = aggregate_by_customer(
            orders.unionByName(purchase_times, allowMissingColumns=True)
        )
        merge_increments(stats, increments, aggregate_by_customer, batch_id)

    return write_batches(
        attach_product_group(lines, catalog.select("sku")), [seen, stats], upsert_batch
    )


def get_latest_order_status(df: DataFrame) -> DataFrame:
    """Return one row per order summarizing its latest version. Expects deduplicated follow-up rows."""
    header_row_seq = when(col("subtotal").isNotNull(), col("row_seq"))
    version_aggs = {
        "line_count": count("*"),
        "units": total("sku_qty"),
        "subtotal": min_by("subtotal", header_row_seq),
        "financial_status": min_by("financial_status", header_row_seq),
    }
    return (
        df.groupBy("transaction_id", "exported_at")
        .agg(*(expr.alias(name) for name, expr in version_aggs.items()))
        .groupBy("transaction_id")
        .agg(
            F.max("exported_at").alias("exported_at"),
            count("*").alias("version_count"),
            *(max_by(name, "exported_at").alias(name) for name in version_aggs),
        )
    )


def build_order_status_writer(
    reexports: DataFrame, seen: AppendTable, orders: MergeTable
) -> DataStreamWriter:
    """Upsert each amended order's latest status. `seen` stores deduplicated rows; both tables are keyed by order."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        affected = seen.locate(
            deduplicate_across_batches(batch, seen, batch_id, ["row_seq"])
        )
        orders.merge(
            get_latest_order_status(seen.rows_for(affected)), affected, version=batch_id
        )

    order_rows = reexports.filter(col("transaction_id").isNotNull()).select(
        *ORDER_STATUS_FEED_COLUMNS
    )
    return write_batches(order_rows, [seen, orders], upsert_batch)


def build_pair_counts_writer(
    lines: DataFrame,
    catalog: DataFrame,
    seen: AppendTable,
    pairs: MergeTable,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Incrementally maintain the result of `count_pairs` over all baskets, keyed by both items.

    `seen`, which is keyed by order, stores the distinct items of each basket. When a basket gains items, its previous
    pairs are retracted and its current pairs are added.
    """

    def aggregate_by_pair(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*pairs.keys).agg(
            F.sum("cross_count").alias("cross_count")
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        new_items = deduplicate_across_batches(batch, seen, batch_id, batch.columns)
        baskets = (
            seen.rows_for(new_items)
            .unionByName(
                new_items.withColumn("added", col("item")), allowMissingColumns=True
            )
            .groupBy("transaction_id")
            .agg(sorted_set("item").alias("items"), collect_set("added").alias("added"))
        )
        before = struct(
            array_except("items", "added").alias("items"), lit(-1).alias("sign")
        )
        after = struct("items", lit(1).alias("sign"))
        increments = count_pairs(
            baskets.select(inline(array(before, after))), weight=col("sign")
        )
        merge_increments(
            pairs,
            increments.filter(col("cross_count") != 0),
            aggregate_by_pair,
            batch_id,
        )

    items = map_lines_to_items(retail_lines(lines), catalog, settings.hierarchy_level)
    return write_batches(
        items.select("transaction_id", "item"), [seen, pairs], upsert_batch
    )
