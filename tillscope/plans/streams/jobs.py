"""Jobs that replay a stored table through a streaming query and return the sink table.

Each job keeps its feed directory, checkpoint and sink table in `<output_dir>/<job name>`. Rerunning with the same
`output_dir` resumes from the checkpoint and ingests new input rows and any files added to the feed.
"""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.baskets import rule_confidence
from tillscope.operators.promotions import get_promo_days
from tillscope.operators.transactions import HEADER_COLUMNS
from tillscope.plans.output import resolve_output_dir
from tillscope.scaling.joins import lookup_table
from tillscope.scaling.scratch import materialize_as_table
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop
from tillscope.sources.partitioned import (
    AppendTable,
    MergeTable,
    partition_by_hash,
    partition_by_order,
    partition_by_time,
)
from tillscope.streaming import operators as streams
from tillscope.streaming.feeds import run_available_now, replay, create_replay_stream
from tillscope.streaming.followups import OrderFollowups
from tillscope.streaming.refills import RefillAlerts
from tillscope.streaming.sessions import ShoppingSessions

LINE_FEED_COLUMNS = (
    "row_seq",
    "transaction_id",
    "email",
    "created_timestamp",
    "sku_qty",
    "sku_baseprice",
    "sku",
)
# Immutable columns only. Line revenue is excluded because it changes as more rows of the order arrive.
PURCHASE_FEED_COLUMNS = (*LINE_FEED_COLUMNS, "sku_wholesale", "sku_free")


def stream_transaction_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert streaming export rows into the transaction master, repricing an order as more of its rows arrive."""
    shop = Shop(spark, input_dir, settings)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_transaction_master"
    received = AppendTable(spark, f"{job_dir}/received", partition_by_order(settings))
    master = MergeTable(spark, f"{job_dir}/table", partition_by_order(settings))
    source_df = shop.export.select(
        *LINE_FEED_COLUMNS, "item_name", "subtotal", "shipping_street", *HEADER_COLUMNS
    )
    replay(
        source_df,
        lambda feed: streams.upsert_transaction_master(
            feed, received, master, shop.staff, settings
        ),
        job_dir,
    )
    return master.read()


def stream_weekly_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate demand per product from streaming orders over sliding seven-day windows."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_weekly_demand"
    weekly_demand = MergeTable(
        spark,
        f"{job_dir}/table",
        partition_by_time("window_start", "sku", settings=settings),
    )
    source_df = Shop(spark, input_dir, settings).export.select(*LINE_FEED_COLUMNS)
    replay(
        source_df,
        lambda feed: streams.upsert_weekly_demand(feed, weekly_demand),
        job_dir,
    )
    return weekly_demand.read()


def stream_promo_conversions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Emit a conversion as soon as a recipient orders a promoted product during the promotion."""
    shop = Shop(spark, input_dir, settings)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_promo_conversions"
    promo_days = lookup_table(get_promo_days(shop.offers_with_lists, "sku"))
    audience = lookup_table(shop.audience)
    conversions = AppendTable(spark, f"{job_dir}/table")
    source_df = shop.export.select(*LINE_FEED_COLUMNS)
    replay(
        source_df,
        lambda feed: streams.append_promo_conversions(
            feed, promo_days, audience, conversions
        ),
        job_dir,
    )
    return conversions.read()


def stream_customer_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each customer's order count and latest purchase from a stream of priced lines."""
    shop = Shop(spark, input_dir, settings)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_customer_stats"
    seen = AppendTable(spark, f"{job_dir}/seen", partition_by_order(settings))
    stats = MergeTable(
        spark,
        f"{job_dir}/table",
        partition_by_hash("email", buckets=settings.key_buckets),
    )
    source_df = shop.lines.select(*PURCHASE_FEED_COLUMNS)
    replay(
        source_df,
        lambda feed: streams.upsert_customer_stats(feed, shop.catalog, seen, stats),
        job_dir,
    )
    return stats.read()


def stream_order_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track the latest state of each changed order, handling duplicate and out-of-order follow-up exports."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_order_status"
    seen = AppendTable(spark, f"{job_dir}/seen", partition_by_order(settings))
    orders = MergeTable(spark, f"{job_dir}/table", partition_by_order(settings))
    source_df = Shop(spark, input_dir, settings).reexports.select(
        *streams.ORDER_STATUS_FEED_COLUMNS
    )
    replay(
        source_df,
        lambda feed: streams.build_order_status_writer(feed, seen, orders),
        job_dir,
    )
    return orders.read()


def stream_basket_correlations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update product group co-occurrence counts from streaming order lines, and return association rule confidence."""
    shop = Shop(spark, input_dir, settings)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_basket_correlations"
    pair_counts = MergeTable(
        spark, f"{job_dir}/table", partition_by_hash("ind_item", "dep_item")
    )
    seen = AppendTable(spark, f"{job_dir}/seen", partition_by_order(settings))
    source_df = shop.lines.select(*PURCHASE_FEED_COLUMNS)
    replay(
        source_df,
        lambda feed: streams.build_pair_counts_writer(
            feed, shop.catalog, seen, pair_counts, settings
        ),
        job_dir,
    )
    return rule_confidence(pair_counts.read())


def stream_shopping_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sessionize each customer's streaming orders, closing sessions once the watermark passes them.

    The result includes open sessions. Late row counts are recorded in the `arrivals` table.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_shopping_sessions"
    sessions = ShoppingSessions(spark, job_dir, settings)
    replay(
        Shop(spark, input_dir, settings).export.select(*LINE_FEED_COLUMNS),
        sessions.keep,
        job_dir,
        in_order=True,
    )
    return sessions.read()


def stream_order_followups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join streaming orders to their follow-up exports, and report records on either side that time out unmatched."""
    shop = Shop(spark, input_dir, settings)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_order_followups"
    export, reexports = (
        create_replay_stream(
            shop.read(name).select("row_seq", "transaction_id", timestamp_col),
            f"{job_dir}/feed/{name}",
            in_order=True,
        )
        for name, timestamp_col in (
            ("order_export", "created_timestamp"),
            ("order_reexports", "exported_at"),
        )
    )
    followups = OrderFollowups(spark, job_dir, settings)
    run_available_now(followups.keep(export, reexports), f"{job_dir}/checkpoint")
    return followups.read()


def stream_refill_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor a stream of priced lines and emit one alert when a customer is overdue to repurchase a category."""
    shop = Shop(spark, input_dir, settings)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_refill_alerts"
    alerts = RefillAlerts(spark, job_dir, settings)
    source_df = materialize_as_table(shop.lines.select(*PURCHASE_FEED_COLUMNS))
    replay(
        source_df, lambda feed: alerts.keep(feed, shop.catalog), job_dir, in_order=True
    )
    return alerts.read()
