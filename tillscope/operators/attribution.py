"""Attribution of sales to promotions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    explode_outer,
    flatten,
    lit,
    min_by,
    trim,
    upper,
    when,
)

from tillscope.functions.dates import sale_day
from tillscope.functions.measures import total
from tillscope.operators.promotions import active_promos, fill_unknown, get_promo_days
from tillscope.operators.series import aggregate_daily_units
from tillscope.operators.transactions import (
    NO_DISCOUNT_CODE,
    filter_dated_lines,
    retail_lines,
)
from tillscope.scaling.joins import (
    BROADCAST_LIMIT_BYTES,
    lookup_table,
    shuffle_join,
    split_by_bloom_filter,
    skew_join,
)
from tillscope.scaling.pairs import split_into_chunks, explode_chunk_pairs
from tillscope.scaling.scratch import materialize

RECIPIENT_KEYS = ["event_name", "email"]
CONVERSION_COLUMNS = [
    "row_seq",
    "event_name",
    "transaction_id",
    "email",
    "sku",
    "sale_date",
    "sku_qty",
]


def count_active_promos(events: Column) -> Column:
    """Return the size of a promotions array, or 0 if it is null."""
    return coalesce(array_size(events), lit(0))


def tag_sales_with_promos(lines: DataFrame, daily_promos: DataFrame) -> DataFrame:
    """Add each line's `sale_date` and the `events` array from `active_promos` for its SKU and date, empty if none."""
    return (
        lines.withColumn("sale_date", sale_day())
        .join(lookup_table(daily_promos), ["sku", "sale_date"], "left")
        .select(
            *lines.columns, "sale_date", coalesce("events", array()).alias("events")
        )
    )


def sales_and_events(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Tag each line with the promotions active for its SKU and date, regardless of customer or discount code."""
    tagged_lines = tag_sales_with_promos(lines, active_promos(offers))
    return tagged_lines.withColumn("numevents", count_active_promos(col("events")))


def join_lines_to_offers(
    lines: DataFrame, offers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per line and matching promotion, with promotions keyed by name and the offer columns in `by`."""
    promo_days = lookup_table(get_promo_days(offers, *by, "sku"))
    return lines.withColumn("sale_date", sale_day()).join(
        promo_days, ["sku", "sale_date"]
    )


def match_conversions(
    lines: DataFrame, offers: DataFrame, audience: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Filter `join_lines_to_offers` to buyers on the promotion's mailing list, whether or not they used its code.

    Most recipients buy no promoted product, so a Bloom filter prunes them before the shuffle join.
    """
    promo_lines = materialize(join_lines_to_offers(lines, offers, by))
    candidate_recipients, _ = split_by_bloom_filter(
        audience, promo_lines, RECIPIENT_KEYS, BROADCAST_LIMIT_BYTES
    )
    return shuffle_join(promo_lines, candidate_recipients, RECIPIENT_KEYS, "left_semi")


def conversion_units(conversions: DataFrame) -> DataFrame:
    """Sum converted units per promotion, code and SKU."""
    return conversions.groupBy("event_name", "code", "sku").agg(
        total("sku_qty").alias("sku_qty")
    )


def event_conversions(
    lines: DataFrame, offers: DataFrame, audience: DataFrame
) -> DataFrame:
    """Sum promoted units bought by recipients during their promotion. Overlapping promotions each get full credit."""
    sales = lines.select("email", "sku", "created_timestamp", "sku_qty")
    return conversion_units(
        match_conversions(sales, fill_unknown(offers), audience, by=["code"])
    )


def shared_attribution(tagged_lines: DataFrame) -> DataFrame:
    """Compute each promotion's full, shared (split equally across a line's promotions) and exclusive revenue."""
    revenue = col("sku_revenue")
    promo_count = col("numevents")
    return (
        tagged_lines.withColumn("event_name", explode("events"))
        .groupBy("event_name")
        .agg(
            count("*").alias("line_count"),
            total(revenue).alias("full_revenue"),
            total(revenue / promo_count).alias("shared_revenue"),
            total(col("sku_qty") / promo_count).alias("shared_units"),
            total(revenue, where=promo_count == 1).alias("exclusive_revenue"),
        )
    )


def acquired_customers(tagged_lines: DataFrame, retention_days: int = 90) -> DataFrame:
    """Compute retention and repeat revenue, grouping customers by the promotions on their first day's purchases.

    Customers acquired without a promotion are grouped under a null `event_name` as a baseline.
    """
    daily_revenue = (
        retail_lines(filter_dated_lines(tagged_lines))
        .groupBy("email", "sale_date", "events")
        .agg(F.sum("sku_revenue").alias("revenue"))
        .withColumn(
            "age",
            datediff("sale_date", F.min("sale_date").over(Window.partitionBy("email"))),
        )
    )
    is_repeat_purchase = col("age").between(1, retention_days)
    customers = daily_revenue.groupBy("email").agg(
        array_distinct(
            flatten(collect_set(when(col("age") == 0, col("events"))))
        ).alias("events"),
        bool_or(is_repeat_purchase).alias("returned"),
        total("revenue", where=is_repeat_purchase).alias("revenue"),
    )
    return (
        customers.withColumn("event_name", explode_outer("events"))
        .groupBy("event_name")
        .agg(
            count("*").alias("new_customers"),
            count_if("returned").alias("returned_customers"),
            (count_if("returned") / count("*")).alias("return_rate"),
            F.sum("revenue").alias("later_revenue"),
        )
    )


def discount_code_usage(
    lines: DataFrame, offers: DataFrame, audience: DataFrame
) -> DataFrame:
    """Count orders per discount code: total, in the promotion window, by recipients, and leaked (out of window)."""
    first_values = {
        name: min_by(name, "row_seq")
        for name in ("discount_code", "email", "created_timestamp")
    }
    orders = lines.filter(col("discount_code") != NO_DISCOUNT_CODE).groupBy(
        "transaction_id"
    )
    redemptions = (
        orders.agg(*(value.alias(name) for name, value in first_values.items()))
        .groupBy(upper(trim("discount_code")).alias("code"), "email", sale_day())
        .agg(count("*").alias("orders"))
        .filter(~col("code").isin("", NO_DISCOUNT_CODE))
    )
    promo_codes = offers.select(
        "event_name", upper(trim("code")).alias("code"), "start_date", "end_date"
    ).distinct()
    with_offers = redemptions.join(lookup_table(promo_codes), "code", "left")
    in_window = col("sale_date").between(col("start_date"), col("end_date"))
    flagged_redemptions = (
        skew_join(
            with_offers,
            audience.withColumn("listed", lit(True)),
            RECIPIENT_KEYS,
            "left",
        )
        .groupBy("code", "email", "sale_date", "orders")
        .agg(
            bool_or(col("event_name").isNotNull()).alias("planned"),
            bool_or(in_window).alias("in_window"),
            bool_or(in_window & col("listed")).alias("invited"),
        )
    )
    code_stats = flagged_redemptions.groupBy("code").agg(
        bool_or("planned").alias("planned"),
        total("orders").alias("orders"),
        total("orders", where=col("in_window")).alias("in_window_orders"),
        total("orders", where=col("invited")).alias("invited_orders"),
    )
    leaked_orders = when(
        col("planned"), col("orders") - col("in_window_orders")
    ).otherwise(0)
    return code_stats.withColumn("leaked_orders", leaked_orders)


def promo_overlaps(
    lines: DataFrame, offers: DataFrame, audience: DataFrame
) -> DataFrame:
    """Find pairs of promotions active for the same SKU and date, with their shared units and recipients."""
    pair_keys = ["event_a", "event_b"]
    overlaps = materialize(
        explode_chunk_pairs(
            split_into_chunks(active_promos(offers), "events"), "events", *pair_keys
        )
    )
    shared_sales = (
        overlaps.join(aggregate_daily_units(lines), ["sku", "sale_date"], "left")
        .groupBy(*pair_keys)
        .agg(
            count_distinct("sale_date").alias("shared_days"),
            count_distinct("sku").alias("shared_skus"),
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
            total("sku_qty").alias("shared_units"),
        )
    )
    mailed_promos = audience.select(col("event_name").alias("event_b")).distinct()
    shared_recipients = (
        audience.withColumnRenamed("event_name", "event_a")
        .join(
            lookup_table(
                overlaps.select(*pair_keys).distinct().join(mailed_promos, "event_b")
            ),
            "event_a",
        )
        .join(
            audience.withColumnRenamed("event_name", "event_b"),
            ["event_b", "email"],
            "left_semi",
        )
        .groupBy(*pair_keys)
        .agg(count("*").alias("shared_recipients"))
    )
    return shared_sales.join(shared_recipients, pair_keys, "left").fillna(0)
