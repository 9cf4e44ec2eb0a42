"""Sales time series. Line items are aggregated by day first, so later steps are bounded by the number of days."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    grouping,
    grouping_id,
    last,
    lit,
    log,
    percentile,
    posexplode,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    weekday,
    when,
)

from tillscope.functions.dates import date_range, sale_day, sale_month
from tillscope.functions.measures import total
from tillscope.functions.money import line_gross
from tillscope.operators.transactions import filter_dated_lines
from tillscope.scaling.scratch import materialize

TRAILING_DAYS = 7
# Baseline coefficient of variation of daily order counts, expected even for a very large shop.
DAILY_NOISE_CV = 0.1


def date_spine(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Generate every `sale_date` from the earliest to the latest in `df`, per key or for the whole table."""
    bounds = df.groupBy(*keys).agg(
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
    )
    return bounds.select(
        *keys, explode(date_range(col("first_day"), col("last_day"))).alias("sale_date")
    )


def fill_daily_gaps(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add missing dates to a daily series, filling numeric columns with 0."""
    series = materialize(series)
    return date_spine(series, keys).join(series, [*keys, "sale_date"], "left").fillna(0)


def daily_sales(lines: DataFrame, keys: Sequence[str] = ("sku",)) -> DataFrame:
    """Sum units (`sku_qty`) and revenue (`sku_revenue`) for each key and `sale_date` that has line items."""
    return (
        filter_dated_lines(lines)
        .groupBy(*keys, sale_day())
        .agg(
            total("sku_qty").alias("sku_qty"), total("sku_revenue").alias("sku_revenue")
        )
    )


def aggregate_daily_units(lines: DataFrame) -> DataFrame:
    """Sum units (`sku_qty`) for each SKU and `sale_date` that has line items. Prices are not required."""
    return (
        filter_dated_lines(lines)
        .groupBy("sku", sale_day())
        .agg(total("sku_qty").alias("sku_qty"))
    )


def aggregate_daily_revenue(
    tagged_lines: DataFrame, value_column: str = "sku_revenue"
) -> DataFrame:
    """Return total `revenue` and the number of promotions with sales (`numevents`) for each day with line items."""
    by_promotions = (
        filter_dated_lines(tagged_lines)
        .groupBy("sale_date", "events")
        .agg(F.sum(value_column).alias("revenue"))
    )
    promotion_count = size(array_distinct(flatten(collect_set("events"))))
    return by_promotions.groupBy("sale_date").agg(
        total("revenue").alias("revenue"),
        promotion_count.cast("long").alias("numevents"),
    )


def sales_series(
    tagged_lines: DataFrame, value_column: str = "sku_revenue"
) -> DataFrame:
    """Build a gap-filled daily series of revenue and concurrent promotions from line items tagged with `events`."""
    return fill_daily_gaps(aggregate_daily_revenue(tagged_lines, value_column))


def sku_daily_sales(lines: DataFrame) -> DataFrame:
    """Return gap-filled daily orders, units and revenue per SKU, with a rolling 7-day sum of units."""
    daily_totals = (
        filter_dated_lines(lines)
        .filter(col("sku").isNotNull())
        .groupBy("sku", sale_day())
        .agg(
            count_distinct("transaction_id").alias("orders"),
            total("sku_qty").alias("units"),
            total("sku_revenue").alias("revenue"),
        )
    )
    trailing_week = (
        Window.partitionBy("sku").orderBy("sale_date").rowsBetween(1 - TRAILING_DAYS, 0)
    )
    return fill_daily_gaps(daily_totals, ["sku"]).withColumn(
        "units_7d", F.sum("units").over(trailing_week)
    )


def category_revenue_rollup(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up orders, units, gross, shipping cost and revenue by month, category and SKU, with subtotals.

    `grain` distinguishes subtotal nulls from those of undated lines and unknown SKUs. A single pass sums the amounts
    per month and SKU and collects each order's distinct (month, category, SKU) keys into `places`, whose size is
    bounded by the number of months and SKUs. An order is counted only at its first key in each group, so order counts
    are additive like the amounts and all subtotals can be derived from the SKU rows.
    """
    levels = ["sale_month", "hier1_type", "sku"]
    grains = ["total", "month", "category", "sku"]
    amounts = {
        "units": "sku_qty",
        "gross": "gross",
        "shipping_cost": "sku_shipping_cost",
        "revenue": "sku_revenue",
    }

    def is_first_in_group(depth: int) -> Column:
        previous_key = get("places", col("n") - 1)
        level_changes = (
            ~col("place")[level].eqNullSafe(previous_key[level])
            for level in levels[:depth]
        )
        return col("is_order") & reduce(or_, level_changes, col("n") == 0)

    order_counts = {
        f"{grain}_orders": count_if(is_first_in_group(depth))
        for depth, grain in enumerate(grains)
    }
    measures = order_counts | {name: total(name, ~col("is_order")) for name in amounts}
    per_sku = (
        lines.join(catalog.select("sku", "hier1_type"), "sku", "left")
        .withColumns({"sale_month": sale_month(), "gross": line_gross()})
        .withColumn("place", struct(*levels))
        .groupingSets([levels, ["transaction_id"]], *levels, "transaction_id")
        .agg(
            (grouping("transaction_id") == 0).alias("is_order"),
            sort_array(collect_set("place")).alias("places"),
            *(total(column).alias(name) for name, column in amounts.items()),
        )
        .select(
            "is_order", "places", *amounts, posexplode("places").alias("n", "place")
        )
        .groupBy(*(col("place")[level].alias(level) for level in levels))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    depth = len(levels) - bit_count(grouping_id())
    columns = {
        "grain": lit(grains)[depth],
        "orders": array(*map(total, order_counts))[depth],
    }
    columns |= {name: total(name) for name in amounts}
    report = per_sku.rollup(*levels).agg(
        *(column.alias(name) for name, column in columns.items())
    )
    return report.select("grain", *levels, "orders", *amounts)


def deviance_residual(observed: Column, expected: Column) -> Column:
    """Return the negative binomial deviance residual of an observed count against a positive expected value.

    This is the signed square root of the deviance, in standard deviations of Poisson noise combined with
    `DAILY_NOISE_CV`. Unlike a plain z-score, it also holds for small counts: observing 0 when 8 are expected is about
    as rare as its score of four standard deviations implies.
    """
    shape = DAILY_NOISE_CV**-2
    observed_term = when(observed > 0, observed * log(observed / expected)).otherwise(0)
    deviance = 2 * (
        observed_term
        - (observed + shape) * log((observed + shape) / (expected + shape))
    )
    return signum(observed - expected) * sqrt(F.abs(deviance))


def detect_sales_anomalies(
    tagged_lines: DataFrame,
    as_of: date | str | None = None,
    weeks: int = 4,
    max_drop: float = 3.0,
    max_rise: float = 4.0,
) -> DataFrame:
    """Compare each day's orders with the same-weekday median of the surrounding weeks, and assign a `verdict`.

    A 'low' day usually indicates a missing export or an outage, and inflates the lift of any promotion whose baseline
    includes it. A 'high' day is labelled 'promoted' instead if its non-promoted orders alone are within the threshold.

    Args:
        as_of: The date through which exports are expected. Without it, a missing latest export cannot be detected.
        max_drop: A day is 'low' if its `deviance_residual` is below `-max_drop`.
        max_rise: A day is 'high' or 'promoted' if its `deviance_residual` is above `max_rise`.
    """
    daily_orders = (
        filter_dated_lines(tagged_lines)
        .groupBy("sale_date", "transaction_id")
        .agg(bool_or(col("numevents") > 0).alias("is_promoted"))
        .groupBy("sale_date")
        .agg(
            count("*").alias("orders"), count_if("is_promoted").alias("promoted_orders")
        )
    )
    daily_orders = materialize(fill_daily_gaps(daily_orders))
    last_sale = F.max("sale_date")
    as_of_date = lit(as_of).cast("date")
    overdue = daily_orders.agg(
        when(last_sale < as_of_date, date_range(last_sale + 1, as_of_date)).alias(
            "days"
        )
    )
    # Overdue days keep null counts until the medians are computed, so a long outage does not lower the baseline.
    all_days = daily_orders.unionByName(
        overdue.select(explode("days").alias("sale_date")), allowMissingColumns=True
    )
    weekday_window = Window.partitionBy(weekday("sale_date")).orderBy("sale_date")
    expected = greatest("usual_orders", lit(1.0))
    verdict = (
        when(col("deviation") < -max_drop, "low")
        .when(col("deviation") <= max_rise, "usual")
        .when(
            deviance_residual(col("orders") - col("promoted_orders"), expected)
            <= max_rise,
            "promoted",
        )
        .otherwise("high")
    )
    return (
        all_days.withColumn(
            "usual_orders",
            percentile("orders", 0.5).over(weekday_window.rowsBetween(-weeks, weeks)),
        )
        .withColumn(
            "usual_orders", last("usual_orders", ignorenulls=True).over(weekday_window)
        )
        .fillna(0)
        .withColumn("deviation", deviance_residual(col("orders"), expected))
        .withColumn("verdict", verdict)
    )
