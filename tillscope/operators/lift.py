"""Promotion lift: sales during a promotion compared with the baseline periods before and after it.

Order lines are scanned once and aggregated into a summary whose size depends on the number of SKUs and days, not on
order volume. Metrics for each promotion, product and period come from joining that summary to a table of periods.
"""

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tillscope.functions.dates import date_range, sale_day
from tillscope.functions.measures import (
    naive_lift,
    sorted_set,
    total,
    integer_percentile,
)
from tillscope.operators.promotions import (
    get_first_promo_definition,
    get_promo_days,
    promo_product_pairs,
)
from tillscope.scaling.joins import skew_join
from tillscope.scaling.scratch import materialize
from tillscope.settings import DEFAULTS, Settings

PERIODS = ("PRE", "DURING", "POST")
RATE_PREFIXES = {"PRE": "preperiod", "DURING": "during", "POST": "postperiod"}
DISCOUNT_KINDS = ("nominal", "actual")
PROMO_SKU_KEYS = ["event_name", "sku"]

DISCOUNT_COLUMNS = [
    f"{period}_{kind}_discount"
    for period in ("during", "pre", "post")
    for kind in DISCOUNT_KINDS
]
LIFT_COLUMNS = [
    column
    for measure in ("qty", "rev")
    for column in (
        *(f"{prefix}_daily_{measure}" for prefix in RATE_PREFIXES.values()),
        f"{measure}_naive_lift_perc",
    )
]
OVERLAP_COLUMNS = [f"{period.lower()}_events" for period in PERIODS]


def _in_period(period: str) -> Column:
    return col("period") == period


def select_scope(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter to each named column, skipping filters whose value is None."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def sales_summary(lines: DataFrame) -> DataFrame:
    """Aggregate units, revenue and the `paid_lines` count by SKU, day, and nominal and actual discount percentage."""
    return lines.groupBy(
        "sku", sale_day(), "nominal_perc_discount", "actual_perc_discount"
    ).agg(
        total("sku_qty").alias("sku_qty"),
        total("sku_revenue").alias("sku_revenue"),
        count_if(col("sku_free") == 0).alias("paid_lines"),
    )


def discount_depth(
    summary: DataFrame, keys: list[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute discount depth per key as the configured percentile of nominal and actual discounts on paid lines.

    The percentages are integers, so a small histogram gives the exact percentile.
    """
    histogram = summary.groupBy(
        *keys, "nominal_perc_discount", "actual_perc_discount"
    ).agg(F.sum("paid_lines").alias("paid_lines"))
    depth_exprs = [
        integer_percentile(
            f"{kind}_perc_discount", settings.discount_percentile, "paid_lines"
        ).alias(f"{kind}_discount")
        for kind in DISCOUNT_KINDS
    ]
    return histogram.groupBy(*keys).agg(
        total("paid_lines").alias("line_count"), *depth_exprs
    )


def sku_discount_depth(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each SKU's discount depth over its full sales history."""
    sku_lines = lines.filter(col("sku").isNotNull()).withColumn(
        "paid_lines", 1 - col("sku_free")
    )
    return discount_depth(sku_lines, ["sku"], settings)


def period_bounds(promos: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Explode each row into one row per `period` (PRE, DURING, POST), bounded by `first_day` and `last_day`."""
    baseline_span = settings.baseline_span
    start = col("start_date")
    end = col("end_date")
    bounds = {
        "PRE": (start - baseline_span, start - 1),
        "DURING": (start, end),
        "POST": (end + 1, end + baseline_span),
    }
    periods = [
        struct(
            lit(period).alias("period"),
            first.alias("first_day"),
            last.alias("last_day"),
        )
        for period, (first, last) in bounds.items()
    ]
    return promos.select("*", inline(array(*periods)))


def explode_period_days(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per `sale_date`, allowing an equi-join with shop-wide sales."""
    return periods.withColumn(
        "sale_date", explode(date_range(col("first_day"), col("last_day")))
    )


def sales_in_period(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Join sales to periods on `sku`, keeping rows whose `sale_date` falls within the period."""
    return skew_join(sales, periods, "sku").filter(
        col("sale_date").between(col("first_day"), col("last_day"))
    )


def _aggregate_by_day(summary: DataFrame, *keys: str) -> DataFrame:
    return summary.groupBy(*keys, "sale_date").agg(
        *(F.sum(name).alias(name) for name in ("sku_qty", "sku_revenue"))
    )


def period_totals(summary: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum units and revenue by period (`pre_qty` to `post_rev`) for each promotion and SKU with sales in any period."""
    sum_exprs = [
        total(column, where=_in_period(period)).alias(f"{period.lower()}_{measure}")
        for period in PERIODS
        for measure, column in (("qty", "sku_qty"), ("rev", "sku_revenue"))
    ]
    return (
        sales_in_period(_aggregate_by_day(summary, "sku"), periods)
        .groupBy(*PROMO_SKU_KEYS)
        .agg(*sum_exprs)
    )


def promos_in_range(periods: DataFrame, offers: DataFrame) -> DataFrame:
    """List promotions on the same SKU that overlap each period. Overlaps in PRE or POST contaminate the baseline."""
    other_promos = offers.select(
        "sku",
        col("event_name").alias("other_name"),
        col("start_date").alias("other_start"),
        col("end_date").alias("other_end"),
    )
    overlap_exprs = [
        sorted_set(when(_in_period(period), col("other_name"))).alias(column)
        for period, column in zip(PERIODS, OVERLAP_COLUMNS)
    ]
    return (
        periods.join(other_promos, "sku")
        .filter(
            (col("other_start") <= col("last_day"))
            & (col("other_end") >= col("first_day"))
        )
        .groupBy(*PROMO_SKU_KEYS)
        .agg(*overlap_exprs)
    )


def _with_discounts(
    report: DataFrame, summary: DataFrame, periods: DataFrame, settings: Settings
) -> DataFrame:
    columns = {
        f"{period.lower()}_{kind}_discount": (period, col(f"{kind}_discount"))
        for period in PERIODS
        for kind in DISCOUNT_KINDS
    }
    if settings.per_period_discount:
        depth = discount_depth(
            sales_in_period(summary, periods), [*PROMO_SKU_KEYS, "period"], settings
        )
        pivoted = [
            F.max(when(_in_period(period), value)).alias(name)
            for name, (period, value) in columns.items()
        ]
        return report.join(
            depth.groupBy(*PROMO_SKU_KEYS).agg(*pivoted), PROMO_SKU_KEYS, "left"
        )
    sku_discounts = [value.alias(name) for name, (_, value) in columns.items()]
    return report.join(
        discount_depth(summary, ["sku"], settings).select("sku", *sku_discounts),
        "sku",
        "left",
    )


def daily_rates(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add average daily units and revenue for each period. Requires the `period_totals` columns and `event_length`."""
    days = {
        "PRE": settings.baseline_days,
        "DURING": col("event_length"),
        "POST": settings.baseline_days,
    }
    return totals.withColumns(
        {
            f"{RATE_PREFIXES[period]}_daily_{measure}": col(
                f"{period.lower()}_{measure}"
            )
            / days[period]
            for measure in ("qty", "rev")
            for period in PERIODS
        }
    )


def with_naive_lifts(rates: DataFrame) -> DataFrame:
    """Add unit and revenue lift to the `daily_rates` output. Both are fractions, or 0 if no baseline units sold."""
    has_baseline = col("pre_qty") + col("post_qty") > 0
    return rates.withColumns(
        {
            f"{measure}_naive_lift_perc": naive_lift(
                *(
                    col(f"{RATE_PREFIXES[period]}_daily_{measure}")
                    for period in PERIODS
                ),
                has_baseline,
            )
            for measure in ("qty", "rev")
        }
    )


def build_lift_report(
    summary: DataFrame,
    offers: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Column | None = None,
) -> DataFrame:
    """Build one row per promotion and SKU with daily units and revenue by period, lift, discounts and overlaps.

    Args:
        summary: The materialized output of `sales_summary`.
        offers: All offers in the promotion plan.
        settings: Controls the baseline period length and how discount depth is computed.
        scope: A filter on `event_name` selecting the promotions to report. Excluded ones still appear as overlaps.
    """
    scoped_offers = offers if scope is None else offers.filter(scope)
    periods = period_bounds(promo_product_pairs(scoped_offers), settings)
    # A promotion overlaps itself, so the left side of the join contains every promotion-SKU pair.
    report = promos_in_range(periods, offers).join(
        period_totals(summary, periods), PROMO_SKU_KEYS, "left"
    )
    report = _with_discounts(report, summary, periods, settings).fillna(0)
    rates = daily_rates(
        report.join(get_first_promo_definition(scoped_offers), "event_name"), settings
    )
    return with_naive_lifts(rates).select(
        "event_name",
        "start_date",
        "end_date",
        "event_length",
        *DISCOUNT_COLUMNS,
        "numaudience",
        "content",
        "code",
        "sku",
        *LIFT_COLUMNS,
        *OVERLAP_COLUMNS,
    )


def promo_master(
    lines: DataFrame, offers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run `build_lift_report` for all promotions."""
    return build_lift_report(
        materialize(sales_summary(lines)), materialize(offers), settings
    )


def union_promo_results(reports: Iterable[DataFrame]) -> DataFrame:
    """Union lift reports built for separate scopes."""
    return functools.reduce(DataFrame.unionByName, reports)


def promo_period_report(
    lines: DataFrame,
    offers: DataFrame,
    settings: Settings = DEFAULTS,
    event_name: str | None = None,
    period: str | None = None,
    sku: str | None = None,
) -> DataFrame:
    """Report daily sales before, during and after each promotion, with the promotions active in each period.

    `event_name` and `period` filter the rows. `sku` limits sales, overlaps and discount depth to one product;
    otherwise they cover all products.
    """
    if period not in (None, *PERIODS):
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    # The report has no per-product breakdown, so aggregate all products under one placeholder SKU.
    summary = materialize(
        sales_summary(select_scope(lines, sku=sku).withColumn("sku", lit("")))
    )
    periods = period_bounds(get_first_promo_definition(offers), settings)
    days = explode_period_days(
        select_scope(periods, event_name=event_name, period=period)
    )
    days = days.select("event_name", "period", "sale_date")
    active_promos = get_promo_days(select_scope(offers, sku=sku)).withColumnRenamed(
        "event_name", "other_name"
    )
    overlaps = (
        days.join(active_promos, "sale_date", "left")
        .groupBy("event_name", "period")
        .agg(sorted_set("other_name").alias("events"))
    )
    depth = discount_depth(summary, [], settings)
    return (
        days.join(_aggregate_by_day(summary), "sale_date")
        .join(overlaps, ["event_name", "period"])
        .select(
            "event_name",
            "period",
            "sale_date",
            "sku_qty",
            "sku_revenue",
            "events",
            *(
                depth.select(f"{kind}_discount").scalar().alias(f"{kind}_discount")
                for kind in DISCOUNT_KINDS
            ),
        )
    )
