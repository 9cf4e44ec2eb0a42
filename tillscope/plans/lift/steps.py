"""Intermediate results of the lift report, for checking unexpected lift values against the underlying sales."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import lift, promotions, series
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop

PROMO_PERIODS_SQL = """
SELECT event_name, sku, unnest(['PRE', 'DURING', 'POST']) AS period,
    unnest([start_date - 8, start_date, end_date + 1]) AS first_day,
    unnest([start_date - 1, end_date, end_date + 8]) AS last_day
FROM promo_product_pairs
"""
SALES_IN_PERIOD_SQL = """
SELECT event_name, sku, period, sale_date, sku_qty, sku_revenue
FROM promo_periods JOIN daily_sales USING (sku) WHERE sale_date BETWEEN first_day AND last_day
"""
PERIOD_TOTALS_SQL = """
SELECT event_name, sku,
    sum(if(period = 'PRE', sku_qty, 0))::BIGINT AS pre_qty, sum(if(period = 'PRE', sku_revenue, 0)) AS pre_rev,
    sum(if(period = 'DURING', sku_qty, 0))::BIGINT AS during_qty,
    sum(if(period = 'DURING', sku_revenue, 0)) AS during_rev,
    sum(if(period = 'POST', sku_qty, 0))::BIGINT AS post_qty, sum(if(period = 'POST', sku_revenue, 0)) AS post_rev
FROM sales_in_period GROUP BY ALL
"""
DAILY_RATES_SQL = """
SELECT t.*, event_length, preperiod_daily_qty, during_daily_qty, postperiod_daily_qty,
    preperiod_daily_rev, during_daily_rev, postperiod_daily_rev
FROM period_totals t JOIN promo_master USING (event_name, sku)
"""
NAIVE_LIFT_SQL = """
SELECT r.*, qty_naive_lift_perc, rev_naive_lift_perc FROM daily_rates r JOIN promo_master USING (event_name, sku)
"""


def _get_period_bounds(shop: Shop) -> DataFrame:
    return lift.period_bounds(
        promotions.promo_product_pairs(shop.offers), shop.settings
    )


def sales_in_period(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily sales for each promoted SKU before, during and after its promotion."""
    shop = Shop(spark, input_dir, settings)
    period_sales = lift.sales_in_period(
        series.daily_sales(shop.lines), _get_period_bounds(shop)
    )
    return period_sales.select(
        *lift.PROMO_SKU_KEYS, "period", "sale_date", "sku_qty", "sku_revenue"
    )


def period_totals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum units and revenue per period for each promotion and SKU with sales in at least one period."""
    shop = Shop(spark, input_dir, settings)
    return lift.period_totals(series.daily_sales(shop.lines), _get_period_bounds(shop))


def daily_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the period totals with their derived daily rates."""
    offers = Shop(spark, input_dir, settings).offers
    event_lengths = promotions.get_first_promo_definition(offers).select(
        "event_name", "event_length"
    )
    return lift.daily_rates(
        period_totals(spark, input_dir, settings).join(event_lengths, "event_name"),
        settings,
    )


def naive_lift(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the period totals and daily rates with the naive lift columns added."""
    return lift.with_naive_lifts(daily_rates(spark, input_dir, settings))
