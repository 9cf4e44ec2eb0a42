"""Intermediate daily aggregates used to build the sales time series."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.dates import sale_day
from tillscope.operators import series
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop

TRADING_DAYS_SQL = (
    "SELECT * FROM sales_series WHERE sale_date IN (SELECT sale_date FROM daily_sales)"
)
DAILY_REVENUE_SQL = "SELECT sale_date, revenue FROM trading_days"
DAILY_PROMO_COUNT_SQL = "SELECT sale_date, numevents FROM trading_days"
DATE_SPINE_SQL = "SELECT sale_date FROM sales_series"
FILL_DAILY_GAPS_SQL = """
SELECT sale_date, coalesce(sum(sku_qty), 0)::BIGINT AS sku_qty, coalesce(sum(sku_revenue), 0) AS sku_revenue
FROM date_spine LEFT JOIN daily_sales USING (sale_date) GROUP BY sale_date
"""


def daily_sales(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate units and revenue by SKU and date, omitting dates on which the SKU had no sales."""
    return series.daily_sales(Shop(spark, input_dir, settings).lines)


def daily_revenue(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total revenue for each date with sales."""
    return series.aggregate_daily_revenue(
        Shop(spark, input_dir, settings).tagged_lines
    ).select("sale_date", "revenue")


def daily_promo_count(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the promotions with at least one attributed sale, for each date with sales."""
    return series.aggregate_daily_revenue(
        Shop(spark, input_dir, settings).tagged_lines
    ).select("sale_date", "numevents")


def date_spine(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate one row per date from the first sale to the last."""
    return series.date_spine(Shop(spark, input_dir, settings).lines.select(sale_day()))


def fill_daily_gaps(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total daily units and revenue, zero-filling dates with no sales."""
    return series.fill_daily_gaps(
        series.daily_sales(Shop(spark, input_dir, settings).lines, keys=[])
    )
