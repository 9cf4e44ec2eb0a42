"""Jobs that report sales by day and by month."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import attribution, revenue_changes, series, sketches
from tillscope.plans.output import publish_table
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop


def sales_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Write a gap-filled daily time series of shop revenue and concurrent promotions, for charting."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return publish_table(
        series.sales_series(shop.tagged_lines), output_dir, "sales_series"
    )


def sku_daily_sales(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Build a gap-filled daily series of orders, units and revenue per product, with a trailing seven-day window."""
    return series.sku_daily_sales(Shop(spark, input_dir, settings, masters_dir).lines)


def category_revenue_rollup(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Report gross sales, free-shipping cost and net revenue by month, category and SKU, with subtotals."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return series.category_revenue_rollup(shop.lines, shop.catalog)


def approx_distinct_buyers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Write mergeable buyer sketches per category and month, and estimate distinct buyers at each aggregation level."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    buyer_sketches = publish_table(
        sketches.buyer_sketches(shop.purchases, shop.catalog),
        output_dir,
        "buyer_sketches",
    )
    return sketches.estimate_distinct_buyers(buyer_sketches)


def approx_order_value_quantiles(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Estimate the monthly median and upper quantiles of order value, along with order discount depth."""
    return sketches.estimate_order_value_quantiles(
        Shop(spark, input_dir, settings, masters_dir).lines
    )


def sales_anomalies(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    as_of: str | None = None,
    masters_dir: str | None = None,
) -> DataFrame:
    """Flag days with unusually low or high order counts, to catch missing exports before they distort a baseline.

    `as_of` is the last date for which exports are expected, e.g. 2025-01-31. It defaults to the latest sale date.
    """
    shop = Shop(spark, input_dir, settings, masters_dir)
    return series.detect_sales_anomalies(
        attribution.sales_and_events(shop.purchases, shop.offers), as_of
    )


def revenue_change_drivers(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    year: int = 2024,
    masters_dir: str | None = None,
) -> DataFrame:
    """Find frequent channel, province, discount code and category combinations driving year-over-year revenue change.

    Provinces are always read from the order export, even when order lines are loaded from `masters_dir`.
    """
    shop = Shop(spark, input_dir, settings, masters_dir)
    revenue_by_dimensions = revenue_changes.aggregate_revenue_by_dimensions(
        shop.lines, shop.orders, shop.catalog, year
    )
    return revenue_changes.find_revenue_change_drivers(revenue_by_dimensions)
