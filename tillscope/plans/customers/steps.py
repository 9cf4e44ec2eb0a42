"""Intermediate results that are joined to build the customer master."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import customers
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop

CUSTOMER_PROFILE_SQL = """
SELECT email, COLUMNS('^(billing|shipping)_') FROM customer_master
WHERE list_count([*COLUMNS('^(billing|shipping)_')]) > 0
"""
CUSTOMER_ORDER_COUNT_SQL = "SELECT email, tot_trans_count FROM customer_sales_stats"
LAST_PURCHASE_SQL = "SELECT email, last_trans_date FROM customer_sales_stats"
ORDERS_BY_GROUP_SQL = (
    "SELECT * EXCLUDE (tot_trans_count, last_trans_date) FROM customer_category_stats"
)


def qualifying_orders(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the export rows used for customer profiles: all rows of orders with at least one retail line."""
    shop = Shop(spark, input_dir, settings)
    return customers.qualifying_orders(shop.export, shop.purchases).select(
        *shop.export.columns
    )


def customer_spend(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum order subtotals per customer."""
    return customers.customer_spend(qualifying_orders(spark, input_dir, settings))


def customer_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first non-null value of each address field per customer."""
    return customers.customer_profile(qualifying_orders(spark, input_dir, settings))


def customer_order_count(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count orders per customer."""
    shop = Shop(spark, input_dir, settings)
    return customers.customer_sales_stats(shop.purchases, shop.catalog).select(
        "email", "tot_trans_count"
    )


def last_purchase(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's latest order timestamp."""
    shop = Shop(spark, input_dir, settings)
    return customers.customer_sales_stats(shop.purchases, shop.catalog).select(
        "email", "last_trans_date"
    )


def orders_by_group(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each customer's orders per category."""
    shop = Shop(spark, input_dir, settings)
    counts = customers.group_order_counts(shop.purchases, shop.catalog, "hier1_type")
    return customers.orders_by_group(
        counts, "hier1_type", customers.transcount_columns(settings.categories)
    )
