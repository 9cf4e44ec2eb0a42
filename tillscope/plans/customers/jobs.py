"""Jobs for customer profiling and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import customers, identity, loyalty
from tillscope.plans.warehouse.masters import store_customers
from tillscope.plans.warehouse.reports import write_pivot
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop
from tillscope.sources import deliveries


def customer_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Write each retail customer's addresses, purchase statistics and total spend.

    If `masters_dir` is set, purchases are read from it and the export is used only for addresses and subtotals.
    """
    return store_customers(
        Shop(spark, input_dir, settings, masters_dir, export_path=export_path),
        output_dir,
    )


def customer_sales_stats(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    level: str | None = None,
    masters_dir: str | None = None,
) -> DataFrame:
    """Compute each customer's order count and latest purchase timestamp.

    If `level` names a catalog column, also count orders per product group at that level.
    """
    shop = Shop(spark, input_dir, settings, masters_dir)
    return customers.customer_sales_stats(shop.purchases, shop.catalog, level)


def customer_category_stats(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Compute each customer's total order count, latest purchase timestamp and order count per category."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return customers.customer_category_stats(shop.purchases, shop.catalog, settings)


def customer_line_pivot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    level: str = "product_line",
    masters_dir: str | None = None,
) -> DataFrame:
    """Write customer order counts pivoted to one column per brand with sales, and return them in long format."""
    return write_pivot(Shop(spark, input_dir, settings, masters_dir), level, output_dir)


def address_book_read(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and deduplicate legacy customer lists exported from spreadsheets as Latin-1 CSV."""
    return deliveries.read_address_book_entries(
        Shop(spark, input_dir).read("address_books")
    )


def billing_name_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List emails used with multiple billing names, which may indicate an email shared by several people."""
    return identity.billing_name_conflicts(Shop(spark, input_dir).export)


def names_with_many_emails(spark: SparkSession, input_dir: str) -> DataFrame:
    """List billing names used with multiple emails, as candidates for merging customers."""
    return identity.names_with_many_emails(Shop(spark, input_dir).export)


def misspelled_billing_names(
    spark: SparkSession, input_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find billing names within edit distance `max_edits` of another, as candidates for merging customers."""
    return identity.misspelled_billing_names(Shop(spark, input_dir).export, max_edits)


def customer_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster emails that are transitively linked by a shared phone number or a shared name and street."""
    return identity.customer_identity_clusters(Shop(spark, input_dir).export)


def resolved_customers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate orders and revenue across each resolved customer's emails, and select a primary contact email."""
    shop = Shop(spark, input_dir, settings)
    return identity.resolved_customers(
        shop.lines, identity.customer_identity_clusters(shop.export)
    )


def customer_address_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each customer's billing address history, with a validity interval for each address."""
    return identity.customer_address_history(Shop(spark, input_dir).export)


def customer_rfm_scores(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM), relative to all customers."""
    return loyalty.compute_rfm_scores(
        Shop(spark, input_dir, settings, masters_dir).purchases
    )


def cohort_retention(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Compute retention and revenue by month for each monthly acquisition cohort."""
    return loyalty.cohort_retention(Shop(spark, input_dir, settings, masters_dir).lines)


def repurchase_intervals(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Compute repurchase intervals per category, for scheduling refill reminders."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return loyalty.repurchase_intervals(shop.purchases, shop.catalog)


def next_purchase_transitions(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Compute category transitions between customers' consecutive orders, for follow-up offers."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return loyalty.next_purchase_transitions(
        shop.purchases, shop.catalog, settings.hierarchy_level
    )
