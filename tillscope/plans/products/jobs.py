"""Jobs that name, classify and compare products."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import products
from tillscope.plans.output import publish_table
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop


def product_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one name, category and family for each SKU in the export, sorted by family, category and SKU."""
    return publish_table(
        products.sort_catalog(Shop(spark, input_dir, settings).products),
        output_dir,
        "product_master",
    )


def best_selling_names(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Name and classify each SKU by its best-selling item name instead of the first one seen."""
    return products.best_selling_names(
        Shop(spark, input_dir, settings).purchases, settings
    )


def product_sizes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract each product's pack size from its name, to compare unit prices."""
    shop = Shop(spark, input_dir, settings)
    return products.extract_product_sizes(shop.products, shop.purchases)


def catalog_overrides(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Override keyword categories with the manually maintained catalog, and report mismatches and missing SKUs."""
    shop = Shop(spark, input_dir, settings)
    return products.catalog_overrides(
        shop.products, shop.catalog, shop.purchases, settings
    )


def sku_price_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct each product's list price history, to check whether a price change coincided with a promotion."""
    return products.sku_price_history(Shop(spark, input_dir, settings).purchases)
