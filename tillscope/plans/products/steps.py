"""Intermediate product master steps, for tracing how a SKU's name and category were derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.functions import text
from tillscope.operators import products
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop

DISTINCT_PRODUCTS_SQL = (
    "SELECT sku, item_name, min(row_seq) AS row_seq FROM order_export GROUP BY ALL"
)
DROP_BLANK_SKU_SQL = "SELECT * FROM distinct_products WHERE sku <> ''"
CANONICAL_PRODUCT_SQL = """
SELECT sku, first(item_name ORDER BY row_seq) AS first_name, arg_min(item_name, row_seq) AS common_text_desc
FROM drop_blank_sku GROUP BY sku
"""
CLASSIFY_PRODUCT_SQL = "SELECT item_name, category AS product_h1 FROM name_categories"
PRODUCT_FAMILY_SQL = """
SELECT item_name, product_h1, coalesce(family, 'OTHER') AS product_h0
FROM classify_product LEFT JOIN category_families ON category = product_h1
"""
ATTACH_PRODUCT_GROUP_SQL = (
    "SELECT row_seq, c.* FROM transaction_master JOIN product_catalog c USING (sku)"
)


def distinct_products(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return distinct (SKU, item name) pairs with the `row_seq` of their first occurrence."""
    return products.distinct_products(Shop(spark, input_dir, settings).export)


def drop_blank_sku(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter out products with a null or blank SKU."""
    return products.drop_blank_sku(distinct_products(spark, input_dir, settings))


def canonical_product(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each SKU's canonical description and the name used to classify it."""
    return products.get_canonical_products(drop_blank_sku(spark, input_dir, settings))


def classify_product(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the keyword-based category for each distinct item name in the export."""
    item_names = Shop(spark, input_dir, settings).export.select("item_name").distinct()
    return item_names.withColumn(
        "product_h1",
        text.classify_product(col("item_name"), settings.category_keywords),
    )


def product_family(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the keyword-based category and family for each distinct item name in the export."""
    family = text.product_family(col("product_h1"), settings.category_families)
    return classify_product(spark, input_dir, settings).withColumn("product_h0", family)


def attach_product_group(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join purchase lines to their catalog entries, dropping unmatched lines."""
    shop = Shop(spark, input_dir, settings)
    return products.attach_product_group(
        shop.purchases.select("row_seq", "sku"), shop.catalog
    ).select("row_seq", *map(text.named, shop.catalog.columns))
