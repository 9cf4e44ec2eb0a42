"""Build the product master and reconcile it with the manually maintained catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from tillscope.functions.dates import sale_day
from tillscope.functions.measures import first_non_null, total
from tillscope.functions.money import line_gross
from tillscope.functions.text import classify_product, extract_pack_size, product_family
from tillscope.operators.transactions import filter_dated_lines, retail_lines
from tillscope.settings import DEFAULTS, UNCLASSIFIED, Settings


def drop_blank_sku(df: DataFrame) -> DataFrame:
    """Drop rows whose SKU is null or empty."""
    return df.filter(col("sku") != "")


def distinct_products(export: DataFrame) -> DataFrame:
    """Return distinct (SKU, item name) pairs with the `row_seq` of their first occurrence."""
    return export.groupBy("sku", "item_name").agg(F.min("row_seq").alias("row_seq"))


def get_canonical_products(products: DataFrame) -> DataFrame:
    """Deduplicate `distinct_products` by SKU, keeping the first row's name and the first non-null name."""
    return products.groupBy("sku").agg(
        min_by("item_name", "row_seq").alias("first_name"),
        first_non_null("item_name").alias("common_text_desc"),
    )


def product_master(export: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one name, category (`product_h1`) and family (`product_h0`) per SKU, so joins never duplicate sales."""
    return (
        get_canonical_products(distinct_products(drop_blank_sku(export)))
        .withColumn(
            "product_h1",
            classify_product(col("first_name"), settings.category_keywords),
        )
        .withColumn(
            "product_h0", product_family(col("product_h1"), settings.category_families)
        )
        .select("product_h0", "product_h1", "sku", "common_text_desc")
    )


def sort_catalog(products: DataFrame) -> DataFrame:
    """Sort the product master by family, category and SKU."""
    return products.orderBy("product_h0", "product_h1", "sku")


def to_catalog(products: DataFrame) -> DataFrame:
    """Convert the product master to the catalog schema, with a null brand and the family as an extra level."""
    null_brand = lit(None).cast("string").alias("product_line")
    return products.select(
        "sku", col("product_h1").alias("hier1_type"), null_brand, "product_h0"
    )


def attach_product_group(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join line items to the catalog on SKU. Spark broadcasts the catalog if its files are small."""
    return lines.join(catalog, "sku")


def get_distinct_groups(df: DataFrame, level: str) -> list[str]:
    """Return the sorted distinct non-null values of `level`, as the column names a pivot on it would produce."""
    return df.select(level).dropna().groupBy().pivot(level).count().columns


def best_selling_names(
    named_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Name and classify each SKU by its highest-grossing `item_name`, to avoid picking a one-off spelling."""
    gross_by_name = (
        drop_blank_sku(named_lines)
        .filter(col("item_name").isNotNull())
        .groupBy("sku", "item_name")
        .agg(total(line_gross()).alias("name_gross"))
    )
    return (
        gross_by_name.groupBy("sku")
        .agg(
            min_by("item_name", struct(-col("name_gross"), "item_name")).alias(
                "item_name"
            ),
            F.max("name_gross").alias("name_gross"),
            count("*").alias("name_count"),
        )
        .withColumn(
            "product_h1", classify_product(col("item_name"), settings.category_keywords)
        )
    )


def extract_product_sizes(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each product's pack size from its name, and add its average retail price and price per unit of size."""
    mean_price = F.sum("sku_baseprice").cast("double") / count("*")
    prices = retail_lines(lines).groupBy("sku").agg(mean_price.alias("avg_price"))
    return (
        products.select("sku", extract_pack_size(col("common_text_desc")).alias("size"))
        .join(prices, "sku", "left")
        .select(
            "sku",
            "size.*",
            "avg_price",
            try_divide("avg_price", "size.size_value").alias("price_per_unit"),
        )
    )


def catalog_overrides(
    products: DataFrame,
    catalog: DataFrame,
    lines: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Override keyword-based categories with catalog categories, and report a reconciliation status per SKU."""
    keyword_categories = products.select("sku", col("product_h1").alias("keyword_h1"))
    catalog_categories = catalog.select(
        "sku", col("hier1_type").alias("catalog_h1"), lit(True).alias("listed")
    )
    category = coalesce("catalog_h1", "keyword_h1", lit(UNCLASSIFIED))
    status = (
        when(col("listed").isNull(), "not_in_catalog")
        .when(col("keyword_h1").isNull(), "never_sold")
        .when(col("catalog_h1").isNull(), "unlabelled")
        .when(col("catalog_h1") == col("keyword_h1"), "agrees")
        .otherwise("overridden")
    )
    return (
        keyword_categories.join(catalog_categories, "sku", "full")
        .join(lines.groupBy("sku").count(), "sku", "left")
        .select(
            "sku",
            "keyword_h1",
            "catalog_h1",
            category.alias("product_h1"),
            product_family(category, settings.category_families).alias("product_h0"),
            status.alias("status"),
            coalesce("count", lit(0)).alias("line_count"),
        )
    )


def sku_price_history(lines: DataFrame) -> DataFrame:
    """Return one row per SKU and period of constant list price, with the previous price.

    The daily list price is the mode of that day's retail line prices, with ties going to the higher price. It is kept
    only if it matches the SKU's previous or next selling day, so an outlier on a low-volume day does not start a new
    version. The latest selling day's price is always kept, but is not `confirmed` until a second day matches it. A SKU
    with no dated retail lines gets one unconfirmed row with a null price.
    """
    sku_window = Window.partitionBy("sku").orderBy("sale_date")
    price = col("list_price")
    price_versions = (
        drop_blank_sku(retail_lines(filter_dated_lines(lines)))
        .groupBy("sku", sale_day(), "sku_baseprice")
        .count()
        .groupBy("sku", "sale_date")
        .agg(
            max_by("sku_baseprice", struct("count", "sku_baseprice")).alias(
                "list_price"
            )
        )
        .withColumn(
            "confirmed",
            price.isin(lag(price).over(sku_window), lead(price).over(sku_window)),
        )
        .withColumn("is_latest", lead("sale_date").over(sku_window).isNull())
        .filter(col("confirmed") | col("is_latest"))
        .withColumn("price_before", lag(price).over(sku_window))
        .withColumn(
            "version_no",
            count_if(~price.eqNullSafe(col("price_before"))).over(sku_window),
        )
        .groupBy("sku", "version_no", "list_price")
        .agg(
            min_by("price_before", "sale_date").alias("previous_price"),
            F.min("sale_date").alias("first_day"),
            F.max("sale_date").alias("last_day"),
            count("*").alias("selling_days"),
        )
    )
    history = (
        drop_blank_sku(lines)
        .select("sku")
        .distinct()
        .join(price_versions, "sku", "left")
    )
    return history.fillna({"version_no": 1, "selling_days": 0}).withColumn(
        "confirmed", col("selling_days") > 1
    )
