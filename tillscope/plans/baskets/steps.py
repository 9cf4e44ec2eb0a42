"""Intermediate results of the cross-sell pipeline, for debugging association rules and customer targeting."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import baskets, cross_sell
from tillscope.scaling import pairs
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop

BASKET_ITEMS_SQL = """
SELECT transaction_id, list(item ORDER BY item) AS items
FROM level_baskets WHERE hierarchy_level = 'hier1_type' GROUP BY transaction_id
"""
PAIR_COUNTS_SQL = "SELECT ind_item, dep_item, cross_count FROM basket_correlations"
ITEM_COUNTS_SQL = "SELECT DISTINCT ind_item, ind_count FROM basket_correlations"
CUSTOMER_GROUPS_SQL = """
SELECT email, list(DISTINCT hier1_type ORDER BY hier1_type) AS owned
FROM transaction_master JOIN product_catalog USING (sku) WHERE hier1_type IS NOT NULL GROUP BY email
"""
CROSS_SELL_CANDIDATES_SQL = """
SELECT email, owned, ind_item, ind_count, dep_item, cross_count, confidence
FROM customer_groups JOIN strong_rules ON hierarchy_level = 'hier1_type' AND list_contains(owned, ind_item)
"""
DROP_ALREADY_BOUGHT_SQL = "SELECT * EXCLUDE (owned) FROM cross_sell_candidates WHERE NOT list_contains(owned, dep_item)"


def basket_items(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the categories in each order's basket."""
    shop = Shop(spark, input_dir, settings)
    return baskets.basket_items(shop.purchases, shop.catalog, settings.hierarchy_level)


def pair_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the baskets containing each pair of categories."""
    return pairs.count_pairs(basket_items(spark, input_dir, settings))


def item_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the baskets containing each category."""
    return baskets.item_counts(basket_items(spark, input_dir, settings))


def customer_groups(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct categories each customer has purchased."""
    shop = Shop(spark, input_dir, settings)
    return cross_sell.customer_groups(
        shop.purchases, shop.catalog, settings.hierarchy_level
    )


def cross_sell_candidates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each customer to the strong rules whose antecedent category they have purchased."""
    rules = baskets.strong_rules(
        baskets.rule_confidence(pair_counts(spark, input_dir, settings)), settings
    )
    candidates = cross_sell.cross_sell_candidates(
        customer_groups(spark, input_dir, settings), rules
    )
    return candidates.select("email", "owned", *baskets.RULE_COLUMNS)


def drop_already_bought(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter out candidates who have already purchased the recommended category."""
    return cross_sell.drop_already_bought(
        cross_sell_candidates(spark, input_dir, settings)
    )
