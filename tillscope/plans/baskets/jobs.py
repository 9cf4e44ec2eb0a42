"""Jobs for market basket analysis and cross-sell targeting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import baskets, cross_sell, graph, sketches
from tillscope.operators.customer_orders import CustomerOrders
from tillscope.plans.output import resolve_output_dir, publish_table
from tillscope.scaling.pairs import count_pairs
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop


def _build_sku_baskets(shop: Shop) -> DataFrame:
    return baskets.basket_items(shop.purchases, shop.catalog, "sku")


def _find_strong_sku_rules(shop: Shop) -> DataFrame:
    return baskets.strong_rules(
        baskets.basket_correlations(shop.purchases, shop.catalog, "sku"), shop.settings
    )


def basket_correlations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Write the association rule confidence for each pair of product groups."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    rules = baskets.basket_correlations(
        shop.purchases, shop.catalog, settings.hierarchy_level
    )
    return publish_table(rules, output_dir, "basket_correlations")


def gap_opportunities(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Write the association rules and the customers who bought a rule's antecedent group but never its consequent."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    level = settings.hierarchy_level
    if shop.masters:
        items = baskets.basket_items(shop.lines, shop.catalog, level)
        customer_groups = cross_sell.customer_groups(shop.lines, shop.catalog, level)
        customers = shop.customers
    else:
        orders = CustomerOrders.from_export(
            shop.export, shop.catalog, shop.staff, settings, level
        )
        items = orders.basket_items()
        customer_groups = orders.customer_groups()
        customers = orders.customer_master(["billing_province"])
    rules = publish_table(
        baskets.rule_confidence(count_pairs(items)), output_dir, "basket_correlations"
    )
    return publish_table(
        cross_sell.gap_opportunities(rules, customer_groups, customers, settings),
        output_dir,
        "gap_opportunities",
    )


def sku_basket_correlations(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Compute the association rule confidence for each pair of SKUs."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return baskets.basket_correlations(shop.purchases, shop.catalog, "sku")


def strong_rules(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Return the strong association rules at category, brand and SKU level, with their lift."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return baskets.strong_rules_by_level(shop.purchases, shop.catalog, settings)


def sku_gap_opportunities(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Recommend up to three products per customer from the strong SKU rules, with product descriptions."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return cross_sell.sku_gap_opportunities(
        _find_strong_sku_rules(shop), shop.purchases, shop.catalog, shop.products
    )


def cross_sell_backtest(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date = date(2024, 7, 1),
    masters_dir: str | None = None,
) -> DataFrame:
    """Backtest the rules by comparing how often targeted and other customers later bought the recommended category."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return cross_sell.cross_sell_backtest(
        shop.purchases, shop.catalog, cutoff, settings
    )


def cross_sell_chains(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Traverse the graph of strong SKU rules to find the products reachable from an initial purchase."""
    return graph.cross_sell_chains(
        _find_strong_sku_rules(Shop(spark, input_dir, settings, masters_dir))
    )


def product_affinity_rank(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return graph.product_affinity_rank(
        count_pairs(_build_sku_baskets(Shop(spark, input_dir, settings, masters_dir)))
    )


def frequent_sku_sets(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Mine all frequent SKU itemsets, of any size, as bundle candidates."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return baskets.frequent_sku_sets(shop.purchases, shop.catalog, settings)


def approx_frequent_pairs(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Estimate the most frequent SKU pairs without keeping a count for every pair."""
    return sketches.estimate_frequent_pairs(
        _build_sku_baskets(Shop(spark, input_dir, settings, masters_dir))
    )
