"""Cross-sell recommendations for customers who bought an association rule's antecedent but not its consequent.

Rules are mined from retail baskets, but a customer's `owned` groups cover all lines, including wholesale and free ones.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_or,
    col,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
    when,
)

from tillscope.functions.dates import sale_day
from tillscope.functions.measures import sorted_set, total
from tillscope.operators.baskets import (
    RULE_COLUMNS,
    basket_correlations,
    map_lines_to_items,
    strong_rules,
)
from tillscope.operators.transactions import filter_dated_lines
from tillscope.scaling.joins import lookup_table
from tillscope.scaling.scratch import materialize
from tillscope.settings import DEFAULTS, Settings


def customer_groups(lines: DataFrame, catalog: DataFrame, level: str) -> DataFrame:
    """Return one row per email with its distinct purchased product groups as `owned`."""
    return (
        map_lines_to_items(lines, catalog, level)
        .groupBy("email")
        .agg(sorted_set("item").alias("owned"))
    )


def cross_sell_candidates(customer_items: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each `customer_groups` row to the rules whose `ind_item` is in its `owned` array."""
    return customer_items.withColumn("ind_item", explode("owned")).join(
        lookup_table(rules), "ind_item"
    )


def drop_already_bought(candidates: DataFrame) -> DataFrame:
    """Drop candidates who already own `dep_item`. Each row includes the `owned` array, so no anti join is needed."""
    return candidates.filter(~array_contains("owned", col("dep_item"))).drop("owned")


def enrich_opportunities(opportunities: DataFrame, customers: DataFrame) -> DataFrame:
    """Add purchase statistics and province from the customer master, dropping customers without statistics."""
    pivot_cols = [name for name in customers.columns if name.startswith("transcount_")]
    details = customers.select(
        "email", "tot_trans_count", "last_trans_date", *pivot_cols, "billing_province"
    )
    return opportunities.join(
        details.filter(col("tot_trans_count").isNotNull()), "email"
    )


def gap_opportunities(
    rules: DataFrame,
    customer_items: DataFrame,
    customers: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match `customer_groups` rows to strong rules that recommend an unpurchased group, and add customer details."""
    opportunities = drop_already_bought(
        cross_sell_candidates(customer_items, strong_rules(rules, settings))
    )
    return enrich_opportunities(opportunities.select("email", *RULE_COLUMNS), customers)


def sku_gap_opportunities(
    sku_rules: DataFrame,
    lines: DataFrame,
    catalog: DataFrame,
    products: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return the `top_n` SKU recommendations per customer, each with its strongest rule and product description."""
    opportunities = drop_already_bought(
        cross_sell_candidates(customer_groups(lines, catalog, "sku"), sku_rules)
    )
    rank_window = Window.orderBy(
        desc("confidence"), desc("cross_count"), "dep_item", "ind_item"
    )
    recommendations = (
        opportunities.withColumn(
            "rule_no", row_number().over(rank_window.partitionBy("email", "dep_item"))
        )
        .filter(col("rule_no") == 1)
        .withColumn(
            "suggestion_rank", row_number().over(rank_window.partitionBy("email"))
        )
        .filter(col("suggestion_rank") <= top_n)
    )
    descriptions = catalog.select("sku", "hier1_type", "product_line").join(
        products, "sku", "left"
    )
    return recommendations.join(descriptions, col("dep_item") == col("sku")).select(
        "email",
        "suggestion_rank",
        "dep_item",
        "ind_item",
        "cross_count",
        "confidence",
        "hier1_type",
        "product_line",
        "common_text_desc",
    )


def cross_sell_backtest(
    lines: DataFrame, catalog: DataFrame, cutoff: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mine rules from sales before `cutoff`, then compare later conversion rates of target and non-target customers.

    Customers are aggregated by the groups they owned before the cutoff and those they first bought from then on.
    Non-targets who lack `dep_item` are counted by subtraction, which avoids cross joining rules with all customers.
    """
    level = settings.hierarchy_level
    lines = filter_dated_lines(lines)
    before_cutoff = sale_day() < lit(cutoff)
    rules = materialize(
        strong_rules(
            basket_correlations(lines.filter(before_cutoff), catalog, level), settings
        )
    )
    histories = materialize(
        lines.join(catalog.select("sku", col(level).alias("item")), "sku", "left")
        .groupBy("email")
        .agg(
            bool_or(before_cutoff).alias("known"),
            sorted_set(when(before_cutoff, col("item"))).alias("owned"),
            sorted_set(when(~before_cutoff, col("item"))).alias("later"),
        )
        .filter("known")
        .groupBy("owned", array_except("later", "owned").alias("gained"))
        .count()
    )
    owner_counts, new_buyer_counts = (
        histories.withColumn("dep_item", explode(array_col))
        .groupBy("dep_item")
        .agg(F.sum("count").alias(name))
        for array_col, name in (("owned", "owners"), ("gained", "gainers"))
    )
    target_counts = (
        drop_already_bought(cross_sell_candidates(histories, rules))
        .groupBy("ind_item", "dep_item")
        .agg(
            total("count").alias("targets"),
            total("count", where=array_contains("gained", col("dep_item"))).alias(
                "target_hits"
            ),
        )
    )
    non_target_count = (
        histories.agg(F.sum("count")).scalar() - col("owners") - col("targets")
    )
    non_target_hits = col("gainers") - col("target_hits")
    return (
        rules.join(target_counts, ["ind_item", "dep_item"], "left")
        .join(owner_counts, "dep_item", "left")
        .join(new_buyer_counts, "dep_item", "left")
        .fillna(0)
        .select(
            "ind_item",
            "dep_item",
            "confidence",
            "targets",
            "target_hits",
            try_divide("target_hits", "targets").alias("target_rate"),
            non_target_count.alias("others"),
            non_target_hits.alias("other_hits"),
        )
        .withColumn("other_rate", try_divide("other_hits", "others"))
    )
