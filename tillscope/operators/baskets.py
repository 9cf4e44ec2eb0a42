"""Market basket analysis: association rules and frequent itemsets.

A basket is the set of product groups on the retail lines of one order, so its size is bounded by the catalog
regardless of the order's line count. In a rule, `ind_item` is the antecedent and `dep_item` is the consequent.
"""

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillscope.functions.measures import sorted_set
from tillscope.operators.products import attach_product_group
from tillscope.operators.transactions import retail_lines
from tillscope.scaling.joins import spread
from tillscope.scaling.pairs import count_pairs
from tillscope.scaling.scratch import materialize, materialize_with_metrics
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources.schemas import require_columns

HIERARCHY_LEVELS = ("hier1_type", "product_line", "sku")
RULE_COLUMNS = ["ind_item", "ind_count", "dep_item", "cross_count", "confidence"]


def map_lines_to_items(lines: DataFrame, catalog: DataFrame, level: str) -> DataFrame:
    """Add each line's product group at the catalog `level` as `item`, dropping lines without one."""
    groups = (
        require_columns(catalog, [level], "product_catalog")
        .select("sku", col(level).alias("item"))
        .dropna()
    )
    return attach_product_group(lines, groups)


def basket_items(lines: DataFrame, catalog: DataFrame, level: str) -> DataFrame:
    """Return one row per order with a non-empty basket, containing its sorted distinct `items`."""
    item_lines = map_lines_to_items(retail_lines(lines), catalog, level)
    return item_lines.groupBy("transaction_id").agg(sorted_set("item").alias("items"))


def item_counts(baskets: DataFrame) -> DataFrame:
    """Count the `basket_items` rows containing each `ind_item`, as `ind_count`."""
    return (
        baskets.select(explode("items").alias("ind_item"))
        .groupBy("ind_item")
        .agg(count("*").alias("ind_count"))
    )


def _with_item_count(pairs: DataFrame, side: str, keys: Sequence[str]) -> DataFrame:
    """Add the basket count of the item on the given `side`, taken from the `cross_count` of its self-pair."""
    self_pair_count = when(col("ind_item") == col("dep_item"), col("cross_count"))
    return pairs.withColumn(
        f"{side}_count",
        F.max(self_pair_count).over(Window.partitionBy(*keys, f"{side}_item")),
    )


def rule_confidence(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build rules from `count_pairs`. `confidence` is the fraction of `ind_item` baskets that contain `dep_item`."""
    rules = _with_item_count(pairs, "ind", keys).withColumn(
        "confidence", col("cross_count") / col("ind_count")
    )
    return rules.select(*keys, *RULE_COLUMNS)


def basket_correlations(
    lines: DataFrame, catalog: DataFrame, level: str = DEFAULTS.hierarchy_level
) -> DataFrame:
    """Return an association rule for every ordered pair of co-occurring product groups, including self-pairs."""
    return rule_confidence(count_pairs(basket_items(lines, catalog, level)))


def strong_rules(rules: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to rules strictly above the count and confidence thresholds, excluding self-pairs."""
    return rules.filter(
        (col("ind_item") != col("dep_item"))
        & (col("cross_count") > settings.rule_min_count)
        & (col("confidence") > settings.rule_min_confidence)
    )


def strong_rules_by_level(
    lines: DataFrame,
    catalog: DataFrame,
    settings: Settings = DEFAULTS,
    levels: Sequence[str] = HIERARCHY_LEVELS,
) -> DataFrame:
    """Compute strong rules for multiple hierarchy levels in a single pass over the lines.

    `lift` is confidence divided by the support of `dep_item`. A value near 1 means the rule only reflects popularity.
    """
    keys = ["hierarchy_level"]
    level_structs = [
        struct(lit(level).alias(keys[0]), sorted_set(level).alias("items"))
        for level in levels
    ]
    baskets = materialize(
        attach_product_group(
            retail_lines(lines), require_columns(catalog, levels, "product_catalog")
        )
        .groupBy("transaction_id")
        .agg(array(*level_structs).alias("levels"))
        .select(inline("levels"))
        .filter(size("items") > 0)
        .groupBy(*keys, "items")
        .count()
    )
    basket_counts = baskets.groupBy(*keys).agg(F.sum("count").alias("baskets"))
    rules = _with_item_count(
        rule_confidence(count_pairs(baskets, keys, col("count")), keys), "dep", keys
    )
    lift = col("confidence") / (col("dep_count") / col("baskets"))
    filtered_rules = strong_rules(rules, settings).join(basket_counts, keys)
    return filtered_rules.select(*keys, *RULE_COLUMNS, "dep_count", lift.alias("lift"))


def frequent_sku_sets(
    lines: DataFrame,
    catalog: DataFrame,
    settings: Settings = DEFAULTS,
    one_basket_in: int = 1000,
) -> DataFrame:
    """Find SKU itemsets of any size with a count above `rule_min_count` and support of at least `1 / one_basket_in`.

    Parallel FP-growth mines them from prefix trees, which avoids enumerating the subsets of each basket.
    """
    baskets, metrics = materialize_with_metrics(
        spread(basket_items(lines, catalog, "sku"), "transaction_id").select("items"),
        baskets=count("*"),
    )
    basket_count = metrics["baskets"]
    min_count = max(settings.rule_min_count + 1, -(-basket_count // one_basket_in))
    if min_count > basket_count:
        itemsets = baskets.withColumn("freq", lit(0).cast("long")).limit(0)
    else:
        # Subtract 0.5 so that floating-point error cannot shift the integer count threshold.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        sort_array("items").alias("skus"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )
