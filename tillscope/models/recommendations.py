"""Personalised product recommendations based on popularity and brand loyalty.

Each customer has their own brand distribution, drawn around the storewide one, and chooses within a brand by
popularity. The deviation from the storewide distribution is estimated from how often two of a customer's products
share a brand.

Within a brand, and across all brands that a customer never bought, the score increases with popularity. The best
candidates are therefore at the top of a few popularity rankings, and scoring only those gives the same result as
scoring every product for every customer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_remove,
    array_union,
    arrays_zip,
    avg,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from tillscope.operators.products import attach_product_group
from tillscope.scaling.joins import lookup_table
from tillscope.scaling.scratch import materialize, materialize_with_metrics

# Key of the storewide popularity ranking. Per-brand keys are prefixed to avoid colliding with it.
SHOP_SCOPE = "shop"


def _same_brand_count(brand: Column) -> Column:
    return size("brands") - size(array_remove("brands", brand))


def _rank_skus_by_popularity(customers: DataFrame) -> DataFrame:
    """Return each SKU's purchase shares and buyer-count rank (`place`) per scope (`shelf`): its brand and storewide."""
    purchases = customers.select(
        inline(arrays_zip(col("owned").alias("sku"), col("brands").alias("brand")))
    )
    total_purchases = customers.agg(F.sum(size("owned"))).scalar()
    return (
        purchases.groupBy("sku", "brand")
        .count()
        .withColumn("share", col("count") / total_purchases)
        .withColumn(
            "share_of_brand",
            col("count") / F.sum("count").over(Window.partitionBy("brand")),
        )
        .withColumn("shelf", explode(array("brand", lit(SHOP_SCOPE))))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("shelf").orderBy(desc("count"), "sku")
            ),
        )
    )


def _estimate_brand_loyalty(
    observed_match_rate: float | None, rankings: DataFrame
) -> float:
    """Estimate brand loyalty, from 0 (customers follow the storewide brand mix) to nearly 1 (each buys one brand)."""
    brand_shares = (
        rankings.filter(col("shelf") == SHOP_SCOPE)
        .groupBy("brand")
        .agg(F.sum("share").alias("share"))
    )
    chance_match_rate = brand_shares.agg(F.sum(col("share") ** 2)).first()[0]
    if observed_match_rate is None or observed_match_rate <= chance_match_rate:
        return 0.0
    return min(
        round((observed_match_rate - chance_match_rate) / (1 - chance_match_rate), 6),
        0.99,
    )


def recommend_skus(
    purchases: DataFrame, catalog: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return each customer's `top_k` highest-scoring SKUs among those that only others bought, ranked from 1."""
    brand = concat_ws(":", lit("brand"), "product_line")
    purchase_history = (
        attach_product_group(purchases, catalog)
        .groupBy("email")
        .agg(collect_set(struct("sku", brand.alias("brand"))).alias("bought"))
        .select(
            "email",
            col("bought.sku").alias("owned"),
            col("bought.brand").alias("brands"),
        )
    )
    owned_count = size("owned")
    same_brand_pairs = aggregate(
        "brands",
        lit(0.0),
        lambda acc, sku_brand: acc + _same_brand_count(sku_brand) - 1,
    )
    match_rate = avg(try_divide(same_brand_pairs / owned_count, owned_count - 1))
    customers, metrics = materialize_with_metrics(
        purchase_history, match_rate=match_rate
    )
    rankings = materialize(_rank_skus_by_popularity(customers))
    loyalty = _estimate_brand_loyalty(metrics["match_rate"], rankings)

    is_shop_scope = col("shelf") == SHOP_SCOPE
    max_rank = top_k + when(is_shop_scope, owned_count).otherwise(col("of_brand"))
    brand_affinity = loyalty * col("of_brand") * col("share_of_brand")
    score = (brand_affinity + (1 - loyalty) * col("share")) / (
        loyalty * owned_count + 1 - loyalty
    )
    return (
        customers.repartition("email")
        .withColumn("shelf", explode(array_union("brands", array(lit(SHOP_SCOPE)))))
        .withColumn("of_brand", _same_brand_count(col("shelf")))
        .withColumn("place", explode(sequence(lit(1), max_rank)))
        .join(lookup_table(rankings), ["shelf", "place"])
        .filter(
            ~array_contains("owned", col("sku"))
            & ~(is_shop_scope & array_contains("brands", col("brand")))
        )
        .select("email", "sku", score.alias("score"))
        .withColumn(
            "suggestion_rank",
            row_number().over(
                Window.partitionBy("email").orderBy(desc("score"), "sku")
            ),
        )
        .filter(col("suggestion_rank") <= top_k)
        .select("email", "suggestion_rank", "sku", "score")
    )
