"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every email, order or pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
    split,
    substr,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tillscope.functions.dates import sale_month
from tillscope.functions.measures import total
from tillscope.functions.money import line_gross
from tillscope.operators.baskets import map_lines_to_items
from tillscope.operators.transactions import filter_dated_lines
from tillscope.scaling.joins import spread
from tillscope.scaling.pairs import split_into_chunks, explode_chunk_pairs
from tillscope.scaling.scratch import materialize, materialize_with_metrics

# Distinct-count sketches keep 2**14 entries, for a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14
# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
# At this size, the frequent-items sketch has a count error of at most 3.5/16384 of all pairs.
MAX_TRACKED_PAIRS = 10_000
# Partial sketches are merged in this many groups before the final merge, so no single task receives them all.
MERGE_GROUPS = 64


def buyer_sketches(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of buyers per category and month."""
    return (
        map_lines_to_items(filter_dated_lines(lines), catalog, "hier1_type").groupBy(
            col("item").alias("hier1_type"), sale_month()
        )
        # Hash first: the sketch ignores empty strings, but an empty email still counts as a buyer.
        .agg(hll_sketch_agg(xxhash64("email"), SKETCH_SIZE_LOG2).alias("sketch"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month from `buyer_sketches`. A null category or month marks a total."""
    return sketches.cube("hier1_type", "sale_month").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers")
    )


def estimate_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Return monthly order counts with approximate percentiles of gross value (p50, p90, p99) and discount (p90)."""
    orders = (
        filter_dated_lines(lines)
        .groupBy(sale_month(), "transaction_id")
        .agg(
            total(line_gross()).cast("double").alias("value"),
            coalesce(F.max("actual_perc_discount"), lit(0.0)).alias("depth"),
        )
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return orders.groupBy("sale_month").agg(
        count("*").alias("orders"),
        *(
            quantiles[i].alias(f"value_p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
        percentile_approx("depth", 0.9, QUANTILE_ACCURACY).alias("depth_p90"),
    )


def estimate_audience_overlap(
    audience: DataFrame, list_names: Sequence[str]
) -> DataFrame:
    """Estimate joint reach and shared recipients for each pair of mailing lists, using one theta sketch per list.

    Args:
        audience: Rows of `event_name` and `email`. Duplicates do not affect the result.
        list_names: The mailing list names. These are the audience sheet's columns, so they do not grow with its rows.
    """
    sketches = materialize(
        audience.groupBy("event_name").agg(theta_sketch_agg("email", SKETCH_SIZE_LOG2))
    )
    return (
        sketches.toDF("event_a", "sketch_a")
        .withColumn("event_b", explode(lit(list(list_names)).cast("array<string>")))
        .filter(col("event_a") < col("event_b"))
        .join(sketches.toDF("event_b", "sketch_b"), "event_b")
        .select(
            "event_a",
            "event_b",
            theta_sketch_estimate(
                theta_union("sketch_a", "sketch_b", SKETCH_SIZE_LOG2)
            ).alias("joint_reach"),
            theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")).alias(
                "shared_recipients"
            ),
        )
    )


def estimate_frequent_pairs(baskets: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find SKU pairs that make up about `min_share` or more of all pairs in `basket_items`, with estimated counts.

    Pairs stream into a frequent-items sketch within the task that generates them, so they are never shuffled or stored.
    """
    item_count = size("items").cast("long")
    chunks, metrics = materialize_with_metrics(
        spread(split_into_chunks(baskets, "items"), "transaction_id", "strip").drop(
            "transaction_id"
        ),
        ordered_pairs=total(item_count * (item_count - 1), where=col("strip") == 0),
    )
    total_pairs = metrics["ordered_pairs"] // 2
    # The sketch takes plain strings, so encode each pair with the length of its first SKU as a prefix.
    encoded_pair = concat(length("sku_a"), lit(":"), "sku_a", "sku_b")
    max_tracked = lit(MAX_TRACKED_PAIRS)
    partial_sketches = (
        explode_chunk_pairs(
            chunks.withColumn("group", spark_partition_id() % MERGE_GROUPS),
            "items",
            "sku_a",
            "sku_b",
        )
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", encoded_pair, max_tracked).alias(
                "sketch"
            )
        )
    )
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        )
    )
    top_pairs = merged.select(
        inline(call_function("approx_top_k_estimate", col("sketch"), max_tracked))
    )
    parts = split("item", ":", 2)
    sku_a_length = parts[0].cast("int")
    concatenated_skus = parts[1]
    return top_pairs.filter(col("count") >= min_share * total_pairs).select(
        left(concatenated_skus, sku_a_length).alias("sku_a"),
        substr(concatenated_skus, sku_a_length + 1).alias("sku_b"),
        col("count").alias("basket_count"),
        lit(total_pairs).cast("long").alias("total_pairs"),
    )
