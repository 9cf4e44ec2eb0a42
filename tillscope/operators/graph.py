"""Product graph algorithms built on iterative joins. Each pass is materialized and each loop runs to convergence."""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tillscope.scaling.joins import skew_join
from tillscope.scaling.scratch import materialize_as_table, materialize_with_metrics

RANK_STEPS_PER_PASS = 8
# Multiplying the same confidences in a different order can change the rounding, which must not count as an improvement.
CONFIDENCE_TOLERANCE = 1e-12


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the Chebyshev acceleration weight for each step, assuming real eigenvalues (Golub and Varga, 1961)."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def product_affinity_rank(
    pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank on the SKU graph from `count_pairs`, to an L1 error of at most `tolerance`.

    The graph is symmetric, which allows two optimizations. First, dangling nodes have no incoming edges either, so
    their redistributed rank has a closed form and each step needs only one join and one sum. Second, Chebyshev
    acceleration cuts the number of steps to about a quarter. Each SKU's self-loop is kept as a zero-weight edge to
    carry its previous scores between steps.
    """
    is_self_loop = col("ind_item") == col("dep_item")
    weight = when(is_self_loop, 0).otherwise(col("cross_count"))
    transition_prob = coalesce(
        try_divide(weight, F.sum(weight).over(Window.partitionBy("ind_item"))), lit(0.0)
    )
    degree = count("*").over(Window.partitionBy("ind_item")) - 1
    edges, graph_metrics = materialize_with_metrics(
        pairs.select(
            "ind_item",
            "dep_item",
            transition_prob.alias("share"),
            degree.alias("degree"),
        ),
        nodes=count_if(is_self_loop),
        isolated=count_if(col("degree") == 0),
    )
    nodes = edges.filter(is_self_loop).select("ind_item", "degree")
    initial_score = lit(1 / max(graph_metrics["nodes"], 1))
    scores = nodes.select(
        "ind_item", initial_score.alias("score"), initial_score.alias("earlier")
    )
    teleport = (1 - damping) / max(
        graph_metrics["nodes"] - damping * graph_metrics["isolated"], 1 - damping
    )
    updated_score = teleport + damping * F.sum(col("share") * col("score"))
    current_score, previous_score = (
        F.max(when(is_self_loop, col(name))) for name in ("score", "earlier")
    )
    acceleration_weights = _chebyshev_weights(damping)
    error = 1.0 if graph_metrics["nodes"] > graph_metrics["isolated"] else 0.0
    while error > tolerance:
        for acceleration_weight in itertools.islice(
            acceleration_weights, RANK_STEPS_PER_PASS
        ):
            scores = (
                edges.join(scores.hint("shuffle_hash"), "ind_item")
                .groupBy(col("dep_item").alias("ind_item"))
                .agg(
                    (
                        previous_score
                        + acceleration_weight * (updated_score - previous_score)
                    ).alias("score"),
                    current_score.alias("earlier"),
                    F.abs(updated_score - current_score).alias("residual"),
                )
            )
        scores, pass_metrics = materialize_with_metrics(
            scores, materialize_as_table, residual=F.sum("residual")
        )
        error = pass_metrics["residual"] / (1 - damping)
    # Return the last step's input scores: the residual was measured on them, so the error bound applies to them.
    return nodes.join(scores, "ind_item").select(
        col("ind_item").alias("sku"),
        col("degree").alias("neighbour_count"),
        col("earlier").alias("score"),
    )


def cross_sell_chains(rules: DataFrame) -> DataFrame:
    """Compute the transitive closure of the rules, with each SKU pair's minimum hops and maximum confidence product.

    Each pass joins only the paths improved by the previous pass to all known paths, doubling the maximum path
    length covered.
    """
    paths = rules.select(
        col("ind_item").alias("from_sku"),
        col("dep_item").alias("to_sku"),
        lit(1).alias("min_hops"),
        col("confidence").alias("best_confidence"),
        lit(True).alias("improved"),
    )
    paths, pass_metrics = materialize_with_metrics(
        paths, materialize_as_table, improved=count("*")
    )
    while pass_metrics["improved"]:
        known_paths = paths.drop("improved")
        prefixes = paths.filter("improved").withColumnRenamed("to_sku", "via")
        suffixes = known_paths.toDF("via", "to_sku", "tail_hops", "tail_confidence")
        candidates = skew_join(prefixes, suffixes, "via").select(
            "from_sku",
            "to_sku",
            (col("min_hops") + col("tail_hops")).alias("new_hops"),
            (col("best_confidence") * col("tail_confidence")).alias("new_confidence"),
        )
        has_fewer_hops = F.min("new_hops") < F.min("min_hops")
        has_higher_confidence = F.max("new_confidence") > F.max("best_confidence") * (
            1 + CONFIDENCE_TOLERANCE
        )
        merged = (
            known_paths.unionByName(
                candidates.filter(col("from_sku") != col("to_sku")),
                allowMissingColumns=True,
            )
            .groupBy("from_sku", "to_sku")
            .agg(
                F.min(least("min_hops", "new_hops")).alias("min_hops"),
                F.max(greatest("best_confidence", "new_confidence")).alias(
                    "best_confidence"
                ),
                (
                    F.min("min_hops").isNull() | has_fewer_hops | has_higher_confidence
                ).alias("improved"),
            )
        )
        paths, pass_metrics = materialize_with_metrics(
            merged, materialize_as_table, improved=count_if("improved")
        )
    return paths.drop("improved")
