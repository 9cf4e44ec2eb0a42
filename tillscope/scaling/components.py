"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond" (2014). Edges always point from a `high` node to a `low` node. The
edge count never grows, and a path graph converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from tillscope.scaling.joins import shuffle_join
from tillscope.scaling.scratch import materialize_as_table, materialize_with_metrics

EDGES_PER_TASK = 100_000


def _with_min_neighbour(edges_df: DataFrame, endpoint: str) -> DataFrame:
    """Add `lowest`, the smallest node that each edge's `endpoint` points to, or null if it has no outgoing edges."""
    min_neighbours_df = edges_df.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    return shuffle_join(edges_df, min_neighbours_df, endpoint, "left")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its `low` endpoint points to, if any."""
    return _with_min_neighbour(edges_df, "low").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum neighbour, and connect its other lower neighbours to that minimum."""
    is_min_edge = col("low") == col("lowest")
    redirected_df = _with_min_neighbour(edges_df, "high").select(
        when(is_min_edge, col("high")).otherwise(col("low")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | ~is_min_edge).alias("moved"),
    )
    return redirected_df.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def connected_components(df: DataFrame, source: str, target: str) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by the component's smallest node."""
    edges_df = df.select(
        greatest(source, target).alias("high"), least(source, target).alias("low")
    )
    edges_df = edges_df.filter(col("high") != col("low")).distinct()
    edges_df, metrics = materialize_with_metrics(
        edges_df, materialize_as_table, moved=count("*")
    )
    # Limit task overhead: each iteration has eight stages, and the graph is often much smaller than its source table.
    num_partitions = metrics["moved"] // EDGES_PER_TASK + 1
    while metrics["moved"]:
        next_edges_df = _small_star(
            _large_star(edges_df.coalesce(num_partitions))
        ).coalesce(num_partitions)
        edges_df, metrics = materialize_with_metrics(
            next_edges_df, materialize_as_table, moved=count_if("moved")
        )
    return edges_df.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()
