"""Iceberg cubes: compute only the cube segments that meet a minimum support (Beyer and Ramakrishnan, 1999).

Fixing another dimension can never increase a segment's support. Segments are therefore expanded one dimension at a
time, and the rows of any segment below the threshold are pruned before its child segments are generated.
"""

import functools
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from tillscope.scaling.joins import lookup_table_with_metrics, skew_join
from tillscope.scaling.scratch import materialize


def _is_dimension_fixed(index: int) -> Column:
    return bit_get("fixed", lit(index)) == 1


def iter_cube_levels(
    df: DataFrame,
    dimensions: Sequence[str],
    support_column: str,
    min_support: float,
    within: Sequence[str] = (),
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each cube level's input rows and the segments that meet `min_support`, starting with no fixed dimensions."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in df.columns
        if name not in (*dimensions, *within)
    ]
    dimension_values = (
        when(_is_dimension_fixed(index), col(name)).alias(name)
        for index, name in enumerate(dimensions)
    )
    segment = struct("fixed", *dimension_values, *within).alias("segment")
    # Add only dimensions after the last fixed one, so that each segment is generated from exactly one parent.
    higher_bits = F.filter(
        lit([2**index for index in range(len(dimensions))]),
        lambda bit: bit > col("fixed"),
    )
    level_df = materialize(df.groupBy(*dimensions, *within).agg(*sum_exprs)).withColumn(
        "fixed", lit(0).cast("long")
    )
    for num_fixed in range(len(dimensions) + 1):
        totals_df = (
            level_df.groupBy(segment)
            .agg(*sum_exprs)
            .filter(col(support_column) >= min_support)
        )
        segments_df, metrics = lookup_table_with_metrics(totals_df, segments=count("*"))
        yield level_df, segments_df
        if not metrics["segments"] or num_fixed == len(dimensions):
            return
        filtered_df = skew_join(
            level_df.select("*", segment), segments_df, "segment", "left_semi"
        ).drop("segment")
        expanded_df = materialize(filtered_df).withColumn("bit", explode(higher_bits))
        level_df = expanded_df.withColumn("fixed", col("fixed") + col("bit")).drop(
            "bit"
        )


def iceberg_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    support_column: str,
    min_support: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of `df.cube(*dimensions)` where the sum of `support_column` is at least `min_support`.

    Support values must be non-negative. The `fixed` column lists a segment's grouping dimensions. The other dimensions
    are null, but null is also a valid grouping value. A separate cube is computed for each group of the `within`
    columns, and all remaining columns are summed.
    """
    levels = (
        level_segments_df
        for _, level_segments_df in iter_cube_levels(
            df, dimensions, support_column, min_support, within
        )
    )
    segments_df = (
        functools.reduce(DataFrame.union, levels)
        .select("segment.*", "*")
        .drop("segment")
    )
    fixed_names = (
        when(_is_dimension_fixed(index), name) for index, name in enumerate(dimensions)
    )
    return segments_df.withColumn("fixed", array_compact(array(*fixed_names)))
