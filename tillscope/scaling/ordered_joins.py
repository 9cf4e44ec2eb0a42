"""As-of and range-overlap joins, implemented by unioning and sorting both sides, then forward-filling values.

No candidate pairs are generated, so the cost scales with the combined size of the inputs regardless of how many rows
share a key. Hot keys are split across tasks.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, min_by, struct, when, xxhash64

from tillscope.functions.text import named
from tillscope.scaling.ordering import Running, SlicedWindow


def _to_struct(columns: Sequence[str]) -> Column:
    return struct(*map(named, columns))


def _drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return functools.reduce(
        DataFrame.where, (named(column).isNotNull() for column in columns), df
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tie_breakers: Sequence[str] = (),
    inclusive: bool = True,
    tolerance: Column | None = None,
) -> DataFrame:
    """Join each `left` row to the latest `right` row with the same keys at or before its time.

    Each `left` row appears exactly once, with the non-key columns of `right`, which are null if there is no match.
    Null keys and times never match, on either side.

    Args:
        tie_breakers: Columns that break ties between `right` rows with the same keys and time. The row with the
            lowest values is chosen, and remaining ties go to the row that sorts first on all columns.
        inclusive: Whether to match `right` rows with exactly the same time.
        tolerance: Maximum lookback, as an expression that can be subtracted from the time column.
    """
    value_columns = [name for name in right.columns if name not in keys]
    if duplicate_columns := set(value_columns) & set(left.columns):
        raise ValueError(
            f"Both sides have {', '.join(sorted(duplicate_columns))}: rename one"
        )
    valid_right_df = _drop_nulls(right, [*keys, right_time])
    deduped_right_df = valid_right_df.groupBy(
        _to_struct(keys).alias("key"), named(right_time).alias("time")
    ).agg(
        min_by(
            _to_struct(value_columns),
            struct(*map(named, tie_breakers), _to_struct(value_columns)),
        ).alias("mark"),
        lit(not inclusive).alias("goes_last"),
    )
    probe_df = left.select(
        _to_struct(keys).alias("key"),
        named(left_time).alias("time"),
        lit(inclusive).alias("goes_last"),
        # An arbitrary tie-breaker lets rows with the same key and time be split across slices.
        xxhash64(_to_struct(left.columns).cast("string")).alias("scatter"),
        _to_struct(left.columns).alias("probe"),
    )
    window = SlicedWindow(["key"], ["time", "goes_last", "scatter"])
    combined_df = window.cut(
        probe_df.unionByName(deduped_right_df, allowMissingColumns=True)
    )
    filled_df = window.running(combined_df, match=Running.latest(col("mark"))).filter(
        col("probe").isNotNull()
    )
    if tolerance is not None:
        is_within_tolerance = col("match")[right_time] >= col("time") - tolerance
        filled_df = filled_df.withColumn(
            "match", when(is_within_tolerance, col("match"))
        )
    return filled_df.select("probe.*", "match.*")


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return overlapping range pairs with matching keys, as `left` and `right` structs and their `overlap` length.

    Ranges are half-open: [`start`, `stop`). Ranges with the same side and key must not overlap each other. Every
    overlap then begins at the start of a range, and is with the most recently started range on the other side. Empty
    ranges and null keys never match.
    """

    def tag_side(ranges_df: DataFrame, side: str) -> DataFrame:
        valid_df = _drop_nulls(ranges_df, keys).filter(col("start") < col("stop"))
        return valid_df.select(
            _to_struct(keys).alias("key"),
            "start",
            lit(side).alias("side"),
            struct("*").alias(side),
        )

    window = SlicedWindow(["key"], ["start", "side"])
    combined_df = window.cut(
        tag_side(left, "left").unionByName(
            tag_side(right, "right"), allowMissingColumns=True
        )
    )
    filled_df = window.running(
        combined_df,
        left=Running.latest(col("left")),
        right=Running.latest(col("right")),
    )
    overlap = (least("left.stop", "right.stop") - col("start")).alias("overlap")
    return (
        filled_df.select("left", "right", overlap).dropna().filter(col("overlap") > 0)
    )
