"""Window functions over keys that may be too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tillscope.scaling.joins import get_shuffle_partitions
from tillscope.scaling.scratch import materialize


def assign_range_slices(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `slice`. Boundaries can change on recomputation."""
    return df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID for a window over `slice`. Hashing would give some tasks several slices and others none."""
    return sliced_df.repartitionById(get_shuffle_partitions(sliced_df), "slice")


class Running(NamedTuple):
    """A running aggregate of `value` over a key's rows. Nulls are ignored.

    Attributes:
        over_rows: Aggregates over an ordered window frame.
        of_slice: Computes the same aggregate over a slice's unordered rows, given their sort key.
        combine: Merges the result from preceding slices with the result within the current slice.
        inclusive: Whether to include the current row.
    """

    value: Column
    over_rows: Callable[[Column], Column]
    of_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool

    @classmethod
    def total(cls, value: Column, inclusive: bool = True) -> "Running":
        """Create a running sum, which is 0 before the first non-null value."""

        def add(preceding: Column, current: Column) -> Column:
            return coalesce(preceding, lit(0)) + coalesce(current, lit(0))

        return cls(value, F.sum, lambda _: F.sum(value), add, inclusive)

    @classmethod
    def maximum(cls, value: Column, inclusive: bool = True) -> "Running":
        """Create a running maximum."""
        return cls(value, F.max, lambda _: F.max(value), greatest, inclusive)

    @classmethod
    def latest(cls, value: Column, inclusive: bool = True) -> "Running":
        """Create a forward fill of the last non-null value."""
        return cls(
            value,
            lambda values: last(values, ignorenulls=True),
            lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
            lambda preceding, current: coalesce(current, preceding),
            inclusive,
        )


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant `Window.partitionBy(keys).orderBy(order)` that can split a key's rows across tasks.

    The data is range-partitioned by keys and order into slices of similar size, so a hot key spans many slices. Each
    slice is scanned independently, starting from the aggregate of the preceding slices. Keys must be non-null, and
    the key and order columns together must uniquely identify a row.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition and materialize `df`, adding the `slice` column that the other methods require."""
        return materialize(assign_range_slices(df, *self.keys, *self.order))

    def running(self, sliced_df: DataFrame, **wanted: Running) -> DataFrame:
        """Add a column for each named running aggregate, computing them all in one scan."""
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_window = Window.partitionBy(*self.keys, "slice").orderBy(*self.order)
        slice_aggs_df = sliced_df.groupBy(*self.keys, "slice").agg(
            *(
                agg.of_slice(struct(*self.order)).alias(name)
                for name, agg in wanted.items()
            )
        )
        carryover = struct(
            *(
                agg.over_rows(col(name)).over(preceding_slices).alias(name)
                for name, agg in wanted.items()
            )
        )
        # Only one key can span each slice boundary, so at most one row per slice is broadcast.
        carryover_df = slice_aggs_df.select(
            *self.keys,
            "slice",
            when(count("*").over(preceding_slices) > 0, carryover).alias("carried")
        ).filter(col("carried").isNotNull())
        joined_df = repartition_by_slice(sliced_df).join(
            broadcast(carryover_df), [*self.keys, "slice"], "left"
        )

        def build_running_expr(name: str, agg: Running) -> Column:
            frame = slice_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow if agg.inclusive else -1
            )
            return agg.combine(
                col("carried")[name], agg.over_rows(agg.value).over(frame)
            )

        return joined_df.withColumns(
            {name: build_running_expr(name, agg) for name, agg in wanted.items()}
        ).drop("carried")

    def lag(self, sliced_df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the previous row's value of `column`, or null on a key's first row. `column` must not contain nulls."""
        return self.running(
            sliced_df, **{output_column: Running.latest(col(column), inclusive=False)}
        )

    def running_total(
        self, sliced_df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Add the cumulative sum of `column` for each key, including the current row."""
        return self.running(sliced_df, **{output_column: Running.total(col(column))})

    def numbered(self, df: DataFrame, output_column: str) -> DataFrame:
        """Slice `df` and add a zero-based row number within each key."""
        return self.running(
            self.cut(df), **{output_column: Running.total(lit(1), inclusive=False)}
        ).drop("slice")
