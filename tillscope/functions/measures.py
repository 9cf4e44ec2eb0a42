"""Aggregates and ratios shared across reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    min_by,
    percentile,
    sort_array,
    when,
)

# Tolerance for the floating-point error left when allocated revenue sums to zero; far below any real amount.
REVENUE_EPSILON = 1e-9


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by `where`; return 0 if there are none."""
    return coalesce(
        F.sum(value if where is None else when(where, _to_column(value))), lit(0)
    )


def first_where(
    value: Column | str, where: Column, order_by: Column | str = "row_seq"
) -> Column:
    """Return the value, even if null, from the first row matching `where`, ordered by `order_by`."""
    return min_by(value, when(where, _to_column(order_by)))


def first_non_null(value: Column | str, order_by: Column | str = "row_seq") -> Column:
    """Return the first non-null value, ordered by `order_by`."""
    return first_where(value, _to_column(value).isNotNull(), order_by)


def sorted_set(value: Column | str) -> Column:
    """Collect the sorted, distinct non-null values. Use only for low-cardinality columns such as promotion names."""
    return sort_array(collect_set(value))


def integer_percentile(
    value: Column | str, quantile: float, frequency: Column | str
) -> Column:
    """Return the interpolated percentile of an integer histogram, truncated toward zero, or 0 if it is empty.

    The exact result has no more decimal places than `quantile`, so rounding to that precision first prevents
    floating-point error from truncating 20 to 19.
    """
    decimals = max(0, -Decimal(str(quantile)).as_tuple().exponent)
    return coalesce(
        F.round(percentile(value, quantile, _to_column(frequency)), decimals).cast(
            "long"
        ),
        lit(0),
    )


def relative_lift(observed: Column, baseline: Column) -> Column:
    """Return lift over a baseline as a fraction, or null unless the baseline is positive."""
    return when(baseline > 0, observed / baseline - 1)


def naive_lift(
    pre: Column, during: Column, post: Column, has_baseline: Column
) -> Column:
    """Return the lift of a daily rate over the mean of the pre- and post-period rates, as a fraction.

    The result is 0 if there is no baseline, and null if the baseline exists but is zero.
    """
    baseline = (pre + post) / 2
    return when(~has_baseline, 0.0).when(
        F.abs(baseline) > REVENUE_EPSILON, during / baseline - 1
    )
