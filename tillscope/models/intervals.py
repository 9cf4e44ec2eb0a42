"""Confidence intervals for promotion lift, using a Poisson bootstrap over orders.

Each replicate gives every order a Poisson(1) weight. Orders with the same quantities in the same periods are
exchangeable, and n of them have a combined Poisson(n) weight. Spark therefore aggregates the orders of each promotion
and SKU into a small histogram, and replicates are sampled from it at a cost independent of sales volume.
Within a histogram cell, revenue variation between orders is sampled from a normal approximation.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    isnull,
    least,
    pmod,
    sort_array,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tillscope.functions.dates import promo_length, sale_day
from tillscope.functions.measures import REVENUE_EPSILON, naive_lift, total
from tillscope.operators.lift import PROMO_SKU_KEYS, period_bounds, explode_period_days
from tillscope.operators.promotions import promo_product_pairs
from tillscope.scaling.joins import lookup_table, get_shuffle_partitions
from tillscope.scaling.scratch import materialize
from tillscope.settings import DEFAULTS, Settings

# With fewer orders than this in the promotion or baseline period, resampling understates the uncertainty.
MIN_ORDERS = 5
AMOUNTS = ("during_qty", "around_qty", "during_rev", "around_rev")
CELL_FIELDS = ("orders", *AMOUNTS, "during_variance", "around_variance")
INTERVALS_SCHEMA = """event_name string, sku string, qty_lift_low double, qty_lift_high double,
    rev_lift_low double, rev_lift_high double, undefined_share double"""
PAIR_BATCH_SIZE = 128

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _order_histograms(
    lines: DataFrame, pairs: DataFrame, settings: Settings
) -> DataFrame:
    """Return totals and a histogram of orders by quantity (`cells`) for each promotion and SKU with sales."""
    is_during = col("period") == "DURING"
    period_days = explode_period_days(period_bounds(pairs, settings)).select(
        *PROMO_SKU_KEYS, "period", "sale_date"
    )
    orders = (
        lines.withColumn("sale_date", sale_day())
        .join(lookup_table(period_days), ["sku", "sale_date"])
        .groupBy(*PROMO_SKU_KEYS, "transaction_id")
        .agg(
            bool_or(is_during).alias("is_during"),
            total("sku_qty", where=is_during).alias("during_qty"),
            total("sku_qty", where=~is_during).alias("around_qty"),
            total("sku_revenue", where=is_during).alias("during_rev"),
            total("sku_revenue", where=~is_during).alias("around_rev"),
        )
    )
    cells = orders.groupBy(
        *PROMO_SKU_KEYS, "is_during", "during_qty", "around_qty"
    ).agg(
        count("*").alias("orders"),
        avg("during_rev").alias("during_rev"),
        avg("around_rev").alias("around_rev"),
        var_pop("during_rev").alias("during_variance"),
        var_pop("around_rev").alias("around_variance"),
    )
    return cells.groupBy(*PROMO_SKU_KEYS).agg(
        sort_array(collect_list(struct(*CELL_FIELDS))).alias("cells"),
        total("orders", where=col("is_during")).alias("during_orders"),
        total("orders", where=~col("is_during")).alias("baseline_orders"),
        *(total(col(name) * col("orders")).alias(name) for name in AMOUNTS),
    )


def _quantiles(replicates: np.ndarray, probabilities: Sequence[float]) -> np.ndarray:
    """Compute row-wise quantiles, ignoring NaNs, with one column per probability."""
    last_valid_idx = np.maximum(np.count_nonzero(~np.isnan(replicates), axis=1) - 1, 0)
    return np.take_along_axis(
        np.sort(replicates, axis=1),
        np.rint(np.outer(last_valid_idx, probabilities)).astype(int),
        axis=1,
    )


def _bootstrap_batch(
    pairs: pa.Table, rng: np.random.Generator, num_replicates: int, confidence: float
) -> pa.Table:
    """Compute `INTERVALS_SCHEMA` rows for a batch of promotion-SKU pairs, vectorised over cells and replicates."""
    histograms = pairs["cells"].combine_chunks()
    cells = {
        name: histograms.flatten().field(name).to_numpy()[:, None]
        for name in CELL_FIELDS
    }
    sizes = histograms.value_lengths().to_numpy()
    weights = rng.poisson(cells["orders"], (sizes.sum(), num_replicates))
    sums = {
        name: np.add.reduceat(weights * values, np.cumsum(sizes) - sizes)
        for name, values in cells.items()
    }
    for period in ("during", "around"):
        sums[f"{period}_rev"] = rng.normal(
            sums[f"{period}_rev"], np.sqrt(sums[f"{period}_variance"])
        )

    has_baseline = sums["around_qty"] > 0
    intervals = pairs.select(PROMO_SKU_KEYS)
    for measure in ("qty", "rev"):
        during = pairs["scale"].to_numpy()[:, None] * sums[f"during_{measure}"]
        baseline = sums[f"around_{measure}"]
        lifts = (
            during
            / np.where(
                has_baseline & (np.abs(baseline) > REVENUE_EPSILON), baseline, np.nan
            )
            - 1
        )
        low, high = _quantiles(lifts, [(1 - confidence) / 2, (1 + confidence) / 2]).T
        for suffix, bounds in (("low", low), ("high", high)):
            intervals = intervals.append_column(
                f"{measure}_lift_{suffix}",
                pa.array(bounds, mask=~(high - low > REVENUE_EPSILON)),
            )
    return intervals.append_column(
        "undefined_share", pa.array(1 - has_baseline.mean(axis=1))
    )


def _bootstrap_intervals(
    histograms: DataFrame, num_replicates: int, confidence: float
) -> DataFrame:
    """Bootstrap each promotion's pairs in one task, seeded by promotion name and sorted by SKU for determinism."""

    def bootstrap_promotion(pairs: pa.Table) -> pa.Table:
        rng, pairs = np.random.default_rng(pairs["seed"][0].as_py()), pairs.sort_by(
            "sku"
        )
        batches = (
            pairs.slice(offset, PAIR_BATCH_SIZE)
            for offset in range(0, len(pairs), PAIR_BATCH_SIZE)
        )
        return pa.concat_tables(
            _bootstrap_batch(batch, rng, num_replicates, confidence)
            for batch in batches
        )

    seeded = histograms.select(
        *PROMO_SKU_KEYS,
        "cells",
        "scale",
        pmod(xxhash64("event_name"), 2**62).alias("seed"),
    )
    promotions = seeded.repartition(
        get_shuffle_partitions(seeded), "event_name"
    ).groupBy("event_name")
    return promotions.applyInArrow(bootstrap_promotion, INTERVALS_SCHEMA)


def _point_lift(measure: str) -> Column:
    baseline = col(f"around_{measure}")
    return naive_lift(
        baseline,
        col("scale") * col(f"during_{measure}"),
        baseline,
        col("around_qty") > 0,
    )


def lift_intervals(
    lines: DataFrame,
    offers: DataFrame,
    settings: Settings = DEFAULTS,
    num_replicates: int = 1000,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the lift report's unit and revenue lift per promotion and SKU, with intervals and a unit lift `verdict`.

    Lift is undefined for replicates without baseline units. These are excluded, and `undefined_share` reports their
    fraction. Bounds are null where resampling gives no interval, such as when either period has no orders. The verdict
    is 'up' or 'down' if the interval excludes the lift that flat sales would show, 'noise' if it includes it, and
    'too_few_orders' if there is not enough data to tell. Sampling is seeded by promotion, so results are reproducible.
    """
    pairs = materialize(promo_product_pairs(offers))
    scale = 2 * settings.baseline_days / promo_length("start_date", "end_date")
    histograms = pairs.join(
        _order_histograms(lines, pairs, settings), PROMO_SKU_KEYS, "left"
    ).fillna(0)
    histograms = materialize(histograms.withColumn("scale", scale))
    min_period_orders = least("during_orders", "baseline_orders")
    flat_sales_lift = settings.baseline_days / settings.baseline_span - 1
    verdict = (
        when(
            (min_period_orders < MIN_ORDERS)
            | (col("around_qty") <= 0)
            | isnull("qty_lift_low"),
            "too_few_orders",
        )
        .when(col("qty_lift_low") > flat_sales_lift, "up")
        .when(col("qty_lift_high") < flat_sales_lift, "down")
        .otherwise("noise")
    )
    return histograms.join(
        _bootstrap_intervals(
            histograms.filter(min_period_orders > 0), num_replicates, confidence
        ),
        PROMO_SKU_KEYS,
        "left",
    ).select(
        *PROMO_SKU_KEYS,
        "during_orders",
        "baseline_orders",
        _point_lift("qty").alias("qty_lift"),
        "qty_lift_low",
        "qty_lift_high",
        _point_lift("rev").alias("rev_lift"),
        "rev_lift_low",
        "rev_lift_high",
        "undefined_share",
        verdict.alias("verdict"),
    )
