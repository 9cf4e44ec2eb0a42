"""Daily retail demand per product.

Expected units are a product of factors: one for the SKU, one for the weekday, and so on. This is a Poisson regression
on categorical features, fitted one factor at a time as the ratio of actual units to the current expected units. Each
step is a single aggregation over the SKU-by-day grid, whose size is independent of order volume.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    datediff,
    dayofmonth,
    explode,
    floor,
    greatest,
    length,
    lit,
    regr_sxx,
    regr_sxy,
    try_divide,
    weekday,
    when,
)

from tillscope.functions.dates import date_range, sale_day, sale_month
from tillscope.functions.measures import total
from tillscope.operators.promotions import (
    active_promos,
    get_promo_days,
    promo_product_pairs,
)
from tillscope.operators.transactions import filter_dated_lines, is_retail, retail_lines
from tillscope.scaling.joins import lookup_table, spread
from tillscope.scaling.scratch import materialize

# Pseudo-count added to both actual and expected units, which shrinks every factor except the SKU's toward 1.
PRIOR_UNITS = 20
# A storewide sales level is fitted for each period of this many days. Forecasts carry the latest level forward.
LEVEL_DAYS = 28
HOLDOUT_INTERVAL_DAYS = 5
POST_PROMO_DIP_DAYS = 14
SKU_DAY_KEYS = ["sku", "sale_date"]


def _daily_units(lines: DataFrame) -> DataFrame:
    units = total("sku_qty", where=is_retail()).alias("units")
    return materialize(filter_dated_lines(lines).groupBy("sku", sale_day()).agg(units))


def _promotion_breadth(offers: DataFrame) -> DataFrame:
    """Return the `breadth` of each promoted SKU and day: the number of digits in its narrowest promotion's SKU count.

    An offer on a few products lifts each of them far more than a storewide one does.
    """
    sku_count_digits = length(count_distinct("sku").cast("string"))
    breadths = offers.groupBy("event_name").agg(sku_count_digits.alias("breadth"))
    return (
        get_promo_days(offers, "sku")
        .join(breadths, "event_name")
        .groupBy(*SKU_DAY_KEYS)
        .agg(F.min("breadth").alias("breadth"))
    )


def _build_sku_day_grid(
    daily_units: DataFrame, catalog: DataFrame, offers: DataFrame, days: Column
) -> DataFrame:
    """Build one row per catalog SKU and date in `days`, with `units` and promotion `breadth` defaulting to 0."""
    return materialize(
        spread(catalog.select("sku", days.alias("days")), "sku")
        .select("sku", explode("days").alias("sale_date"))
        .join(daily_units, SKU_DAY_KEYS, "left")
        .join(_promotion_breadth(offers), SKU_DAY_KEYS, "left")
        .fillna(0)
    )


def fit_expected_units(
    grid: DataFrame, is_train: Column, factors: Sequence[Column]
) -> DataFrame:
    """Fit the factors on the rows matching `is_train`, and add `expected_units` to every row of the grid."""
    fitted = grid.withColumn("expected_units", lit(1.0))
    steps = [(col("sku"), 0), *((factor, PRIOR_UNITS) for factor in factors)]
    # Refit the SKU factor last, so that it no longer absorbs the effect of the SKU's promoted days.
    for factor, prior in [*steps, steps[0]]:
        units_sold = greatest(F.sum("units"), lit(0))
        ratio = try_divide(units_sold + prior, F.sum("expected_units") + prior)
        ratios = (
            fitted.filter(is_train)
            .groupBy(factor.alias("level"))
            .agg(ratio.alias("ratio"))
        )
        fitted = (
            fitted.withColumn("level", factor)
            .join(lookup_table(ratios), "level", "left")
            .withColumn(
                "expected_units",
                col("expected_units") * coalesce("ratio", lit(1.0 if prior else 0.0)),
            )
            .drop("level", "ratio")
        )
    return fitted


def _post_promo_days(offers: DataFrame, after_days: int) -> DataFrame:
    """Return each SKU and day within `after_days` after a promotion ends, counting those promotions in `ended`."""
    days = date_range(col("end_date") + 1, col("end_date") + after_days)
    sku_days = promo_product_pairs(offers).withColumn("sale_date", explode(days))
    return sku_days.groupBy(*SKU_DAY_KEYS).agg(count("*").alias("ended"))


def baseline_demand(
    lines: DataFrame, catalog: DataFrame, offers: DataFrame, after_days: int = 0
) -> DataFrame:
    """Estimate each product's daily units without a promotion, training on its unpromoted days.

    Every fifth day of the month is excluded from training as a 'holdout' for evaluation. The `after_days` following a
    promotion are also excluded, labelled 'after', so that the post-promotion dip does not bias the baseline down.
    """
    daily_units = _daily_units(lines)
    grid = _build_sku_day_grid(
        daily_units,
        catalog,
        offers,
        daily_units.agg(date_range(F.min("sale_date"), F.max("sale_date"))).scalar(),
    )
    if after_days:
        grid = materialize(
            grid.join(_post_promo_days(offers, after_days), SKU_DAY_KEYS, "left")
        )
    else:
        grid = grid.withColumn("ended", lit(None))
    day_role = (
        when(col("breadth") > 0, "promoted")
        .when(col("ended").isNotNull(), "after")
        .when(dayofmonth("sale_date") % HOLDOUT_INTERVAL_DAYS == 0, "holdout")
        .otherwise("train")
    )
    fitted = fit_expected_units(
        grid, day_role == "train", [sale_month("sale_date"), weekday("sale_date")]
    )
    return fitted.select(
        *SKU_DAY_KEYS, day_role.alias("day_role"), "units", "expected_units"
    )


def promo_scorecard(
    baseline: DataFrame, offers: DataFrame, after_days: int = POST_PROMO_DIP_DAYS
) -> DataFrame:
    """Compute each started promotion's incremental units over `baseline_demand`, net of the post-promotion dip.

    Promotions that overlap on a product split its incremental units equally. `after_units` holds the incremental units
    on the unpromoted days that follow, split the same way; it is negative if demand was only pulled forward.
    No product and day is therefore counted more than once across promotions.
    """
    is_during = col("sale_date") <= col("end_date")
    incremental_units = col("units") - col("expected_units")
    return (
        promo_product_pairs(offers)
        .withColumn(
            "sale_date",
            explode(date_range(col("start_date"), col("end_date") + after_days)),
        )
        .join(baseline, SKU_DAY_KEYS)
        .join(active_promos(offers), SKU_DAY_KEYS, "left")
        .join(_post_promo_days(offers, after_days), SKU_DAY_KEYS, "left")
        .groupBy("event_name", "start_date", "end_date")
        .agg(
            total("units", where=is_during).alias("actual_units"),
            total("expected_units", where=is_during).alias("baseline_units"),
            total(incremental_units / array_size("events"), where=is_during).alias(
                "added_units"
            ),
            total(incremental_units / col("ended"), where=col("events").isNull()).alias(
                "after_units"
            ),
        )
        .withColumn("net_units", col("added_units") + col("after_units"))
    )


def demand_forecast(
    lines: DataFrame,
    catalog: DataFrame,
    offers: DataFrame,
    start: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each product's daily units from `start`, using earlier sales and the promotion plan, alongside actuals.

    Days with no sales storewide carry no information about demand and are excluded from training.
    """
    daily_units = _daily_units(lines)
    age_days = datediff(lit(start), "sale_date")
    trading_days = (
        daily_units.filter(age_days > 0).agg(collect_set("sale_date")).scalar()
    )
    forecast_days = lit([start + timedelta(offset) for offset in range(horizon_days)])
    grid = _build_sku_day_grid(
        daily_units, catalog, offers, concat(trading_days, forecast_days)
    )
    level_period = floor(greatest(age_days - 1, lit(0)) / LEVEL_DAYS)
    forecast = fit_expected_units(
        grid, age_days > 0, [col("breadth"), weekday("sale_date"), level_period]
    ).filter(age_days <= 0)
    return forecast.select(
        *SKU_DAY_KEYS,
        col("units").alias("actual_units"),
        col("expected_units").alias("forecast_units")
    )


def discount_sensitivity(lines: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit a least-squares regression per SKU of daily units on the day's mean discount and a weekend indicator.

    With one binary feature the fit has a closed form: the slope is pooled within the weekday and weekend groups, and
    the two intercepts follow from the group means. The solution is unique if both groups are present and the discount
    varies within at least one; otherwise the effects are null.
    """
    sales = retail_lines(lines).dropna(
        subset=["sku", "created_timestamp", "nominal_perc_discount"]
    )
    day_type_stats = (
        sales.filter(col("sku_qty") > 0)
        .groupBy("sku", sale_day())
        .agg(
            F.sum("sku_qty").alias("units"),
            avg("nominal_perc_discount").alias("discount"),
        )
        .groupBy("sku", (weekday("sale_date") >= 5).alias("weekend"))
        .agg(
            count("*").alias("days"),
            avg("units").alias("units"),
            avg("discount").alias("discount"),
            regr_sxy("units", "discount").alias("covariation"),
            regr_sxx("units", "discount").alias("variation"),
            (F.min("discount") < F.max("discount")).alias("varies"),
        )
    )
    slope = when(
        (count("*") == 2) & bool_or("varies"),
        try_divide(F.sum("covariation"), F.sum("variation")),
    )
    weekday_intercept, weekend_intercept = (
        total("units", where=is_day_type) - slope * total("discount", where=is_day_type)
        for is_day_type in (~col("weekend"), col("weekend"))
    )
    coefficients = day_type_stats.groupBy("sku").agg(
        F.sum("days").alias("day_count"),
        weekday_intercept.alias("intercept"),
        slope.alias("discount_effect"),
        (weekend_intercept - weekday_intercept).alias("weekend_effect"),
    )
    return coefficients.filter(col("day_count") >= min_days)
