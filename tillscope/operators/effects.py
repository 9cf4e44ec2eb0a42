"""Promotion effect estimates stricter than naive lift: clean baselines, cannibalization and control groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, try_divide, when

from tillscope.functions.dates import date_range, promo_length, sale_day
from tillscope.functions.measures import relative_lift, total
from tillscope.operators.lift import (
    PROMO_SKU_KEYS,
    PERIODS,
    period_bounds,
    explode_period_days,
)
from tillscope.operators.promotions import (
    get_first_promo_definition,
    filter_mailed_offers,
    get_promo_days,
    promo_product_pairs,
    get_promoted_skus,
)
from tillscope.operators.series import aggregate_daily_units
from tillscope.operators.transactions import filter_dated_lines, retail_lines
from tillscope.scaling.joins import lookup_table
from tillscope.scaling.scratch import materialize
from tillscope.settings import Settings

SKU_SETS = PROMOTED, SAME_CATEGORY, OTHER = "promoted", "same_category", "other"


def _exact_period_bounds(promos: DataFrame, baseline_days: int) -> DataFrame:
    return period_bounds(
        promos, Settings(baseline_days=baseline_days, exact_window=True)
    )


def clean_baseline_lift(
    lines: DataFrame, offers: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compute lift in daily units against a baseline of nearby trading days on which the SKU was not promoted."""
    daily = materialize(aggregate_daily_units(lines))
    in_sales_range = col("sale_date").between(
        daily.agg(F.min("sale_date")).scalar(), daily.agg(F.max("sale_date")).scalar()
    )
    promo_counts = (
        get_promo_days(offers, "sku")
        .groupBy("sku", "sale_date")
        .agg(count("*").alias("promotions"))
    )
    is_during = col("period") == "DURING"
    totals = (
        explode_period_days(
            _exact_period_bounds(promo_product_pairs(offers), baseline_days)
        )
        .join(promo_counts, ["sku", "sale_date"], "left")
        .join(daily, ["sku", "sale_date"], "left")
        .withColumn("clean", ~is_during & in_sales_range & col("promotions").isNull())
        .groupBy(*PROMO_SKU_KEYS)
        .agg(
            count_if("clean").cast("int").alias("clean_days"),
            try_divide(total("sku_qty", where=col("clean")), count_if("clean")).alias(
                "baseline_daily_qty"
            ),
            (total("sku_qty", where=is_during) / count_if(is_during)).alias(
                "during_daily_qty"
            ),
        )
    )
    return totals.withColumn(
        "qty_lift", relative_lift(col("during_daily_qty"), col("baseline_daily_qty"))
    )


def cannibalization(
    lines: DataFrame, offers: DataFrame, catalog: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Compute each promotion's retail lift for promoted SKUs, other SKUs in their categories, and all remaining SKUs.

    A gain in the first set offset by a loss in the second means the promotion shifted sales instead of adding them.
    """
    categories = catalog.select("sku", "hier1_type")
    promos = get_first_promo_definition(offers).select(
        "event_name", "start_date", "end_date", "event_length"
    )
    promoted_categories = offers.join(categories, "sku").select(
        "event_name", "hier1_type", lit(True).alias("related")
    )
    sku_set = (
        when(col("promoted"), PROMOTED)
        .when(col("related"), SAME_CATEGORY)
        .otherwise(OTHER)
    )
    units = (
        aggregate_daily_units(retail_lines(lines))
        .join(categories, "sku", "left")
        .join(
            explode_period_days(_exact_period_bounds(promos, baseline_days)),
            "sale_date",
        )
        .join(get_promoted_skus(offers), PROMO_SKU_KEYS, "left")
        .join(promoted_categories.distinct(), ["event_name", "hier1_type"], "left")
        .groupBy("event_name", sku_set.alias("sku_set"))
        .agg(
            *(
                total("sku_qty", col("period") == period).alias(
                    f"{period.lower()}_units"
                )
                for period in PERIODS
            )
        )
    )
    expected_units = (
        (col("pre_units") + col("post_units"))
        * col("event_length")
        / (2 * baseline_days)
    )
    return (
        promos.select(
            "event_name", "event_length", explode(lit(list(SKU_SETS))).alias("sku_set")
        )
        .join(units, ["event_name", "sku_set"], "left")
        .fillna(0)
        .withColumns(
            {
                "expected_units": expected_units,
                "qty_lift": relative_lift(col("during_units"), expected_units),
            }
        )
        .drop("event_length")
    )


def _group_sizes(
    promos: DataFrame, customers: DataFrame, audience: DataFrame
) -> DataFrame:
    """Count the treated (mailed) and control customers acquired before each promotion's `cutoff`.

    The population is summed from daily new-customer counts to avoid a cross join of customers and promotions.
    """
    daily_new_customers = customers.groupBy("first_purchase").count()
    first_sale_date = customers.agg(F.min("first_purchase")).scalar()
    population = (
        promos.withColumn("opening_day", first_sale_date)
        .withColumn(
            "first_purchase", explode(date_range(col("opening_day"), col("cutoff") - 1))
        )
        .join(daily_new_customers, "first_purchase")
        .groupBy("event_name")
        .agg(F.sum("count").alias("population"))
    )
    treated = (
        audience.join(customers, "email")
        .groupBy("event_name", "first_purchase")
        .count()
        .join(promos, "event_name")
        .groupBy("event_name")
        .agg(
            total("count", where=col("first_purchase") < col("cutoff")).alias(
                "treated_size"
            )
        )
    )
    sizes = (
        promos.join(population, "event_name", "left")
        .join(treated, "event_name", "left")
        .fillna(0)
    )
    return sizes.withColumn("control_size", col("population") - col("treated_size"))


def _group_units(
    lines: DataFrame, promo_skus: DataFrame, customers: DataFrame, audience: DataFrame
) -> DataFrame:
    """Sum each group's retail units of promoted SKUs in the pre-period (from `cutoff`) and during the promotion."""
    is_during = col("sale_date") >= col("start_date")
    is_treated = col("invited").isNotNull()
    customer_units = (
        retail_lines(lines)
        .select("email", "sku", "sku_qty", sale_day())
        .join(lookup_table(promo_skus), "sku")
        .filter(col("sale_date").between(col("cutoff"), col("end_date")))
        .groupBy("event_name", "email", "cutoff")
        .agg(
            total("sku_qty", where=~is_during).alias("pre"),
            total("sku_qty", where=is_during).alias("during"),
        )
    )
    return (
        customer_units.join(customers, "email")
        .filter(col("first_purchase") < col("cutoff"))
        .join(
            audience.withColumn("invited", lit(True)), ["event_name", "email"], "left"
        )
        .groupBy("event_name")
        .agg(
            total("pre", where=is_treated).alias("treated_pre"),
            total("during", where=is_treated).alias("treated_during"),
            total("pre", where=~is_treated).alias("control_pre"),
            total("during", where=~is_treated).alias("control_during"),
        )
    )


def _daily_rate_per_customer(group: str, period: str, days: Column | int) -> Column:
    return try_divide(f"{group}_{period}", col(f"{group}_size") * days).alias(
        f"{group}_{period}"
    )


def recipient_uplift(
    lines: DataFrame, offers: DataFrame, audience: DataFrame, pre_days: int = 28
) -> DataFrame:
    """Estimate each mailing's effect on daily units per customer by difference-in-differences against non-recipients.

    Only customers acquired before the pre-period are included, so those acquired by the promotion bias neither group.
    """
    promo_skus = promo_product_pairs(filter_mailed_offers(offers, audience))
    promo_skus = materialize(
        promo_skus.withColumn("cutoff", col("start_date") - pre_days)
    )
    customers = materialize(
        filter_dated_lines(lines)
        .groupBy("email")
        .agg(F.min(sale_day()).alias("first_purchase"))
    )
    during_days = promo_length("start_date", "end_date")
    uplift = (col("treated_during") - col("treated_pre")) - (
        col("control_during") - col("control_pre")
    )
    return (
        _group_sizes(promo_skus.drop("sku").distinct(), customers, audience)
        .join(
            _group_units(lines, promo_skus, customers, audience), "event_name", "left"
        )
        .fillna(0)
        .select(
            "event_name",
            "treated_size",
            "control_size",
            _daily_rate_per_customer("treated", "pre", pre_days),
            _daily_rate_per_customer("treated", "during", during_days),
            _daily_rate_per_customer("control", "pre", pre_days),
            _daily_rate_per_customer("control", "during", during_days),
        )
        .withColumn("uplift", uplift)
    )
