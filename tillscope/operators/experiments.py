"""Randomized holdout experiments, in which a random subset of a mailing's target audience is not mailed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    sqrt,
    trim,
    try_divide,
    var_samp,
    when,
)

from tillscope.functions.dates import sale_day
from tillscope.functions.measures import total
from tillscope.operators.attribution import RECIPIENT_KEYS
from tillscope.operators.promotions import (
    get_first_promo_definition,
    get_promo_days,
    get_promoted_skus,
)
from tillscope.scaling.joins import lookup_table
from tillscope.scaling.scratch import materialize


def mailing_groups(audience: DataFrame, holdouts: DataFrame) -> DataFrame:
    """Return each promotion's mailed and holdout emails, flagged by `is_mailed`. Emails in both count as mailed."""
    holdout_members = holdouts.filter(trim("email") != "").select(
        *RECIPIENT_KEYS, lit(False).alias("is_mailed")
    )
    members = holdout_members.union(audience.select(*RECIPIENT_KEYS, lit(True)))
    return members.groupBy(*RECIPIENT_KEYS).agg(bool_or("is_mailed").alias("is_mailed"))


def _customer_outcomes(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute a `conversion` flag and total `revenue` for each customer who purchased during a promotion."""
    return (
        lines.withColumn("sale_date", sale_day())
        .join(
            lookup_table(get_promo_days(get_first_promo_definition(offers))),
            "sale_date",
        )
        .join(lookup_table(get_promoted_skus(offers)), ["event_name", "sku"], "left")
        .groupBy(*RECIPIENT_KEYS)
        .agg(
            (count("promoted") > 0).cast("long").alias("conversion"),
            total("sku_revenue").alias("revenue"),
        )
    )


def mailing_difference(measure: str) -> list[Column]:
    """Return aggregates for the difference in means (mailed minus holdout) and its unequal-variance standard error."""
    mailed, holdout = (
        when(col("is_mailed") == is_mailed, col(measure)) for is_mailed in (True, False)
    )
    variance = try_divide(var_samp(mailed), count(mailed)) + try_divide(
        var_samp(holdout), count(holdout)
    )
    return [
        (avg(mailed) - avg(holdout)).alias(f"{measure}_uplift"),
        sqrt(variance).alias(f"{measure}_stderr"),
    ]


def holdout_effects(
    lines: DataFrame, offers: DataFrame, groups: DataFrame
) -> DataFrame:
    """Estimate per-person conversion and revenue uplift for each promotion that has both `mailing_groups`.

    Members without orders count as zeros. Standard errors are null if either group has only one member.
    """
    offers = materialize(offers)
    is_mailed = col("is_mailed")
    effects = (
        groups.join(_customer_outcomes(lines, offers), RECIPIENT_KEYS, "left")
        .fillna(0)
        .groupBy("event_name")
        .agg(
            count_if(is_mailed).alias("mailed_size"),
            count_if(~is_mailed).alias("withheld_size"),
            total("conversion", where=is_mailed).alias("mailed_converters"),
            total("conversion", where=~is_mailed).alias("withheld_converters"),
            *mailing_difference("conversion"),
            *mailing_difference("revenue"),
        )
    )
    valid_effects = effects.filter(least("mailed_size", "withheld_size") > 0).join(
        offers, "event_name", "left_semi"
    )
    return valid_effects.withColumn(
        "added_revenue", col("revenue_uplift") * col("mailed_size")
    )
