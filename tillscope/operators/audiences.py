"""Conversion funnel and audience fatigue metrics for mailing lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    lower,
    try_divide,
)

from tillscope.functions.dates import sale_day
from tillscope.functions.measures import total
from tillscope.operators.attribution import RECIPIENT_KEYS
from tillscope.operators.promotions import (
    get_first_promo_definition,
    filter_mailed_offers,
    get_promo_days,
    get_promoted_skus,
    count_recipients,
)
from tillscope.scaling.joins import lookup_table


def promo_audience_funnel(
    lines: DataFrame, offers: DataFrame, audience: DataFrame
) -> DataFrame:
    """Build each promotion's funnel: stated audience size, recipients, buyers, converters and code users.

    Buyers bought any product during the promotion; converters bought a promoted product.
    """
    promos = get_first_promo_definition(offers)
    used_code = lower("discount_code") == lower("code")
    buyers = (
        lines.withColumn("sale_date", sale_day())
        .join(
            lookup_table(
                get_promo_days(filter_mailed_offers(promos, audience), "code")
            ),
            "sale_date",
        )
        .join(lookup_table(get_promoted_skus(offers)), ["event_name", "sku"], "left")
        .groupBy(*RECIPIENT_KEYS)
        .agg(
            bool_or("promoted").alias("converted"),
            bool_or(col("promoted") & used_code).alias("used_code"),
            total("sku_revenue", where=col("promoted")).alias("revenue"),
        )
    )
    funnel_measures = {
        "buyers": count("*"),
        "converters": count_if("converted"),
        "code_users": count_if("used_code"),
        "converted_revenue": F.sum("revenue"),
    }
    funnel_stats = (
        buyers.join(audience, RECIPIENT_KEYS)
        .groupBy("event_name")
        .agg(*(measure.alias(name) for name, measure in funnel_measures.items()))
    )
    return (
        promos.join(count_recipients(audience), "event_name", "left")
        .join(funnel_stats, "event_name", "left")
        .select(
            "event_name",
            "numaudience",
            col("recipient_count").alias("recipients"),
            *funnel_measures
        )
        .fillna(0)
        .withColumn("conversion_rate", try_divide("converters", "recipients"))
    )


def _promo_state_changes(offers: DataFrame) -> DataFrame:
    """Return the dates each promotion becomes active (`change` = 1) or inactive (-1), across all its offer rows."""
    window = Window.partitionBy("event_name").orderBy("sale_date")
    day = col("sale_date")
    days = get_promo_days(offers).withColumns(
        {"before": lag(day).over(window), "after": lead(day).over(window)}
    )
    starts = days.filter(~col("before").eqNullSafe(day - 1)).select(
        "event_name",
        day.alias("day"),
        lit(1).alias("change"),
        col("before").isNull().alias("is_debut"),
    )
    ends = days.filter(~col("after").eqNullSafe(day + 1)).select(
        "event_name", day + 1, lit(-1), lit(False)
    )
    return starts.union(ends)


def audience_fatigue(offers: DataFrame, audience: DataFrame) -> DataFrame:
    """Compute each recipient's promotion count, days covered, maximum concurrent promotions and longest streak.

    Uses a sweep line over promotion start and end dates to avoid exploding to one row per recipient and active day.
    """
    window = Window.partitionBy("email").orderBy("day")
    intervals = (
        audience.join(lookup_table(_promo_state_changes(offers)), "event_name")
        .repartition("email")
        .groupBy("email", "day")
        .agg(F.sum("change").alias("change"), count_if("is_debut").alias("debuts"))
        .withColumn("running", F.sum("change").over(window))
        .withColumn("days", datediff(lead("day").over(window), "day"))
        .withColumn("pauses_so_far", count_if(col("running") == 0).over(window))
    )
    streaks = intervals.groupBy("email", "pauses_so_far").agg(
        F.sum("debuts").alias("debuts"),
        total("days", where=col("running") > 0).alias("days"),
        F.max("running").alias("running"),
    )
    return streaks.groupBy("email").agg(
        F.sum("debuts").alias("promo_count"),
        F.sum("days").alias("covered_days"),
        F.max("running").alias("max_concurrent"),
        F.max("days").alias("longest_streak"),
    )
