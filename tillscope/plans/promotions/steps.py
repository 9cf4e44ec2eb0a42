"""Intermediate mailing list steps used to build the event master tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import promotions
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop

ATTACH_AUDIENCE_SQL = """
SELECT row_seq, event_name, start_date, end_date, email
FROM dated_promos LEFT JOIN audience_unpivot USING (event_name)
WHERE event_name IS NOT NULL AND start_date <= end_date
"""
RECIPIENT_COUNTS_SQL = (
    "SELECT event_name, count(*) AS recipient_count FROM audience_unpivot GROUP BY ALL"
)


def attach_audience(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join scheduled promotions to their recipients. Public promotions have a null email."""
    shop = Shop(spark, input_dir, settings)
    schedule = promotions.get_scheduled_promos(shop.promo_sheet).select(
        "row_seq", "event_name", "start_date", "end_date"
    )
    return promotions.attach_audience(schedule, shop.audience)


def recipient_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the recipients on each mailing list, excluding blanks and duplicates."""
    return promotions.count_recipients(Shop(spark, input_dir, settings).audience)
