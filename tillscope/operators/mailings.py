"""Last-touch attribution of each order to the latest mailing the customer had received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date

from tillscope.functions.measures import total
from tillscope.scaling.joins import lookup_table, skew_join
from tillscope.scaling.ordered_joins import asof_join


def get_received_mailings(offers: DataFrame, audience: DataFrame) -> DataFrame:
    """Return each `email`'s mailings, one per valid sheet row, with `event_name`, `mailed_on` and `sheet_row`.

    The mailing date is the promotion's start date, so a promotion listed on several rows yields several mailings.
    """
    mailings = offers.select(
        "event_name",
        col("start_date").alias("mailed_on"),
        col("row_seq").alias("sheet_row"),
    )
    return skew_join(audience, lookup_table(mailings.distinct()), "event_name")


def attribute_orders_to_last_mailing(
    lines: DataFrame, mailings: DataFrame, lookback_days: int | None = None
) -> DataFrame:
    """As-of join each order and email to its latest mailing from `get_received_mailings`, with revenue and `days_since`.

    Ties between same-day mailings go to the earliest sheet row. The mailing columns are null if the order has no
    date, or if no mailing was sent on or before that date (and within `lookback_days`, if set).
    """
    orders = lines.groupBy("transaction_id", "email").agg(
        to_date(F.min("created_timestamp")).alias("order_date"),
        total("sku_revenue").alias("revenue"),
    )
    tolerance = None if lookback_days is None else lit(lookback_days)
    attributed = asof_join(
        orders,
        mailings,
        ["email"],
        "order_date",
        "mailed_on",
        ["sheet_row"],
        tolerance=tolerance,
    )
    days_since = datediff("order_date", "mailed_on").alias("days_since")
    return attributed.select(*orders.columns, "event_name", "mailed_on", days_since)
