"""Line-level intermediate results for the attribution jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import attribution, promotions
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop

TAG_SALES_WITH_PROMOS_SQL = (
    "SELECT row_seq, sku, created_timestamp, sale_date, events FROM sales_and_events"
)
MATCH_CONVERSIONS_SQL = """
SELECT * FROM stream_promo_conversions WHERE row_seq IN (SELECT row_seq FROM transaction_master)
"""


def tag_sales_with_promos(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the SKU, timestamp and matching promotions for each sales line."""
    shop = Shop(spark, input_dir, settings)
    lines = shop.purchases.select("row_seq", "sku", "created_timestamp")
    return attribution.tag_sales_with_promos(
        lines, promotions.active_promos(shop.offers)
    )


def match_conversions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per converting order line and attributed promotion."""
    shop = Shop(spark, input_dir, settings)
    matches = attribution.match_conversions(
        shop.purchases, shop.offers_with_lists, shop.audience
    )
    return matches.select(*attribution.CONVERSION_COLUMNS)
