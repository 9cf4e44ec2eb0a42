"""Jobs that attribute sales and customers to promotions."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import attribution, audiences, mailings
from tillscope.plans.output import publish_table
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop


def sales_and_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Write each sales line tagged with the promotions active for its product on the sale date."""
    return publish_table(
        Shop(spark, input_dir, settings, masters_dir).tagged_lines,
        output_dir,
        "sales_and_events",
    )


def event_conversions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Write the units of promoted products that recipients purchased during the promotion."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    conversions = attribution.event_conversions(
        shop.purchases, shop.offers_with_lists, shop.audience
    )
    return publish_table(conversions, output_dir, "event_conversions")


def promo_shared_attribution(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Split each sale equally across its matching promotions to avoid double counting."""
    return attribution.shared_attribution(
        Shop(spark, input_dir, settings, masters_dir).tagged_lines
    )


def promo_acquired_customers(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Compare retention between customers acquired by each promotion and those acquired without one."""
    return attribution.acquired_customers(
        Shop(spark, input_dir, settings, masters_dir).tagged_lines
    )


def promo_audience_funnel(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Build each promotion's funnel: stated audience, actual recipients, buyers, converters and discount code users."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return audiences.promo_audience_funnel(shop.lines, shop.offers, shop.audience)


def discount_code_usage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit each discount code for use within the promotion dates, use by recipients, and leakage."""
    shop = Shop(spark, input_dir, settings)
    return attribution.discount_code_usage(shop.lines, shop.offers, shop.audience)


def promo_overlaps(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Find promotions that overlap on product and date, with their shared units and recipients."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return attribution.promo_overlaps(shop.purchases, shop.offers, shop.audience)


def order_last_mailing(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Attribute each order to the last mailing the customer had received (last touch), with the time to purchase."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return mailings.attribute_orders_to_last_mailing(
        shop.lines, mailings.get_received_mailings(shop.offers, shop.audience)
    )
