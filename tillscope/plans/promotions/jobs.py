"""Jobs that process the promotion plan without reading sales data."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import audiences, promotions, sketches
from tillscope.plans.output import publish_table
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop


def promo_plan_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the plan's three sheets and return each promotion's validation status.

    Audience columns and product rows that match no promotion are written to `unknown_promo_names`.
    """
    shop = Shop(spark, input_dir)
    status = promotions.validate_promo_plan(
        shop.promo_sheet, shop.scope, shop.audience, settings
    )
    unknown_names = promotions.unknown_promo_names(
        shop.promo_sheet, shop.promo_products, shop.audience_sheet
    )
    publish_table(unknown_names, output_dir, "unknown_promo_names")
    return status


def audience_unpivot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the audience sheet from one column per promotion to (promotion, recipient) rows."""
    return Shop(spark, input_dir).audience


def promo_product_scope(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the SKUs that each promotion covers, with the wildcard expanded from the catalog."""
    return Shop(spark, input_dir).scope


def event_master_verbose(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write offers at recipient, product and day grain. The table is very large, and no other job depends on it."""
    shop = Shop(spark, input_dir, settings)
    return publish_table(
        promotions.event_master_verbose(shop.offers, shop.audience),
        output_dir,
        "event_master_verbose",
    )


def event_master_concise(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    plan_dir: str | None = None,
) -> DataFrame:
    """Write the promotion calendar at promotion, day and product grain, with recipient counts.

    Set `plan_dir` to read the plan's three sheets (Parquet or CSV) from a separate directory.
    """
    shop = Shop(spark, input_dir, settings, plan_dir=plan_dir)
    return publish_table(
        promotions.event_master_concise(shop.offers, shop.audience),
        output_dir,
        "event_master_concise",
    )


def active_promo_calendar(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the active promotions for each day of the plan, to show gaps and overlapping offers."""
    return promotions.active_promo_calendar(Shop(spark, input_dir, settings).offers)


def audience_fatigue(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure email fatigue per recipient: total offers, concurrent offers and length of continuous exposure."""
    shop = Shop(spark, input_dir, settings)
    return audiences.audience_fatigue(shop.offers, shop.audience)


def approx_audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the combined reach and overlap of each pair of mailing lists, for campaign planning."""
    sheet = Shop(spark, input_dir).audience_sheet
    return sketches.estimate_audience_overlap(
        promotions.unpivot_audience_sheet(sheet),
        promotions.get_mailing_list_names(sheet),
    )
