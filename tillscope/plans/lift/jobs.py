"""Jobs that measure promotional sales lift."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillscope.incremental.scoped_lift import ScopedLift, hashed_scopes, named_scope
from tillscope.operators import effects, experiments, lift
from tillscope.plans.output import resolve_output_dir, publish_table
from tillscope.scaling.scratch import materialize
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop

LIFT_INPUTS = (
    "order_export",
    "staff_rules",
    "promo_sheet",
    "promo_products",
    "product_catalog",
)


def promo_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Write the lift in daily units and revenue per promotion and product, relative to the pre and post periods."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return publish_table(
        lift.promo_master(shop.lines, shop.offers, settings), output_dir, "promo_master"
    )


def promo_lift_exact_window(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Compute lift over exact windows, so flat sales yield zero lift, with discount depth calculated per period."""
    shop = Shop(
        spark,
        input_dir,
        replace(settings, exact_window=True, per_period_discount=True),
        masters_dir,
    )
    report = lift.promo_master(shop.lines, shop.offers, shop.settings)
    return report.select(
        *lift.PROMO_SKU_KEYS, *lift.DISCOUNT_COLUMNS, *lift.LIFT_COLUMNS
    )


def promo_master_resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    scope_count: int = 2,
    rerun_promo: str | None = None,
) -> DataFrame:
    """Build the lift report incrementally: stop after one scope, resume the rest, then recompute a subset.

    The subset is the promotion named by `rerun_promo`, or the first scope by default.
    """
    shop = Shop(spark, input_dir, settings)
    summary = materialize(lift.sales_summary(shop.lines))
    offers = materialize(shop.offers)
    report_dir = resolve_output_dir(spark, output_dir)
    input_fingerprint = shop.stamp(LIFT_INPUTS)
    scopes = hashed_scopes(scope_count)

    ScopedLift(
        summary, offers, scopes, report_dir, input_fingerprint, settings
    ).run_unfinished(stop_after=1)
    resumed_run = ScopedLift(
        summary, offers, scopes, report_dir, input_fingerprint, settings
    )
    resumed_run.run_unfinished()
    resumed_run.redo(
        next(iter(scopes.values())) if rerun_promo is None else named_scope(rerun_promo)
    )
    report = resumed_run.report()
    return report.select(
        *lift.PROMO_SKU_KEYS,
        "start_date",
        "end_date",
        *lift.LIFT_COLUMNS,
        *lift.OVERLAP_COLUMNS
    )


def promo_period_report(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    event_name: str | None = None,
    period: str | None = None,
    sku: str | None = None,
    masters_dir: str | None = None,
) -> DataFrame:
    """Report daily sales before, during and after each promotion, optionally filtered by promotion, period or SKU."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return lift.promo_period_report(
        shop.lines, shop.offers, settings, event_name, period, sku
    )


def sku_discount_depth(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Compute each product's nominal (customer-facing) and actual (cost to the shop) discount depth."""
    return lift.sku_discount_depth(
        Shop(spark, input_dir, settings, masters_dir).lines, settings
    )


def promo_clean_baseline_lift(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Compute lift against a baseline of nearby days with no active promotion for the product."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return effects.clean_baseline_lift(shop.purchases, shop.offers)


def promo_cannibalization(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Measure whether a promotion generated incremental sales or cannibalized the rest of its category."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return effects.cannibalization(
        shop.purchases, shop.offers, shop.catalog, settings.baseline_days
    )


def promo_recipient_uplift(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Estimate each mailing's uplift, using non-recipients as the control group."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return effects.recipient_uplift(shop.purchases, shop.offers, shop.audience)


def mailing_holdout_effect(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Estimate each mailing's treatment effect against its randomized holdout group, with standard errors."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    groups = experiments.mailing_groups(shop.audience, shop.read("mailing_holdouts"))
    return experiments.holdout_effects(shop.lines, shop.offers_with_lists, groups)
