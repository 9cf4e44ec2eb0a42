"""Jobs that train models on historical sales. Jobs with a cutoff date also report actual outcomes after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillscope.functions.dates import sale_day
from tillscope.models import (
    categories,
    demand,
    intervals,
    propensity,
    recommendations,
    segments,
    similarity,
    uplift,
)
from tillscope.operators.cross_sell import customer_groups
from tillscope.operators.experiments import mailing_groups
from tillscope.operators.loyalty import compute_customer_rfm
from tillscope.operators.transactions import retail_lines
from tillscope.plans.output import publish_table
from tillscope.scaling.scratch import materialize, materialize_as_table
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop


def _build_mailing_groups(shop: Shop) -> DataFrame:
    if shop.has("mailing_holdouts"):
        return mailing_groups(shop.audience, shop.read("mailing_holdouts"))
    return mailing_groups(
        shop.audience,
        uplift.sample_pseudo_controls(shop.purchases, shop.offers_with_lists),
    )


def product_category_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a SKU classifier on item names, and compare it with the keyword rules and the catalog.

    Predictions for labelled SKUs are leave-one-out, so the agreement rate estimates accuracy on new SKUs.
    """
    shop = Shop(spark, input_dir, settings)
    word_weights = materialize(categories.sku_word_weights(shop.export))
    labels = categories.catalog_labels(shop.catalog)
    model = publish_table(
        categories.train_categories(word_weights, labels),
        output_dir,
        "product_category_model",
    )
    return categories.compare_categories(
        shop.products,
        labels,
        categories.predict_categories(model, word_weights, labels),
    )


def repeat_purchase_model(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date = date(2024, 10, 1),
    masters_dir: str | None = None,
) -> DataFrame:
    """Predict which customers will reorder within 90 days, so that win-back campaigns can target the rest."""
    return propensity.repeat_purchase_scores(
        Shop(spark, input_dir, settings, masters_dir).purchases, cutoff
    )


def promo_response_model(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date = date(2024, 7, 1),
    masters_dir: str | None = None,
) -> DataFrame:
    """Train on past mailings to predict which recipients buy a promoted product, and score later mailings."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return propensity.promo_response_scores(
        shop.purchases, shop.offers, shop.audience, cutoff
    )


def promo_uplift_targeting(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Estimate each customer's purchase uplift from a mailing, and rank customers for the next campaign.

    `backtest_score` comes from a model trained on data before `cutoff` and covers customers who had purchased by then.
    """
    shop = Shop(spark, input_dir, settings, masters_dir)
    model_inputs = (
        materialize_as_table(shop.lines),
        shop.offers_with_lists,
        _build_mailing_groups(shop),
    )
    targets = uplift.uplift_targets(*model_inputs).select(
        "email", col("uplift").alias("uplift_score"), "target_rank"
    )
    return targets.join(
        uplift.uplift_as_of(*model_inputs, cutoff).toDF("email", "backtest_score"),
        "email",
        "left",
    )


def promo_uplift_backtest(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date = date(2024, 7, 1),
    masters_dir: str | None = None,
) -> DataFrame:
    """Backtest the uplift ranking on later mailings to check whether top-ranked customers show higher uplift."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return uplift.uplift_backtest(
        shop.lines, shop.offers_with_lists, _build_mailing_groups(shop), cutoff
    )


def promo_lift_intervals(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Bootstrap orders to estimate a 95% confidence interval for lift per promotion and product."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return intervals.lift_intervals(shop.lines, shop.offers, settings)


def sku_recommendations(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date = date(2024, 7, 1),
    masters_dir: str | None = None,
) -> DataFrame:
    """Recommend ten products per customer, based on all retail purchases before `cutoff`."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return recommendations.recommend_skus(
        retail_lines(shop.purchases).filter(sale_day() < lit(cutoff)), shop.catalog
    )


def similar_customers(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Match each established customer to another with a similar purchase history, to seed lookalike audiences."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return similarity.similar_customers(
        customer_groups(retail_lines(shop.purchases), shop.catalog, "sku")
    )


def customer_segments(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Cluster customers into five recency, frequency and monetary (RFM) segments for promotion targeting."""
    return segments.customer_segments(
        compute_customer_rfm(Shop(spark, input_dir, settings, masters_dir).purchases)
    )


def sku_demand_forecast(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date = date(2024, 12, 4),
    masters_dir: str | None = None,
) -> DataFrame:
    """Forecast four weeks of daily retail units for every catalog product, accounting for planned promotions."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return demand.demand_forecast(shop.purchases, shop.catalog, shop.offers, cutoff)


def baseline_demand_model(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Estimate each product's daily demand without promotions, as a better baseline for measuring lift."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    return demand.baseline_demand(shop.purchases, shop.catalog, shop.offers)


def promo_scorecard(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Score each promotion by incremental units over the modelled baseline, net of the post-promotion dip."""
    shop = Shop(spark, input_dir, settings, masters_dir)
    baseline = demand.baseline_demand(
        shop.purchases, shop.catalog, shop.offers, demand.POST_PROMO_DIP_DAYS
    )
    return demand.promo_scorecard(baseline, shop.offers)


def discount_sensitivity(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
) -> DataFrame:
    """Estimate each product's incremental daily units per percentage point of discount, controlling for weekends."""
    return demand.discount_sensitivity(
        Shop(spark, input_dir, settings, masters_dir).lines
    )
