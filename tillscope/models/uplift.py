"""Uplift modeling: estimate the incremental effect of a mailing on each customer's conversion probability.

Training examples are the treatment and control groups of past mailings. Features come from purchases before the
mailing started, and the label is whether the customer then bought a promoted product. A single logistic regression
(S-learner) predicts conversion with and without the mailing; uplift is the difference between the two probabilities.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    size,
    sort_array,
    when,
)

from tillscope.functions.dates import sale_day
from tillscope.models.propensity import RECENT_DAYS, promo_converters
from tillscope.operators.attribution import RECIPIENT_KEYS
from tillscope.operators.experiments import mailing_difference
from tillscope.operators.promotions import get_first_promo_definition
from tillscope.operators.transactions import NO_DISCOUNT_CODE, filter_dated_lines
from tillscope.scaling.joins import lookup_table
from tillscope.scaling.ordering import SlicedWindow
from tillscope.scaling.scratch import materialize, materialize_with_metrics

RIDGE_PENALTY = 1e-4
PSEUDO_CONTROL_MAILINGS = 4
UPLIFT_RANK_WINDOW = SlicedWindow([], ["loss", "email", "start_date"])

# Maps the treatment indicator (`is_mailed`) to a conversion probability.
ConversionModel = Callable[[Column], Column]


def sample_pseudo_controls(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Assign each customer as a control to a few hash-sampled mailings, for shops without holdout groups.

    Unlike real control groups, pseudo-controls assume that treatment assignment depended only on purchase history.
    """
    mailings = offers.agg(sort_array(collect_set("event_name"))).scalar()
    samples = (
        lines.select("email").distinct().select("email", mailings.alias("mailings"))
    )
    samples = samples.withColumn(
        "draw", explode(sequence(lit(1), lit(PSEUDO_CONTROL_MAILINGS)))
    )
    mailing_index = pmod(F.hash("email", "draw"), greatest(size("mailings"), lit(1)))
    return samples.select(get("mailings", mailing_index).alias("event_name"), "email")


def _aggregate_visits(lines: DataFrame) -> DataFrame:
    used_code = bool_or(
        coalesce("discount_code", lit(NO_DISCOUNT_CODE)) != NO_DISCOUNT_CODE
    ).alias("used_code")
    return materialize(
        filter_dated_lines(lines).groupBy("email", sale_day()).agg(used_code)
    )


def _with_history(customers: DataFrame, visits: DataFrame) -> DataFrame:
    """Add point-in-time features from purchases before `start_date`, dropping customers with no prior purchase."""
    age_days = datediff("start_date", "sale_date")
    return (
        customers.join(visits, "email")
        .filter(age_days > 0)
        .groupBy(*customers.columns)
        .agg(
            count("*").alias("visits"),
            count_if(age_days <= RECENT_DAYS).alias("recent_visits"),
            count_if("used_code").alias("code_visits"),
            F.min(age_days).alias("recency"),
            F.max(age_days).alias("tenure"),
        )
    )


def _build_examples(
    lines: DataFrame, visits: DataFrame, offers: DataFrame, groups: DataFrame
) -> DataFrame:
    """Build history features and a 0/1 `conversion` label for mailings with both treatment and control groups."""
    offers = materialize(offers)
    groups = materialize(groups)
    two_arm = (
        groups.groupBy("event_name")
        .agg(count_distinct("is_mailed").alias("arms"))
        .filter(col("arms") == 2)
    )
    start_dates = (
        get_first_promo_definition(offers)
        .join(two_arm, "event_name")
        .select("event_name", "start_date")
    )
    members = _with_history(
        groups.join(lookup_table(start_dates), "event_name"), visits
    )
    converters = promo_converters(lines, offers).select(
        *RECIPIENT_KEYS, lit(1).alias("conversion")
    )
    return members.join(converters, RECIPIENT_KEYS, "left").fillna(0)


def _covariates() -> list[Column]:
    log_features = [
        log1p(name) for name in ("visits", "recent_visits", "recency", "tenure")
    ]
    return [
        *log_features,
        col("code_visits") / col("visits"),
        (col("visits") == 1).cast("double"),
    ]


def _build_features(covariates: list[Column], is_mailed: Column) -> list[Column]:
    return [
        *covariates,
        *(
            is_mailed.cast("double") * covariate
            for covariate in [lit(1.0), *covariates]
        ),
    ]


def _fit_conversion_model(examples: DataFrame) -> ConversionModel:
    """Fit a logistic regression whose covariates are clipped to their training range at prediction time.

    If either class is missing, return a constant model, which gives zero uplift.
    """
    bounds = array(
        *(array(F.min(covariate), F.max(covariate)) for covariate in _covariates())
    )
    buyer_count = count_if(col("conversion") == 1)
    examples, metrics = materialize_with_metrics(
        examples, rows=count("*"), buyers=buyer_count, extremes=bounds
    )
    if metrics["buyers"] in (0, metrics["rows"]):
        return lambda _: lit((metrics["buyers"] + 1) / (metrics["rows"] + 2))
    features = array_to_vector(
        array(*_build_features(_covariates(), col("is_mailed")))
    ).alias("features")
    regression = LogisticRegression(
        labelCol="conversion", regParam=RIDGE_PENALTY, tol=1e-5
    )
    model = regression.fit(examples.select(features, "conversion"))
    ranges = zip(_covariates(), metrics["extremes"])
    clipped = [
        least(greatest(covariate, lit(low)), lit(high))
        for covariate, (low, high) in ranges
    ]

    def predict_proba(is_mailed: Column) -> Column:
        terms = (
            feature * float(coef)
            for feature, coef in zip(
                _build_features(clipped, is_mailed), model.coefficients
            )
        )
        return 1 / (1 + exp(-sum(terms, model.intercept)))

    return predict_proba


def _uplift(model: ConversionModel) -> Column:
    """Return the mailed minus unmailed conversion probability, or 0 for customers without a dated purchase."""
    return when(col("visits") > 0, model(lit(True)) - model(lit(False))).otherwise(0.0)


def _rank_by_uplift(customers: DataFrame, model: ConversionModel) -> DataFrame:
    """Add `unmailed_rate`, `uplift` and a 1-based `target_rank` by descending uplift, breaking ties by email."""
    uplift = _uplift(model)
    scores = {
        "unmailed_rate": model(lit(False)),
        "uplift": uplift,
        "loss": 0.0 - uplift,
        "one": lit(1),
    }
    return UPLIFT_RANK_WINDOW.running_total(
        UPLIFT_RANK_WINDOW.cut(customers.withColumns(scores)), "one", "target_rank"
    )


def _build_history_and_model(
    lines: DataFrame, offers: DataFrame, groups: DataFrame
) -> tuple[DataFrame, ConversionModel]:
    """Return all customers with their features through the last sale date, and a model fitted on the mailings."""
    visits = _aggregate_visits(lines)
    as_of_date = visits.agg(F.max("sale_date") + 1).first()[0]
    customers = materialize(lines.select("email").distinct()).withColumn(
        "start_date", lit(as_of_date).cast("date")
    )
    customer_features = customers.join(
        _with_history(customers, visits).drop("start_date"), "email", "left"
    )
    return customer_features, _fit_conversion_model(
        _build_examples(lines, visits, offers, groups)
    )


def uplift_targets(lines: DataFrame, offers: DataFrame, groups: DataFrame) -> DataFrame:
    """Predict each customer's baseline `unmailed_rate` and `uplift` for a mailing the day after the last sale date.

    `groups` is the output of `mailing_groups`. To select an audience of size n, filter on `target_rank <= n`.
    """
    return _rank_by_uplift(*_build_history_and_model(lines, offers, groups)).select(
        "email", "unmailed_rate", "uplift", "target_rank"
    )


def uplift_as_of(
    lines: DataFrame, offers: DataFrame, groups: DataFrame, cutoff: date
) -> DataFrame:
    """Predict `uplift` for customers who bought before `cutoff`, using only earlier sales and completed mailings."""
    ended_promos = (
        get_first_promo_definition(offers)
        .filter(col("end_date") < lit(cutoff))
        .select("event_name")
    )
    training_groups = groups.join(lookup_table(ended_promos), "event_name", "left_semi")
    customers, model = _build_history_and_model(
        lines.filter(sale_day() < lit(cutoff)), offers, training_groups
    )
    return customers.select("email", _uplift(model).alias("uplift"))


def uplift_backtest(
    lines: DataFrame, offers: DataFrame, groups: DataFrame, cutoff: date, bands: int = 5
) -> DataFrame:
    """Train on mailings that ended before `cutoff` and evaluate the ranking on those that started on or after it.

    Test examples are split into equal-sized `bands` by descending predicted uplift. A random ranking would give every
    band the same expected uplift.
    """
    end_dates = lookup_table(
        get_first_promo_definition(offers).select("event_name", "end_date")
    )
    examples = materialize(
        _build_examples(lines, _aggregate_visits(lines), offers, groups).join(
            end_dates, "event_name"
        )
    )
    model = _fit_conversion_model(examples.filter(col("end_date") < lit(cutoff)))
    ranked = _rank_by_uplift(examples.filter(col("start_date") >= lit(cutoff)), model)
    band = ceil(col("target_rank") * bands / max(ranked.count(), 1)).cast("int")
    return ranked.groupBy(band.alias("band")).agg(
        count("*").alias("members"),
        avg("uplift").alias("predicted_uplift"),
        *mailing_difference("conversion")
    )
