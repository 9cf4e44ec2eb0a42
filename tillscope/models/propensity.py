"""Purchase propensity models, using logistic regression on point-in-time customer features."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exp,
    explode,
    least,
    lit,
    log1p,
    size,
    transform,
    when,
)

from tillscope.functions.dates import date_range, promo_length, sale_day
from tillscope.functions.measures import total
from tillscope.operators.attribution import RECIPIENT_KEYS, join_lines_to_offers
from tillscope.operators.promotions import (
    get_first_promo_definition,
    filter_mailed_offers,
    promo_product_pairs,
    get_promoted_skus,
)
from tillscope.operators.transactions import filter_dated_lines
from tillscope.scaling.joins import lookup_table
from tillscope.scaling.scratch import materialize, materialize_with_metrics

RECENT_DAYS = 90
YEAR_DAYS = 365
RIDGE_PENALTY = 0.003


def fit_and_score(
    examples: DataFrame, features: Sequence[Column], label_col: str, trains: Column
) -> DataFrame:
    """Fit on the rows matching `trains`, and add a `score` to all examples: the probability that `label_col` is 1.

    If the training rows do not contain both classes, every row gets their smoothed positive rate.
    """
    examples, metrics = materialize_with_metrics(
        examples, rows=count_if(trains), ones=total(label_col, where=trains)
    )
    if metrics["ones"] in (0, metrics["rows"]):
        return examples.withColumn(
            "score", lit((metrics["ones"] + 1) / (metrics["rows"] + 2))
        )
    training = examples.filter(trains).select(
        array_to_vector(array(*features)).alias("features"), label_col
    )
    model = LogisticRegression(
        labelCol=label_col, regParam=RIDGE_PENALTY, tol=1e-4
    ).fit(training)
    log_odds = sum(
        (feature * float(coef) for feature, coef in zip(features, model.coefficients)),
        model.intercept,
    )
    return examples.withColumn("score", 1 / (1 + exp(-log_odds)))


def repeat_purchase_scores(
    lines: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return the probability and actual outcome of a repurchase within the horizon for each buyer before `cutoff`.

    The model is trained on a snapshot from one horizon earlier, so no data from `cutoff` onward leaks into training.
    """
    age_days = datediff("as_of", sale_day())
    orders = (
        filter_dated_lines(lines)
        .withColumn("as_of", explode(lit([cutoff - timedelta(horizon_days), cutoff])))
        .filter(age_days > -horizon_days)
        .groupBy("as_of", "email", "transaction_id")
        .agg(
            F.min(when(age_days > 0, age_days)).alias("age"),
            bool_or(age_days <= 0).alias("in_horizon"),
        )
    )
    customers = orders.groupBy("as_of", "email").agg(
        count("age").alias("prior_orders"),
        count_if(col("age") <= RECENT_DAYS).alias("recent_orders"),
        count_if(col("age") <= YEAR_DAYS).alias("year_orders"),
        F.min("age").alias("recency"),
        F.max("age").alias("tenure"),
        bool_or("in_horizon").cast("int").alias("repurchased"),
    )
    features = [
        log1p(name)
        for name in (
            "prior_orders",
            "recent_orders",
            "year_orders",
            "recency",
            "tenure",
        )
    ]
    features.append(col("recency") / col("tenure"))
    is_train = col("as_of") < lit(cutoff)
    examples = fit_and_score(
        customers.filter(col("prior_orders") > 0),
        features,
        "repurchased",
        trains=is_train,
    )
    return examples.filter(~is_train).select(
        "email", "prior_orders", "repurchased", "score"
    )


def promo_converters(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the distinct emails per promotion, mailed or not, that bought one of its products while it was active."""
    return (
        join_lines_to_offers(lines, promo_product_pairs(offers))
        .select(*RECIPIENT_KEYS)
        .distinct()
    )


def _recent_sales_share(
    promos: DataFrame, offers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add recent pre-promotion line counts: storewide (`recent_lines`) and for the promoted SKUs (`promoted_lines`)."""
    start = col("start_date")
    line_counts = (
        promos.select(
            "event_name",
            explode(date_range(start - RECENT_DAYS, start - 1)).alias("sale_date"),
        )
        .join(lines.groupBy("sku", sale_day()).count(), "sale_date")
        .join(get_promoted_skus(offers), ["event_name", "sku"], "left")
        .groupBy("event_name")
        .agg(
            total("count").alias("recent_lines"),
            total("count", where=col("promoted")).alias("promoted_lines"),
        )
    )
    return promos.join(line_counts, "event_name", "left").fillna(0)


def promo_response_scores(
    lines: DataFrame, offers: DataFrame, audience: DataFrame, cutoff: date
) -> DataFrame:
    """Return each recipient's conversion probability and actual outcome for promotions starting on or after `cutoff`.

    The model is trained on promotions that ended before `cutoff`. Its features come from the recipient's prior
    purchase dates, the promotion's length, and the recent sales share of its products.
    """
    mailed_offers = materialize(filter_mailed_offers(offers, audience))
    promos = get_first_promo_definition(mailed_offers).select(
        "event_name", "start_date", "end_date"
    )
    promos = lookup_table(_recent_sales_share(promos, mailed_offers, lines))
    visits = lines.groupBy("email").agg(collect_set(sale_day()).alias("visits"))
    visit_ages = transform(
        coalesce("visits", array()), lambda day: datediff("start_date", day)
    )
    examples = (
        audience.join(
            promo_converters(lines, mailed_offers).withColumn("converted", lit(1)),
            RECIPIENT_KEYS,
            "left",
        )
        .join(visits, "email", "left")
        .join(promos, "event_name")
        .withColumn("ages", F.filter(visit_ages, lambda age: age > 0))
        .withColumns(
            {
                "prior_visits": size("ages"),
                "recent_visits": size(F.filter("ages", lambda age: age <= RECENT_DAYS)),
                "recency": least(array_min("ages"), lit(2 * YEAR_DAYS)),
                "converted": coalesce("converted", lit(0)),
            }
        )
        .drop("visits", "ages")
    )
    features = [
        *(log1p(name) for name in ("prior_visits", "recent_visits", "recency")),
        log1p(promo_length("start_date", "end_date")),
        log1p("promoted_lines") - log1p("recent_lines"),
    ]
    examples = fit_and_score(
        examples, features, "converted", trains=col("end_date") < lit(cutoff)
    )
    return examples.filter(col("start_date") >= lit(cutoff)).select(
        *RECIPIENT_KEYS, "converted", "score"
    )
