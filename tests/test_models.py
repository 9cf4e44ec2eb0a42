"""Tests that models outperform simple baselines on held-out data, without data leakage."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.shops import LINE_SCHEMA, make_dataframe, line, row
from tests.support import (
    assert_same_rows,
    data_dir,
    run_concurrently,
    sql_pandas,
    sql_rows,
)
from tillscope import Settings, Shop
from tillscope.functions.dates import sale_day
from tillscope.models import (
    categories,
    demand,
    intervals,
    propensity,
    recommendations,
    segments,
    uplift,
)
from tillscope.operators.experiments import mailing_groups
from tillscope.operators.promotions import get_scheduled_promos
from tillscope.models.similarity import find_nearest_neighbours, find_candidate_pairs
from tillscope.plans.predictions import jobs

SAMPLE_DIR = data_dir("sf0.1")
PURCHASED_SKUS_SQL = "SELECT email, list(DISTINCT sku) FROM retail_lines JOIN product_catalog USING (sku) WHERE {} GROUP BY email"
SAMPLE_JOBS = [
    jobs.product_category_model,
    jobs.repeat_purchase_model,
    jobs.promo_response_model,
    jobs.sku_recommendations,
    jobs.customer_segments,
    jobs.sku_demand_forecast,
    jobs.baseline_demand_model,
    jobs.promo_uplift_backtest,
]


@pytest.fixture(scope="module")
def on_sample(spark):
    futures = run_concurrently(
        lambda job: job(spark, SAMPLE_DIR).toArrow().to_pandas(), SAMPLE_JOBS
    )
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def shop(spark, awkward_dir):
    return Shop(spark, awkward_dir)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def squared_error(actual, predicted) -> float:
    return float(((actual - predicted) ** 2).to_numpy().sum())


def get_purchased_skus(input_dir: str, condition: str = "true") -> dict[str, set[str]]:
    return {
        email: set(skus)
        for email, skus in sql_rows(input_dir, PURCHASED_SKUS_SQL.format(condition))
    }


def make_promos_for_sku_a(spark, start_dates: dict[str, date]):
    promo_rows = [
        {
            "event_name": name,
            "start_date": str(day),
            "end_date": str(day + timedelta(6)),
        }
        for name, day in start_dates.items()
    ]
    return get_scheduled_promos(
        make_dataframe(spark, "promo_sheet", promo_rows)
    ).withColumn("sku", lit("A"))


def words_of(spark, item_names: dict[str, str | None]):
    rows = [row("#1", sku, item_name=name) for sku, name in item_names.items()]
    return categories.sku_word_weights(make_dataframe(spark, "order_export", rows))


def test_category_model_outperforms_keyword_rules(on_sample):
    products = on_sample(jobs.product_category_model)
    labelled = products.dropna(subset="catalog_h1")
    assert products.predicted_h1.isin(labelled.catalog_h1).all()
    assert (labelled.predicted_h1 == labelled.catalog_h1).mean() > 0.9
    assert (labelled.keyword_h1 == labelled.catalog_h1).mean() < 0.9


def test_category_prediction_excludes_own_label(spark):
    names = {
        "1": "Lip Butter",
        "2": "LIP BUTTER XS",
        "3": "Zinc Stick",
        "4": "zinc stick",
        "5": "Odd Zinc",
        "6": None,
    }
    word_weights = words_of(spark, names)
    label_rows = [
        ("1", "BALM"),
        ("2", "BALM"),
        ("3", "SUN"),
        ("4", "SUN"),
        ("5", "ONLY ONE"),
    ]
    labels = spark.createDataFrame(label_rows, "sku string, label string")
    model = categories.train_categories(word_weights, labels)
    assert_same_rows(
        categories.predict_categories(model, word_weights, labels),
        zip(names, ["BALM", "BALM", "SUN", "SUN", "SUN", "BALM"]),
    )


def test_rare_word_of_high_volume_sku_has_nonzero_weight(spark):
    item_name = when(col("id") == 0, "zinc gift").otherwise("zinc").alias("item_name")
    word_weights = categories.sku_word_weights(
        spark.range(3_000_000).select(lit("A").alias("sku"), item_name)
    )
    assert word_weights.where("word = 'gift'").first().weight == 1


def test_stored_category_model_labels_new_skus(spark, tmp_path):
    jobs.product_category_model(spark, data_dir("sf0.001"), str(tmp_path))
    model = spark.read.parquet(str(tmp_path / "product_category_model"))
    word_weights = words_of(spark, {"new": "Unheard-of Zinc Stick SPF 50"})
    assert_same_rows(
        categories.predict_categories(model, word_weights), [("new", "SUNSCREEN")]
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (jobs.repeat_purchase_model, "repurchased"),
        (jobs.promo_response_model, "converted"),
    ],
)
def test_propensity_scores_exceed_auc_threshold(on_sample, job, outcome):
    scores = on_sample(job)
    assert scores.score.between(0, 1).all()
    assert roc_auc(scores[outcome], scores.score) > 0.78


def test_repeat_purchase_scores_do_not_leak_future_sales(shop):
    cutoff = date(2024, 10, 1)
    scores = propensity.repeat_purchase_scores(shop.lines, cutoff)
    expected_sql = """
        SELECT email, count(DISTINCT transaction_id) FILTER (created_timestamp < '2024-10-01') AS prior_orders,
            bool_or(created_timestamp::DATE BETWEEN '2024-10-01' AND '2024-12-29')::INT
        FROM transaction_master GROUP BY email HAVING prior_orders > 0
    """
    assert_same_rows(scores.drop("score"), sql_rows(shop.input_dir, expected_sql))
    history_scores = propensity.repeat_purchase_scores(
        shop.lines.where(sale_day() < lit(cutoff)), cutoff
    )
    assert_same_rows(history_scores.drop("repurchased"), scores.drop("repurchased"))


def test_response_scores_use_only_pre_promo_sales(shop):
    cutoff = date(2024, 7, 1)
    scores = propensity.promo_response_scores(
        shop.lines, shop.offers, shop.audience, cutoff
    )
    expected_sql = """
        SELECT p.event_name, a.email, (count(t.sku) > 0)::INT, start_date
        FROM promo_product_pairs p JOIN audience_unpivot a USING (event_name)
        LEFT JOIN transaction_master t
            ON t.email = a.email AND t.sku = p.sku AND created_timestamp::DATE BETWEEN start_date AND end_date
        WHERE start_date >= '2024-07-01' GROUP BY ALL ORDER BY start_date
    """
    expected = sql_rows(shop.input_dir, expected_sql)
    assert_same_rows(scores.drop("score"), [record[:3] for record in expected])
    name, *_, start = expected[0]
    history_lines = shop.lines.where(sale_day() < lit(start))
    history_scores = propensity.promo_response_scores(
        history_lines, shop.offers, shop.audience, cutoff
    )
    assert_same_rows(
        *(
            df.where(col("event_name") == name).drop("converted")
            for df in (history_scores, scores)
        )
    )


def test_recommendations_outperform_popularity_baseline(on_sample):
    recommended = on_sample(jobs.sku_recommendations).groupby("email").sku.agg(set)
    train, holdout = (
        get_purchased_skus(SAMPLE_DIR, f"created_timestamp {op} '2024-07-01'")
        for op in ("<", ">=")
    )
    popular = (
        pd.Series([sku for skus in train.values() for sku in skus])
        .value_counts()
        .index[:300]
        .tolist()
    )
    assert set(recommended.index) == set(train)
    assert all(len(recommended[email] - skus) == 10 for email, skus in train.items())
    repeat_buyers = train.keys() & holdout.keys()
    hits = sum(bool(recommended[email] & holdout[email]) for email in repeat_buyers)
    baseline_hits = sum(
        not holdout[email].isdisjoint(
            [sku for sku in popular if sku not in train[email]][:10]
        )
        for email in repeat_buyers
    )
    assert hits > 1.2 * baseline_hits


def test_top_k_recommendations_match_exhaustive_scoring(spark):
    sample = Shop(spark, data_dir("sf0.001"))
    top_k, exhaustive = (
        recommendations.recommend_skus(sample.lines, sample.catalog, k)
        for k in (3, 1000)
    )
    unpurchased_count_sql = """
        SELECT count(DISTINCT email) * count(DISTINCT sku) - count(DISTINCT (email, sku))
        FROM transaction_master JOIN product_catalog USING (sku)
    """
    assert [(exhaustive.count(),)] == sql_rows(sample.input_dir, unpurchased_count_sql)
    assert_same_rows(top_k, exhaustive.where(col("suggestion_rank") <= 3))


@pytest.mark.parametrize("size", ["sample", "awkward"])
def test_similar_customers_against_brute_force_jaccard(
    spark, awkward_dir, size, monkeypatch
):
    monkeypatch.setattr("tillscope.models.similarity.BLOCK_SETS", 50)
    input_dir = SAMPLE_DIR if size == "sample" else awkward_dir
    sku_sets = {
        email: skus
        for email, skus in get_purchased_skus(input_dir).items()
        if len(skus) >= 5
    }
    skus = sorted(set().union(*sku_sets.values()))
    purchase_matrix = np.array(
        [[sku in purchased for sku in skus] for purchased in sku_sets.values()],
        dtype=np.float32,
    )
    sizes = purchase_matrix.sum(axis=1)
    max_similarity = {}
    for i, email in enumerate(sku_sets):
        intersection = purchase_matrix[:, purchase_matrix[i] > 0].sum(axis=1)
        max_similarity[email] = np.delete(
            intersection / (sizes + sizes[i] - intersection), i
        ).max()
    matches = jobs.similar_customers(spark, input_dir).collect()
    assert len({email for email, _, _ in matches}) == len(matches)
    for email, other, similarity in matches:
        assert (
            email != other
            and similarity
            == len(sku_sets[email] & sku_sets[other])
            / len(sku_sets[email] | sku_sets[other])
            >= 0.5
        )
    near_optimal_count = sum(
        similarity >= 0.8 * max_similarity[email] - 1e-6
        for email, _, similarity in matches
    )
    assert (
        near_optimal_count
        == sum(similarity >= 0.5 for similarity in max_similarity.values())
        > 0
    )


def test_splitting_large_buckets_prunes_candidates_without_losing_similar_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    popularity = 1 / np.arange(3, 63)
    sku_sets = [
        set(rng.choice(60, 5 + n % 5, False, popularity / popularity.sum()).tolist())
        for n in range(900)
    ]
    rows = [(i, sorted(skus), True) for i, skus in enumerate(sku_sets)]
    df = spark.createDataFrame(
        rows, "first_email int, owned array<int>, is_open boolean"
    )

    def collect_candidates(bucket_limit):
        monkeypatch.setattr("tillscope.models.similarity.CROWD", bucket_limit)
        return set(map(tuple, find_candidate_pairs(df, 0.5, 5).collect()))

    similar_pairs = {
        (m, n)
        for m, a in enumerate(sku_sets)
        for n, b in enumerate(sku_sets)
        if m != n and len(a & b) >= len(a ^ b)
    }
    candidates = collect_candidates(4)
    assert (
        similar_pairs
        and similar_pairs <= candidates
        and len(candidates) < len(collect_candidates(900)) / 5
    )


@pytest.mark.parametrize(("min_similarity", "min_skus"), [(0.5, 5), (0.3, 1)])
def test_blockwise_search_returns_exact_nearest_neighbours(
    spark, monkeypatch, min_similarity, min_skus
):
    monkeypatch.setattr("tillscope.models.similarity.BLOCK_SETS", 60)
    monkeypatch.setattr("tillscope.models.similarity.CROWD", 2)
    rng = np.random.default_rng(1)
    sku_sets = [
        set(rng.choice(30, min_skus + n % 14, False).tolist()) for n in range(600)
    ]
    rows = [(i, sorted(skus), i % 7 > 0) for i, skus in enumerate(sku_sets)]
    df = spark.createDataFrame(
        rows, "first_email int, owned array<int>, is_open boolean"
    )
    nearest = [
        max((len(a & b) / len(a | b), n) for n, b in enumerate(sku_sets) if m != n)
        for m, a in enumerate(sku_sets)
    ]
    expected = [
        (m, similarity, n)
        for m, (similarity, n) in enumerate(nearest)
        if m % 7 and similarity >= min_similarity
    ]
    assert (
        sorted(
            map(tuple, find_nearest_neighbours(df, min_similarity, min_skus).collect())
        )
        == expected
        != []
    )


def test_segments_are_compact_and_ordered_by_spend(on_sample):
    customers = on_sample(jobs.customer_segments)
    points = customers[["recency_z", "frequency_z", "monetary_z"]]
    centroids = points.groupby(customers.segment_no).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.allclose(points.mean(), 0) and np.allclose(points.std(ddof=0), 1)
    assert (
        list(centroids.index) == list(range(5))
        and centroids.monetary_z.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == customers.segment_no).mean() > 0.98
    assert distances[
        np.arange(len(points)), customers.segment_no
    ].sum() < 0.32 * squared_error(points, 0)


@pytest.mark.parametrize(
    ("spend", "expected"), [([5, 5], [0, 0]), ([9, -1, 0], [1, 0, 0])]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, spend, expected
):
    rows = [
        (str(customer_id), 3, 1, amount) for customer_id, amount in enumerate(spend)
    ]
    customers = spark.createDataFrame(
        rows, "email string, recency_days int, frequency int, monetary int"
    )
    actual = sorted(segments.customer_segments(customers).collect())
    assert [customer.segment_no for customer in actual] == expected
    assert {customer.recency_z for customer in actual} == {0}


def test_forecast_outperforms_seasonal_naive_baseline(on_sample):
    forecast = on_sample(jobs.sku_demand_forecast)
    last_week_sql = """
        SELECT sku, created_timestamp::DATE + 7 * weeks::INT AS sale_date, sum(sku_qty)::DOUBLE AS repeated
        FROM retail_lines, generate_series(1, 4) AS ahead(weeks)
        WHERE created_timestamp::DATE BETWEEN '2024-11-27' AND '2024-12-03' GROUP BY ALL
    """
    seasonal_naive = forecast.merge(
        sql_pandas(SAMPLE_DIR, last_week_sql), how="left"
    ).repeated.fillna(0)
    assert (
        len(forecast) == 28 * forecast.sku.nunique()
        and (forecast.forecast_units >= 0).all()
    )
    error = squared_error(forecast.actual_units, forecast.forecast_units)
    assert error < 0.7 * min(
        squared_error(forecast.actual_units, baseline)
        for baseline in (seasonal_naive, 0)
    )


def test_baseline_outperforms_sku_mean_on_holdout_days(on_sample):
    baseline = on_sample(jobs.baseline_demand_model)
    holdout = baseline[baseline.day_role == "holdout"]
    sku_means = baseline[baseline.day_role == "train"].groupby("sku").units.mean()
    assert (baseline.expected_units >= 0).all()
    assert holdout.expected_units.sum() == pytest.approx(holdout.units.sum(), rel=0.05)
    error = squared_error(holdout.units, holdout.expected_units)
    assert error < squared_error(holdout.units, holdout.sku.map(sku_means))


def test_forecast_ignores_sales_in_forecast_horizon(shop):
    start = date(2024, 12, 4)
    full_forecast, history_forecast = (
        demand.demand_forecast(lines, shop.catalog, shop.offers, start)
        for lines in (shop.lines, shop.lines.where(sale_day() < lit(start)))
    )
    assert_same_rows(
        history_forecast.drop("actual_units"), full_forecast.drop("actual_units")
    )


def test_baseline_is_fitted_on_training_days_only(shop):
    baseline = demand.baseline_demand(shop.lines, shop.catalog, shop.offers)
    expected_sql = """
        SELECT c.sku, d.sale_date,
            CASE WHEN events IS NOT NULL THEN 'promoted' WHEN day(d.sale_date) % 5 = 0 THEN 'holdout' ELSE 'train' END,
            coalesce(sum(sku_qty), 0)
        FROM product_catalog c CROSS JOIN sales_series d
        LEFT JOIN active_promos a ON a.sku = c.sku AND a.sale_date = d.sale_date
        LEFT JOIN retail_lines l ON l.sku = c.sku AND created_timestamp::DATE = d.sale_date
        GROUP BY ALL
    """
    assert_same_rows(
        baseline.drop("expected_units"), sql_rows(shop.input_dir, expected_sql)
    )
    is_excluded = (col("numevents") > 0) | (F.day("sale_date") % 5 == 0)
    perturbed = shop.tagged_lines.withColumn(
        "sku_qty", when(is_excluded, 999).otherwise(col("sku_qty"))
    )
    assert_same_rows(
        demand.baseline_demand(perturbed, shop.catalog, shop.offers).drop("units"),
        baseline.drop("units"),
    )


def test_scorecard_splits_incremental_units_and_measures_post_promo_dip(spark):
    start = date(2020, 3, 9)
    promo_effect = {**dict.fromkeys(range(7), 20), **dict.fromkeys(range(7, 10), -5)}
    rows = [
        ("A", start + timedelta(offset), 10 + promo_effect.get(offset, 0), 10.0)
        for offset in range(-30, 30)
    ]
    baseline = spark.createDataFrame(
        rows, "sku string, sale_date date, units long, expected_units double"
    )
    offers = make_promos_for_sku_a(
        spark, {"X": start, "twin": start, "not started": date(2021, 1, 1)}
    )
    assert_same_rows(
        demand.promo_scorecard(baseline, offers).drop("start_date", "end_date"),
        [(name, 210, 70.0, 70.0, -7.5, 62.5) for name in ("X", "twin")],
    )


def test_post_promo_dip_does_not_bias_baseline(spark):
    start = date(2020, 3, 9)
    promo_effect = {**dict.fromkeys(range(7), 20), **dict.fromkeys(range(7, 21), -5)}
    daily_units = {
        str(start + timedelta(offset)): 10 + promo_effect.get(offset, 0)
        for offset in range(-60, 60)
    }
    lines = make_dataframe(
        spark,
        LINE_SCHEMA,
        [
            line("#1", created_timestamp=day, sku_qty=units)
            for day, units in daily_units.items()
        ],
    )
    offers = make_promos_for_sku_a(spark, {"X": start})
    catalog = make_dataframe(spark, "product_catalog", [{"sku": "A"}])
    scorecard = demand.promo_scorecard(
        demand.baseline_demand(lines, catalog, offers, demand.POST_PROMO_DIP_DAYS),
        offers,
    )
    assert_same_rows(scorecard.select("added_units", "after_units"), [(140.0, -70.0)])


def test_discount_sensitivity_recovers_coefficients_and_is_null_when_collinear(spark):
    rows = []
    for offset in range(35):
        day = date(2024, 1, 1) + timedelta(offset)
        is_weekend = day.weekday() >= 5
        for sku, discount in {
            "varied": offset % 4,
            "constant": 10,
            "weekends only": 20 * is_weekend,
        }.items():
            units = 1 + 2 * discount + 3 * is_weekend
            rows.append(
                line(
                    "#1",
                    sku,
                    created_timestamp=str(day),
                    nominal_perc_discount=discount,
                    sku_qty=units,
                )
            )
    assert_same_rows(
        demand.discount_sensitivity(
            make_dataframe(
                spark, LINE_SCHEMA, rows + [line("#1", "rare", nominal_perc_discount=0)]
            )
        ),
        [
            ("varied", 35, 1.0, 2.0, 3.0),
            ("constant", 35, None, None, None),
            ("weekends only", 35, None, None, None),
        ],
    )


def test_confidence_intervals_contain_reported_lift(shop):
    actual = intervals.lift_intervals(shop.lines, shop.offers)
    expected_sql = "SELECT event_name, sku, qty_naive_lift_perc, rev_naive_lift_perc FROM promo_master"
    assert_same_rows(
        actual.select("event_name", "sku", "qty_lift", "rev_lift"),
        sql_rows(shop.input_dir, expected_sql),
    )
    evaluated = [
        record for record in actual.collect() if record.verdict != "too_few_orders"
    ]
    assert evaluated and all(
        record.qty_lift_low <= record.qty_lift <= record.qty_lift_high
        for record in evaluated
    )


def test_undefined_lift_has_null_interval_and_is_not_treated_as_zero(spark):
    start_dates = {
        "no baseline": date(2020, 1, 8),
        "thin baseline": date(2020, 3, 8),
        "no sales": date(2020, 5, 8),
    }
    order_dates = ["2020-01-08"] * 30 + ["2020-03-08"] * 30 + ["2020-03-07"]
    lines = make_dataframe(
        spark,
        LINE_SCHEMA,
        [
            line(f"#{order_id}", created_timestamp=day)
            for order_id, day in enumerate(order_dates)
        ],
    )
    actual = intervals.lift_intervals(lines, make_promos_for_sku_a(spark, start_dates))
    intervals_by_promo = {record.event_name: record for record in actual.collect()}
    bound_columns = [
        name for name in actual.columns if name.endswith(("_low", "_high"))
    ]
    assert {
        intervals_by_promo[name][bound]
        for name in ("no baseline", "no sales")
        for bound in bound_columns
    } == {None}
    assert intervals_by_promo["thin baseline"].undefined_share == pytest.approx(
        np.exp(-1), abs=0.05
    )
    assert intervals_by_promo["thin baseline"].qty_lift_low > 5


def test_confidence_intervals_match_order_level_bootstrap(spark):
    rng = np.random.default_rng(0)
    start_dates = {
        "up": date(2020, 1, 8),
        "noise": date(2020, 3, 8),
        "down": date(2020, 5, 8),
    }
    daily_orders = {"up": 20, "noise": 10, "down": 4}
    orders = pd.DataFrame(
        [
            (name, str(start + timedelta(offset)), 0 <= offset < 7, 1 + i % 3)
            for name, start in start_dates.items()
            for offset in range(-7, 14)
            for i in range(daily_orders[name] if 0 <= offset < 7 else 10)
        ],
        columns=["name", "day", "during", "qty"],
    ).assign(rev=lambda pdf: pdf.qty * rng.uniform(1, 30, len(pdf)))
    rows = [
        line(f"#{o.Index}", created_timestamp=o.day, sku_qty=o.qty, sku_revenue=o.rev)
        for o in orders.itertuples()
    ]
    offers = make_promos_for_sku_a(spark, start_dates)
    actual = intervals.lift_intervals(
        make_dataframe(spark, LINE_SCHEMA, rows), offers, Settings(exact_window=True)
    )
    for record in actual.collect():
        promo_orders = orders[orders.name == record.event_name]
        weights = rng.multinomial(
            len(promo_orders), np.full(len(promo_orders), 1 / len(promo_orders)), 5000
        )
        assert record.verdict == record.event_name
        for measure in ("qty", "rev"):
            during, baseline = (
                weights @ (promo_orders[measure] * mask).to_numpy()
                for mask in (promo_orders.during, ~promo_orders.during)
            )
            low, high = np.quantile(2 * during / baseline - 1, [0.025, 0.975])
            actual_bounds = (
                record[f"{measure}_lift_low"],
                record[f"{measure}_lift_high"],
            )
            assert actual_bounds == pytest.approx((low, high), abs=0.1 * (high - low))


def test_uplift_ranks_persuadable_customers_first(spark):
    rng, start = random.Random(0), date(2020, 3, 1)
    # Synthetic customer types: (prior visits, P(mailed), P(purchase | not mailed), P(purchase | mailed)).
    profiles = {
        "loyal": (5, 0.8, 0.7, 0.7),
        "persuadable": (2, 0.5, 0.1, 0.5),
        "indifferent": (1, 0.2, 0.1, 0.1),
    }
    rows, recipients = [], []
    for customer_type, (visits, mail_prob, *purchase_probs) in profiles.items():
        for email in (f"{customer_type} {i}" for i in range(800)):
            rows += [
                line("#1", email=email, created_timestamp=f"2020-02-0{day + 1}")
                for day in range(visits)
            ]
            is_mailed = rng.random() < mail_prob
            recipients += [("X", email)] * is_mailed
            if rng.random() < purchase_probs[is_mailed]:
                rows.append(line("#2", email=email, created_timestamp=str(start)))
    audience = spark.createDataFrame(
        recipients + [("X", "never ordered")], "event_name string, email string"
    )
    offers = make_promos_for_sku_a(spark, {"X": start})
    lines = make_dataframe(spark, LINE_SCHEMA, rows)
    groups = mailing_groups(audience, uplift.sample_pseudo_controls(lines, offers))
    targets = uplift.uplift_targets(lines, offers, groups).toPandas()
    targets["kind"] = targets.email.str.split().str[0]
    assert (
        sorted(targets.target_rank) == list(range(1, 2401)) and targets.email.is_unique
    )
    assert (targets.nsmallest(800, "target_rank").kind == "persuadable").mean() > 0.85
    assert (targets.nlargest(800, "unmailed_rate").kind == "persuadable").mean() < 0.15


def test_uplift_ranking_outperforms_random_targeting_in_backtest(on_sample):
    bands = on_sample(jobs.promo_uplift_backtest).set_index("band")
    assert bands.members.max() - bands.members.min() <= 1
    assert (
        bands.conversion_uplift[1]
        > bands.conversion_uplift.mean() + bands.conversion_stderr[1]
    )
