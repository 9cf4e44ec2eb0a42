"""Tests for the promotion plan and attribution against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tests.shops import make_dataframe, row, write_shop
from tests.support import assert_same_rows
from tillscope import Shop
from tillscope.operators import attribution, audiences, promotions
from tillscope.plans.promotions.jobs import promo_plan_load

ANN, BOB = "ann@shop.example", "bob@shop.example"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    input_dir = write_shop(
        tmp_path_factory.mktemp("plan"),
        order_export=[
            row("#1", "A", 3, subtotal=30),
            row("#2", "B", created_timestamp="2020-03-13 00:00:00"),
        ],
        promo_sheet=[
            {
                "event_name": "X",
                "start_date": "2020-03-10",
                "end_date": "2020-03-12",
                "channel": "email",
            },
            {
                "event_name": "Y",
                "start_date": "3/11/2020",
                "end_date": "3/11/2020 9:30",
            },
            {"event_name": "X", "start_date": "2020-03-20", "end_date": "2020-03-21"},
            {"event_name": "Z", "start_date": "2020-03-21", "end_date": "2020-03-24"},
        ],
        promo_products=[
            {"event_name": name, "sku": sku}
            for name, sku in [
                ("X", "All"),
                ("X", "A"),
                ("Y", "A"),
                ("Z", "ALL"),
                ("typo", "A"),
                ("Y", ""),
            ]
        ],
        product_catalog=[{"sku": "A"}, {"sku": "B"}],
        lists={"X": [ANN, " ", BOB, None, ANN], "Z": [ANN], "stray": []},
    )
    return Shop(spark, input_dir)


def test_parses_promo_dates_and_explodes_them_into_days(spark):
    cases = [
        ("2020-03-10", "2020-03-12", 3),
        (" 2020-03-10 23:59:59", "3/10/2020", 1),
        ("3/10/2020", None, 8),
        ("3/10/2020", "ongoing", 8),
        ("3/10/2020", "13/45/2020", 8),
        ("TBD", "2020-03-12", 0),
        ("2020-02-30", "2020-03-12", 0),
        ("2020-03", "2020-03-12", 0),
        ("2020-03-12", "2020-03-10", 0),
    ]
    rows = [
        {"event_name": "X", "start_date": start, "end_date": end}
        for start, end, _ in cases
    ]
    promo_days = promotions.explode_promo_days(
        promotions.clean_promo_dates(make_dataframe(spark, "promo_sheet", rows))
    )
    assert_same_rows(
        promo_days.groupBy("row_seq").agg(F.min("event_date"), F.max("day_index") + 1),
        [
            (row_seq, date(2020, 3, 10), case[2])
            for row_seq, case in enumerate(cases, start=1)
            if case[2]
        ],
    )


def test_wildcard_keeps_listed_products(shop):
    assert_same_rows(
        shop.scope,
        [
            ("X", "A", True),
            ("X", "B", True),
            ("Y", "A", True),
            ("Z", "ALL", False),
            ("typo", "A", True),
        ],
    )


def test_unknown_promo_names_are_reported(spark, shop, tmp_path):
    promo_plan_load(spark, shop.input_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "unknown_promo_names")),
        [("audience_sheet", "stray", None), ("promo_products", "typo", "A")],
    )


def test_concise_master_matches_verbose_counts_and_both_preserve_extra_columns(shop):
    sheet = shop.promo_sheet.withColumn("Owner no. `1`", lit("Kim"))
    offers = promotions.attach_promo_products(
        promotions.get_scheduled_promos(sheet), shop.scope
    )
    group_columns = ["row_seq", "event_date", "sku", "`Owner no. ``1```"]
    assert_same_rows(
        promotions.event_master_concise(offers, shop.audience).select(
            *group_columns, "recipient_count"
        ),
        promotions.event_master_verbose(offers, shop.audience)
        .groupBy(*group_columns)
        .agg(count("email")),
    )


def test_lines_are_tagged_for_all_customers_but_conversions_count_only_recipients(shop):
    assert_same_rows(
        shop.tagged_lines.select("sku", "events", "numevents"),
        [("A", ["X", "Y"], 2), ("B", [], 0)],
    )
    assert_same_rows(
        attribution.event_conversions(shop.lines, shop.offers, shop.audience),
        [("X", "UNKNOWN", "A", 3)],
    )


def test_shared_attribution_sums_to_sale_total(shop):
    assert_same_rows(
        attribution.shared_attribution(shop.tagged_lines),
        [(name, 1, 30.0, 15.0, 1.5, 0.0) for name in "XY"],
    )


def test_overlapping_promos_merge_into_one_interval(shop):
    assert_same_rows(
        audiences.audience_fatigue(shop.offers, shop.audience),
        [(ANN, 2, 8, 2, 5), (BOB, 1, 5, 1, 3)],
    )


def test_sheet_without_mailing_lists_yields_empty_audience(shop):
    assert (
        promotions.unpivot_audience(shop.audience_sheet.select("row_seq")).collect()
        == []
    )
