"""Tests for promotion lift against hand-calculated results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.shops import LINE_SCHEMA, make_dataframe, line
from tests.support import assert_same_rows
from tillscope import Settings
from tillscope.incremental.scoped_lift import ScopedLift, named_scope
from tillscope.operators import lift
from tillscope.operators.promotions import get_scheduled_promos

PROMO_NAME = "Mother's Day"
# Rows are (day of March 2020, units, revenue). The promotion runs from the 10th to the 12th.
SALES = [
    (1, 99, 990),
    (2, 14, 140),
    (9, 7, 70),
    (11, 12, 90),
    (13, 21, 210),
    (20, 14, 140),
    (21, 99, 990),
]
REFUNDED_BASELINE = [(11, 12, 90), (2, 7, 0.1), (3, 7, 0.2), (14, 0, -0.3)]


def make_sales(spark, daily_sales, sku="A"):
    rows = [
        line(
            f"#{day}",
            sku,
            created_timestamp=f"2020-03-{day:02} 23:59:59",
            sku_qty=units,
            sku_revenue=float(revenue),
        )
        for day, units, revenue in daily_sales
    ]
    return make_dataframe(spark, LINE_SCHEMA, rows)


@pytest.fixture(scope="module")
def offers(spark):
    promo_rows = [
        {
            "event_name": PROMO_NAME,
            "start_date": "2020-03-10",
            "end_date": "2020-03-12",
            "code": "['MUM']",
        },
        {"event_name": "Spring", "start_date": "2020-03-20", "end_date": "2020-03-25"},
    ]
    return get_scheduled_promos(
        make_dataframe(spark, "promo_sheet", promo_rows)
    ).withColumn("sku", lit("A"))


@pytest.mark.parametrize(
    ("days", "settings", "expected"),
    [
        (SALES, Settings(), (3, 4, 5, 0, 30, 30, 50, -0.25)),
        (SALES, Settings(exact_window=True), (1, 4, 3, 1, 10, 30, 30, 0.5)),
        (
            SALES,
            Settings(baseline_days=1),
            (7, 4, 21, 4 / 14 - 1, 70, 30, 210, 30 / 140 - 1),
        ),
        ([(11, 12, 90)], Settings(), (0, 4, 0, 0, 0, 30, 0, 0)),
        (REFUNDED_BASELINE, Settings(), (2, 4, 0, 3, 0.3 / 7, 30, -0.3 / 7, None)),
        ([(day, 7, 7) for day in range(1, 31)], Settings(), (8, 7, 8, -0.125) * 2),
    ],
    ids=[
        "default",
        "exact window",
        "short baseline",
        "no baseline",
        "baseline without revenue",
        "flat sales",
    ],
)
def test_daily_rates_and_lifts(spark, offers, days, settings, expected):
    report = lift.promo_master(make_sales(spark, days), offers, settings)
    assert_same_rows(
        report.filter(named_scope(PROMO_NAME)).select(*lift.LIFT_COLUMNS), [expected]
    )


@pytest.mark.parametrize("setting", [{"baseline_days": 0}, {"discount_percentile": 90}])
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)


def test_report_normalizes_labels_preserves_names_and_lists_overlapping_promos(
    spark, offers
):
    report = lift.promo_master(make_sales(spark, SALES), offers)
    assert_same_rows(
        report.select(
            "event_name", "event_length", "numaudience", "code", *lift.OVERLAP_COLUMNS
        ),
        [
            (PROMO_NAME, 3, -1.0, "MUM", [], [PROMO_NAME], ["Spring"]),
            ("Spring", 6, -1.0, "UNKNOWN", [PROMO_NAME], ["Spring"], []),
        ],
    )


def test_discount_depth_interpolates_and_truncates(spark):
    discounts = {
        "A": [0, 0, 10, 25],
        "B": [-25, -10],
        "C": [0] * 12 + [10, 10],
        "D": [None],
    }
    rows = [
        line("#1", sku, nominal_perc_discount=value)
        for sku, values in discounts.items()
        for value in values
    ]
    rows.append(line("#1", "A", nominal_perc_discount=99, sku_free=1))
    assert_same_rows(
        lift.sku_discount_depth(make_dataframe(spark, LINE_SCHEMA, rows)),
        [("A", 4, 20, 0), ("B", 2, -11, 0), ("C", 14, 7, 0), ("D", 1, 0, 0)],
    )


def test_period_report_filters_by_event_period_and_sku(spark, offers):
    lines = make_sales(spark, SALES).union(make_sales(spark, [(13, 1, 5)], "B"))

    def build_report(sku):
        filtered = lift.promo_period_report(
            lines, offers, event_name=PROMO_NAME, period="POST", sku=sku
        )
        return filtered.select(F.day("sale_date"), "sku_qty", "events")

    assert_same_rows(build_report(None), [(13, 22, ["Spring"]), (20, 14, ["Spring"])])
    assert_same_rows(build_report("B"), [(13, 1, [])])
    with pytest.raises(ValueError, match="period must be one of"):
        lift.promo_period_report(lines, offers, period="AFTER")


def test_union_of_scoped_reports_matches_full_report(spark, offers):
    summary = lift.sales_summary(make_sales(spark, SALES))
    reports = [
        lift.build_lift_report(summary, offers, scope=named_scope(name))
        for name in (PROMO_NAME, "Spring")
    ]
    assert_same_rows(
        lift.union_promo_results(reports), lift.build_lift_report(summary, offers)
    )


def test_restart_skips_completed_scopes_and_redo_overwrites_only_its_partition(
    spark, offers, tmp_path
):
    scopes = {"mum": named_scope(PROMO_NAME), "spring": named_scope("Spring")}
    summary, empty_summary = (
        lift.sales_summary(make_sales(spark, daily_sales))
        for daily_sales in (SALES, [])
    )
    assert ScopedLift(summary, offers, scopes, str(tmp_path), "inputs").run_unfinished(
        stop_after=1
    ) == ["mum"]
    assert ScopedLift(
        summary, offers, scopes, str(tmp_path), "inputs"
    ).run_unfinished() == ["spring"]

    rerun = ScopedLift(
        empty_summary,
        offers.filter(scopes["spring"]),
        scopes,
        str(tmp_path),
        "other inputs",
    )
    other_scope_files = set(tmp_path.glob("*/scope=mum/*.parquet"))
    rerun.redo(scopes["spring"])
    assert other_scope_files and other_scope_files == set(
        tmp_path.glob("*/scope=mum/*.parquet")
    )
    assert_same_rows(
        rerun.report().select("event_name", "during_daily_qty"),
        [(PROMO_NAME, 4.0), ("Spring", 0.0)],
    )
    rerun.redo(scopes["mum"])
    assert_same_rows(rerun.report().select("event_name"), [("Spring",)])
