"""Check reports against hand-calculated results for two synthetic shops with boundary dates, nulls and duplicates."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.shops import row, write_shop
from tests.support import assert_same_rows, run_concurrently
from tillscope import Settings
from tillscope.plans import registry

ANN, BOB, CAT, DAN, EVE = (
    f"{name}@shop.example" for name in ("ann", "bob", "cat", "dan", "eve")
)
FEB, MAR = date(2024, 2, 1), date(2024, 3, 1)
SUN = "SUNSCREEN"


def feb(day):
    return date(2024, 2, day)


def mar(day):
    return date(2024, 3, day)


def make_sale(order_id, email, timestamp, sku, quantity, price=10, **overrides):
    """Build an export row. It is also the order's header row unless `subtotal` is None."""
    item_name = {"A": "Sunscreen", "B": "Sunscreen Mist", "Z": "Lip"}.get(sku)
    defaults = {
        "email": email,
        "created_timestamp": timestamp and f"2024-{timestamp}",
        "subtotal": 1,
        "item_name": item_name,
    }
    return row(order_id, sku, quantity, price, **defaults | overrides)


def make_promo(name, start, end, **overrides):
    return {"event_name": name, "start_date": start, "end_date": end, **overrides}


SPRING_PROMO = make_promo(
    "Spring", "2024-03-10", "2024-03-11", code="SUN", stated_audience="3"
)
AMENDED_SALE = make_sale(
    "#5", ANN, "03-11", "A", 1, row_seq=1, exported_at="2025-01-13"
)
PROMO_SHOP = {
    "order_export": [
        make_sale(
            "#1",
            ANN,
            "02-10",
            "A",
            1,
            item_name="Big Bundle",
            billing_name="Ann Ek",
            billing_street="2 Main St",
        ),
        make_sale(
            "#2",
            CAT,
            "02-10",
            "C",
            1,
            billing_name="ANN EK",
            billing_street="2 Main St",
        ),
        make_sale("#3", BOB, "02-11", "A", 2, billing_name="Bob"),
        make_sale("#4", ANN, "03-03", "A", 7, billing_name=" ann\t Ek"),
        make_sale(
            "#5", ANN, "03-10", "A", 2, trans_discount_amount=4, discount_code="sun"
        ),
        make_sale(
            "#5", ANN, "03-10", "A", 2, trans_discount_amount=4, discount_code="sun"
        ),
        make_sale("#6", BOB, "03-11 23:59:59", "B", 1, shipping_method="Free Shipping"),
        make_sale("#7", DAN, "03-11", "A", 3, discount_code=" SUN "),
        make_sale("#7", DAN, "03-11", "C", None, subtotal=None),
        make_sale("#8", CAT, "03-12", "A", 1, discount_code="SUN"),
        make_sale("#9", EVE, None, "Z", 1, discount_code="odd"),
    ],
    "order_reexports": [
        AMENDED_SALE,
        AMENDED_SALE,
        make_sale("#5", ANN, "03-10", "A", 9, row_seq=2, exported_at="2025-01-06"),
    ],
    "product_catalog": [
        {"sku": "A", "hier1_type": SUN, "product_line": "Acme"},
        {"sku": "B", "hier1_type": SUN, "product_line": "Bloom"},
        {"sku": "C", "hier1_type": "BALM", "product_line": "Acme"},
        {"sku": "D", "product_line": "Unsold"},
    ],
    "promo_sheet": [
        SPRING_PROMO,
        SPRING_PROMO,
        make_promo("Flash", "3/11/2024", "3/11/2024"),
        make_promo("Late", "2024-03-13", "2024-03-13"),
        make_promo(None, "2024-03-01", None),
        make_promo("Late", "TBD", None),
        make_promo("Late", "2024-03-02", "2024-03-01", code="ODD"),
        make_promo("Bare", "2024-03-01", None),
    ],
    "promo_products": [
        {"event_name": name, "sku": sku}
        for name, sku in zip(["Spring", "Flash", "Flash", "Late"], "AACB")
    ],
    "lists": {"Spring": [ANN, BOB, ANN, None, "never ordered"], "Flash": [ANN]},
    "mailing_holdouts": [
        *(
            {"event_name": "Spring", "email": email}
            for email in (CAT, DAN, DAN, ANN, " ", None)
        ),
        *({"event_name": name, "email": CAT} for name in ("Flash", "Late", None)),
    ],
}
EXPECTED_PROMO_RESULTS = {
    "category_revenue_rollup": [
        ("sku", FEB, SUN, "A", 2, 3, 30, 0.0, 30.0),
        ("sku", FEB, "BALM", "C", 1, 1, 10, 0.0, 10.0),
        ("sku", MAR, SUN, "A", 4, 15, 150, 0.0, 146.0),
        ("sku", MAR, SUN, "B", 1, 1, 10, 10.0, 0.0),
        ("sku", MAR, "BALM", "C", 1, 0, 0, 0.0, 0.0),
        ("sku", None, None, "Z", 1, 1, 10, 0.0, 10.0),
        ("category", FEB, SUN, None, 2, 3, 30, 0.0, 30.0),
        ("category", FEB, "BALM", None, 1, 1, 10, 0.0, 10.0),
        ("category", MAR, SUN, None, 5, 16, 160, 10.0, 146.0),
        ("category", MAR, "BALM", None, 1, 0, 0, 0.0, 0.0),
        ("category", None, None, None, 1, 1, 10, 0.0, 10.0),
        ("month", FEB, None, None, 3, 4, 40, 0.0, 40.0),
        ("month", MAR, None, None, 5, 16, 160, 10.0, 146.0),
        ("month", None, None, None, 1, 1, 10, 0.0, 10.0),
        ("total", None, None, None, 9, 21, 210, 10.0, 196.0),
    ],
    "promo_clean_baseline_lift": [
        ("Spring", "A", 29, 10 / 29, 3.5, 9.15),
        ("Flash", "A", 28, 8 / 28, 3.0, 9.5),
        ("Flash", "C", 29, 0.0, 0.0, None),
        ("Late", "B", 28, 1 / 28, 0.0, -1.0),
    ],
    "promo_cannibalization": [
        ("Spring", "promoted", 7, 7, 1, 8 / 7, 5.125),
        ("Spring", "same_category", 0, 1, 0, 0.0, None),
        ("Spring", "other", 0, 0, 0, 0.0, None),
        ("Flash", "promoted", 4, 3, 1, 5 / 14, 7.4),
        ("Flash", "same_category", 0, 1, 0, 0.0, None),
        ("Flash", "other", 0, 0, 0, 0.0, None),
        ("Late", "promoted", 1, 0, 0, 1 / 14, -1.0),
        ("Late", "same_category", 8, 0, 0, 8 / 14, -1.0),
        ("Late", "other", 0, 0, 0, 0.0, None),
    ],
    "promo_recipient_uplift": [
        ("Spring", 1, 1, 0.25, 2.0, 0.0, 0.0, 1.75),
        ("Flash", 1, 2, 11 / 28, 0.0, 0.0, 0.0, -11 / 28),
    ],
    "mailing_holdout_effect": [
        (
            "Spring",
            3,
            2,
            1,
            1,
            -1 / 6,
            math.sqrt(1 / 9 + 1 / 4),
            -3.0,
            math.sqrt(144 + 225),
            -9.0,
        ),
        ("Flash", 1, 1, 0, 0, 0.0, None, 0.0, None, 0.0),
    ],
    "promo_audience_funnel": [
        ("Spring", 3.0, 3, 2, 1, 1, 36.0, 1 / 3),
        ("Flash", -1.0, 1, 0, 0, 0, 0.0, 0.0),
        ("Late", -1.0, 0, 0, 0, 0, 0.0, None),
    ],
    "promo_acquired_customers": [
        (None, 3, 3, 1.0, 116.0),
        ("Spring", 1, 0, 0.0, 0.0),
        ("Flash", 1, 0, 0.0, 0.0),
    ],
    "discount_code_usage": [("SUN", True, 3, 2, 1, 1), ("ODD", False, 1, 0, 0, 0)],
    "promo_overlaps": [("Flash", "Spring", 1, 1, mar(11), mar(11), 3, 1)],
    "active_promo_calendar": [
        (mar(10), ["Spring"], 1, 1, 0),
        (mar(11), ["Flash", "Spring"], 2, 2, 1),
        (mar(12), [], 0, 0, 0),
        (mar(13), ["Late"], 1, 1, 0),
    ],
    "cohort_retention": [
        (FEB, 0, 3, 3, 1.0, 40.0),
        (FEB, 1, 3, 3, 1.0, 116.0),
        (MAR, 0, 1, 1, 1.0, 30.0),
    ],
    "repurchase_intervals": [(SUN, 2, 3, 58 / 3, 22.0, 27.6)],
    "next_purchase_transitions": [(SUN, SUN, 3, 3, 1.0), ("BALM", SUN, 1, 1, 1.0)],
    "customer_line_pivot": [
        *(
            (email, "Acme", orders)
            for email, orders in {ANN: 3, BOB: 1, CAT: 2, DAN: 1}.items()
        ),
        *(
            (email, "Bloom", orders)
            for email, orders in {ANN: 0, BOB: 1, CAT: 0, DAN: 0}.items()
        ),
    ],
    "orders_by_group: email transcount_sunscreen transcount_balm transcount_scrub": [
        (ANN, 3, 0, 0),
        (BOB, 2, 0, 0),
        (CAT, 1, 1, 0),
        (DAN, 1, 1, 0),
    ],
    "names_with_many_emails": [("ann ek", ANN, 2, 2), ("ann ek", CAT, 2, 1)],
    "resolved_customers": [
        (ANN, 2, CAT, 5, datetime(2024, 2, 10), datetime(2024, 3, 12), 136.0),
        (
            BOB,
            1,
            BOB,
            2,
            datetime(2024, 2, 11),
            datetime(2024, 3, 11, 23, 59, 59),
            20.0,
        ),
        (DAN, 1, DAN, 1, datetime(2024, 3, 11), datetime(2024, 3, 11), 30.0),
        (EVE, 1, EVE, 1, None, None, 10.0),
    ],
    "best_selling_names": [
        ("A", "Sunscreen", 170, 2, SUN),
        ("B", "Sunscreen Mist", 10, 1, SUN),
        ("Z", "Lip", 10, 1, "BALM"),
    ],
    "catalog_overrides": [
        ("A", "BUNDLE", SUN, SUN, "SUNPROTECTION", "overridden", 7),
        ("B", SUN, SUN, SUN, "SUNPROTECTION", "agrees", 1),
        ("C", "OTHER", "BALM", "BALM", "OTHER", "overridden", 2),
        ("D", None, None, "OTHER", "OTHER", "never_sold", 0),
        ("Z", "BALM", None, "BALM", "OTHER", "not_in_catalog", 1),
    ],
    "sku_price_history": [
        ("A", 1, 10, None, feb(10), mar(12), 6, True),
        ("B", 1, 10, None, mar(11), mar(11), 1, False),
        ("C", 1, 10, None, feb(10), mar(11), 2, True),
        ("Z", 1, None, None, None, None, 0, False),
    ],
    "revenue_restatement": [
        (mar(10), 1, 0, 4, 0, 36.0, 0.0),
        (mar(11), 0, 1, 0, 1, 0.0, 10.0),
    ],
    "promo_lift_exact_window: event_name sku during_nominal_discount pre_nominal_discount pre_actual_discount": [
        ("Spring", "A", 10, 0, 0),
        ("Flash", "A", 0, 10, 10),
        ("Flash", "C", 0, 0, 0),
        ("Late", "B", 0, 0, 100),
    ],
    "promo_plan_load: row_seq status": list(
        enumerate(
            ["ok", "ok", "ok", "ok", "no_name", "bad_start", "reversed", "no_products"],
            start=1,
        )
    ),
}
# Revenue and number of promotions with sales for each day that has order lines, followed by daily units of SKU A.
SHOP_DAILY_TOTALS = {
    feb(10): (20, 0),
    feb(11): (20, 0),
    mar(3): (70, 0),
    mar(10): (36, 1),
    mar(11): (30, 2),
    mar(12): (10, 0),
}
SKU_A_DAILY_UNITS = {
    feb(10): 1,
    feb(11): 2,
    mar(3): 7,
    mar(10): 4,
    mar(11): 3,
    mar(12): 1,
}
ALL_DAYS = [feb(10) + timedelta(offset) for offset in range(32)]

BASKET_SHOP = {
    "order_export": [
        *(
            make_sale(f"#{i}", f"both {i}", "06-30 23:59:59", sku, 1)
            for i in range(6)
            for sku in "ACA"
        ),
        make_sale("#6", "stays", "06-30", "A", 1, billing_province="North"),
        make_sale("#7", "follows", "06-30", "A", 1),
        make_sale("#8", "follows", "07-01", "C", 1),
        make_sale("#9", "gifted", "06-30", "L", 1),
        make_sale("#10", "gifted", "07-01", "C", 1, price=0),
        make_sale("#11", "undated", "06-30", "L", 1),
        make_sale("#12", "undated", None, "C", 1),
        make_sale("#13", "only gifts", "07-01", "A", 1, price=0),
    ],
    "product_catalog": [
        {"sku": sku, "hier1_type": category}
        for sku, category in zip("ACL", [SUN, "BALM", "LOTION"])
    ],
}
EXPECTED_BASKET_RESULTS = {
    "cross_sell_backtest": [
        (SUN, "BALM", 0.75, 2, 1, 0.5, 2, 1, 0.5),
        ("BALM", SUN, 1.0, 0, 0, None, 2, 0, 0.0),
    ],
    "strong_rules": [
        (level, antecedent, 8, consequent, 6, 0.75, 8, 1.125)
        for level, pair in [("hier1_type", [SUN, "BALM"]), ("sku", ["A", "C"])]
        for antecedent, consequent in (pair, pair[::-1])
    ],
    "sku_gap_opportunities": [
        *(
            (email, 1, "C", "A", 6, 0.75, "BALM", None, None)
            for email in ("stays", "only gifts")
        ),
        *(
            (email, 1, "A", "C", 6, 0.75, SUN, None, "Sunscreen")
            for email in ("gifted", "undated")
        ),
    ],
    "gap_opportunities: email dep_item tot_trans_count last_trans_date transcount_lotion billing_province": [
        ("stays", "BALM", 1, datetime(2024, 6, 30), 0, "North"),
        ("gifted", SUN, 2, datetime(2024, 7, 1), 1, None),
        ("undated", SUN, 2, datetime(2024, 6, 30), 1, None),
    ],
}
EXPECTED_RESULTS = EXPECTED_PROMO_RESULTS | EXPECTED_BASKET_RESULTS


@pytest.fixture(scope="module")
def computed(spark, tmp_path_factory):
    """Map each case to a future of its rows. A case is a job name, optionally with a colon and columns to select."""
    promo_dir, basket_dir = (
        write_shop(tmp_path_factory.mktemp("shop"), **shop)
        for shop in (PROMO_SHOP, BASKET_SHOP)
    )
    jobs = registry.jobs() | registry.steps()

    def run_case(case):
        name, _, columns = case.partition(":")
        result = jobs[name](
            spark, basket_dir if case in EXPECTED_BASKET_RESULTS else promo_dir
        )
        return result.select(columns.split() or "*").collect()

    return run_concurrently(
        run_case, [*EXPECTED_RESULTS, "sales_series", "sku_daily_sales"]
    )


@pytest.mark.parametrize(
    "case", EXPECTED_RESULTS, ids=lambda case: case.partition(":")[0]
)
def test_result_matches_expected_rows(computed, case):
    assert_same_rows(computed[case].result(), EXPECTED_RESULTS[case])


def test_sales_series_fills_date_gaps_and_includes_all_dated_revenue(computed):
    assert_same_rows(
        computed["sales_series"].result(),
        [(day, *SHOP_DAILY_TOTALS.get(day, (0, 0))) for day in ALL_DAYS],
    )


def test_daily_sales_has_date_range_and_rolling_7_day_sum_per_sku(computed):
    daily_sales = {
        (record.sku, record.sale_date): tuple(record[2:])
        for record in computed["sku_daily_sales"].result()
    }
    assert len(daily_sales) == 32 + 1 + 31
    assert [daily_sales["A", day][1] for day in ALL_DAYS] == [
        SKU_A_DAILY_UNITS.get(day, 0) for day in ALL_DAYS
    ]
    assert [
        daily_sales["A", day][3]
        for day in (feb(16), feb(17), feb(18), mar(9), mar(10), mar(12))
    ] == [3, 2, 0, 7, 4, 8]
    assert (
        daily_sales["A", mar(10)],
        daily_sales["B", mar(11)],
        daily_sales["C", mar(11)],
    ) == ((1, 4, 36, 4), (1, 1, 0, 1), (1, 0, 0, 0))


def test_steps_respect_parent_job_settings(spark, tmp_path):
    input_dir = write_shop(tmp_path, **PROMO_SHOP)
    steps = registry.steps()
    settings = Settings(
        hierarchy_level="product_line", baseline_days=1, exact_window=True
    )
    assert_same_rows(
        steps["item_counts"](spark, input_dir, settings), [("Acme", 7), ("Bloom", 1)]
    )
    assert (
        steps["naive_lift"](spark, input_dir, settings)
        .filter("event_name = 'Spring'")
        .first()
        .qty_naive_lift_perc
        == 6
    )
