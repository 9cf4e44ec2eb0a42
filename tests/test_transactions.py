"""Order line pricing, checked against hand-calculated values."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.shops import make_dataframe, row, staff_rules
from tests.support import assert_same_rows
from tillscope import Settings, Shop
from tillscope.operators.audits import excluded_lines, order_reconciliation
from tillscope.operators.transactions import price_lines, transaction_master

PERCENTAGE_COLUMNS = ["nominal_perc_discount", "actual_perc_discount"]
AMOUNT_COLUMNS = [
    "sku_discount",
    "sku_tax",
    "sku_shipping_cost",
    "sku_revenue",
    *PERCENTAGE_COLUMNS,
]
FREE_SHIPPING = {
    "subtotal": 70,
    "trans_discount_amount": 10,
    "trans_taxes": 4,
    "shipping_method": "Free Shipping",
}


def compute_line_amounts(spark, rows, **options):
    priced_df = price_lines(make_dataframe(spark, "order_export", rows), **options)
    return [
        tuple(line)
        for line in priced_df.orderBy("row_seq").select(*AMOUNT_COLUMNS).collect()
    ]


def test_order_amounts_are_prorated_by_line_gross(spark):
    rows = [
        row("#1", "A", 2, 30, **FREE_SHIPPING),
        row("#1", "B", 1, 20),
        row("#1", "C", 1, 0),
        row("#1", "D", 1, -5),
    ]
    assert compute_line_amounts(spark, rows) == [
        (7.5, 3, 7.5, 45, 12, 25),
        (2.5, 1, 2.5, 15, 12, 25),
        (0, 0, 0, 0, 0, 0),
    ]


def test_order_without_header_keeps_lines_unpriced(spark):
    assert compute_line_amounts(
        spark, [row("#1", subtotal=0, trans_discount_amount=10)]
    ) == [(None, None, 0, None, None, None)]


def test_prorated_amounts_are_null_when_order_gross_is_zero(spark):
    rows = [row("#1", "A", 1, **FREE_SHIPPING), row("#1", "A", -1)]
    assert compute_line_amounts(spark, rows) == [
        (None,) * 6,
        (None, None, 0, None, None, None),
    ]


def test_returned_line_has_no_shipping_cost(spark):
    rows = [row("#1", "A", 6, **FREE_SHIPPING), row("#1", "B", -1)]
    assert compute_line_amounts(spark, rows) == [
        (12, 4.8, 12, 36, 20, 40),
        (-2, -0.8, 0, -8, 20, 20),
    ]


def test_percentages_round_half_to_even(spark):
    discounts = ["0.29", "0.07", "0.57", "1.15", "0.01"]
    rows = [
        row(amount, price=2, subtotal=1, trans_discount_amount=amount)
        for amount in discounts
    ]
    assert [line[4] for line in compute_line_amounts(spark, rows)] == [14, 4, 28, 58, 0]


def test_fully_discounted_lines_have_exactly_zero_revenue(spark):
    rows = [
        row("#1", price="0.10", subtotal=1, trans_discount_amount="33.63"),
        row("#1", price="33.53"),
    ]
    assert [line[3] for line in compute_line_amounts(spark, rows)] == [0.0, 0.0]


def test_uses_first_header_even_if_its_row_is_filtered_out(spark):
    rows = [
        row("#1"),
        row("#1", price=-1, subtotal=9, trans_discount_amount=1),
        row("#1", **FREE_SHIPPING),
    ]
    master = transaction_master(make_dataframe(spark, "order_export", rows))
    assert_same_rows(
        master.select("row_seq", "discount_code", "shipping_method", "sku_revenue"),
        [(1, "NONE", "UNKNOWN", 9.5), (3, "NONE", "UNKNOWN", 9.5)],
    )


def test_free_shipping_rule_is_configurable(spark):
    settings = Settings(
        free_shipping_method="Gratis", free_shipping_cost=Decimal("2.5")
    )
    rows = [
        row("#1", subtotal=10, shipping_method="Gratis"),
        row("#2", subtotal=10, shipping_method="Free Shipping"),
    ]
    assert [
        line[2] for line in compute_line_amounts(spark, rows, settings=settings)
    ] == [2.5, 0]


@pytest.mark.parametrize("idle_rules", [0, 40])
def test_every_row_is_retained_or_has_exclusion_reason(spark, idle_rules):
    substrings = ("@staff.", *(f"(idle{i}" for i in range(idle_rules)))
    non_matching = ["shop.example", *(f"idle {i}" for i in range(500 * idle_rules))]
    exact_rules = {
        "email_equals": ["boss@shop.example", *non_matching],
        "street_equals": ["1 Staff Way", "1 Staff Way", *non_matching],
    }
    rules = staff_rules(spark, email_contains=substrings, **exact_rules)
    cases = [
        (row(None, price=None), "no_order_id"),
        (row("#1", price=None), "no_price"),
        (row("#1", price=-1, email=None), "negative_price"),
        (row("#1", email="NotRecorded"), "no_email"),
        (row("#1", email="\tboss@shop.example "), "staff_email"),
        (
            row(
                "#2", email="x@staff.example", subtotal=5, shipping_street="1 Staff Way"
            ),
            "staff_email",
        ),
        (row("#2"), "staff_street"),
        (row("#3", email="BOSS@shop.example", shipping_street="1 Staff Way"), None),
        (row("#3", email="x@staffs.example"), None),
        (row("#3", email=""), None),
    ]
    export = make_dataframe(spark, "order_export", [record for record, _ in cases])
    valid_df = transaction_master(export, rules).select("row_seq", lit(None))
    reasons_df = (
        excluded_lines(export, rules).select("row_seq", "reason").union(valid_df)
    )
    assert_same_rows(
        reasons_df,
        [(row_seq, reason) for row_seq, (_, reason) in enumerate(cases, start=1)],
    )


def test_prorates_over_whole_order_despite_large_row_seq_gaps(spark):
    rows = [row("#1", row_seq=(i - 100) * 1000) for i in range(200)]
    rows[-1].update(subtotal=1, trans_discount_amount=500)
    assert compute_line_amounts(spark, rows) == [(2.5, None, 0, 7.5, 25, 25)] * 200


def test_reconciliation_statuses(spark):
    valid_row = row("good", subtotal=9, trans_discount_amount=1)
    duplicate_row = row("doubled", subtotal=10)
    export = make_dataframe(
        spark,
        "order_export",
        [
            valid_row,
            duplicate_row,
            duplicate_row,
            row("off", subtotal=11),
            row("headless"),
        ],
    )
    assert_same_rows(
        order_reconciliation(export),
        [
            ("good", 1, 1, 0, Decimal(10), Decimal(0), "ok"),
            ("doubled", 2, 2, 1, Decimal(20), Decimal(-10), "several_top_rows"),
            ("off", 1, 1, 0, Decimal(10), Decimal(1), "mismatch"),
            ("headless", 1, 0, 0, Decimal(10), None, "no_top_row"),
        ],
    )


def test_result_is_independent_of_input_partitioning(spark, awkward_dir):
    shop = Shop(spark, awkward_dir)
    assert_same_rows(
        transaction_master(shop.export.repartition(13), shop.staff), shop.lines
    )
