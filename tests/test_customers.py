"""Test customer tables against hand-computed values, and window functions over a skewed key that spans many tasks."""

import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.shops import LINE_SCHEMA, make_dataframe, line, row
from tests.support import assert_same_rows
from tillscope.operators import customers, identity, loyalty
from tillscope.operators.customer_orders import CustomerOrders
from tillscope.operators.transactions import transaction_master
from tillscope.scaling.ordering import SlicedWindow

ANN = "ann@shop.example"


def test_customer_master_counts_each_order_once_and_merges_address_fields(spark):
    header_row = row("#1", subtotal=70, billing_city="First")
    rows = [
        header_row,
        header_row,
        row("#1", item_name="Wholesale"),
        row("#2", subtotal=5, billing_city="Second", billing_phone="999"),
        row("#3", subtotal=900, item_name="Wholesale"),
        row("#4", "unlisted", email="bob@shop.example"),
    ]
    export = make_dataframe(spark, "order_export", rows)
    catalog = make_dataframe(
        spark, "product_catalog", [{"sku": "A", "hier1_type": "BALM"}]
    )
    master = CustomerOrders.from_lines(
        export, transaction_master(export), catalog
    ).customer_master()
    assert_same_rows(
        master.select(
            "email",
            "billing_city",
            "billing_phone",
            "tot_trans_count",
            "transcount_balm",
            "total_spend",
        ),
        [
            (ANN, "First", "999", 3, 3, Decimal(75)),
            ("bob@shop.example", None, None, None, None, Decimal(0)),
        ],
    )


def test_repeated_billing_name_is_not_a_conflict(spark):
    names = [(ANN, "Ann"), (ANN, "Ann"), (ANN, None), ("", "Bo"), ("", "bo")]
    export = make_dataframe(
        spark,
        "order_export",
        [row("#1", email=email, billing_name=name) for email, name in names],
    )
    assert_same_rows(
        identity.billing_name_conflicts(export), [("", "Bo", 2), ("", "bo", 2)]
    )


def test_pivot_column_names_are_unique():
    columns = customers.transcount_columns(["A b", "a.b", "a_b_2", ""])
    assert list(columns.values()) == [
        "transcount_a_b",
        "transcount_a_b_2",
        "transcount_a_b_2_2",
        "transcount_",
    ]


def test_identity_clusters_link_transitively_except_through_shared_emails(spark):
    emails = [
        f"{number:03}@shop.example"
        for number in random.Random(0).sample(range(200), 200)
    ]
    chain_edges = [
        (email, index + offset)
        for index, email in enumerate(emails)
        for offset in (0, 1)
    ]
    shared_email_edges = [
        ("relay@shop.example", phone) for phone in (*range(20), 500)
    ] + [(ANN, 500)]
    rows = [
        row("#1", email=email, billing_phone=f"+999 {phone:04}")
        for email, phone in chain_edges + shared_email_edges
    ]
    assert_same_rows(
        identity.customer_identity_clusters(
            make_dataframe(spark, "order_export", rows)
        ),
        [(email, min(emails), 200) for email in emails]
        + [(singleton, singleton, 1) for singleton in (ANN, "relay@shop.example")],
    )


def test_sliced_window_splits_hot_key_and_returns_exact_results(spark):
    rng = random.Random(0)
    values_by_key = {
        key: [rng.randrange(9) for _ in range(size)]
        for key, size in [("a", 3), ("hot", 3000), ("z", 1)]
    }
    rows = [
        (key, position, value)
        for key, series in values_by_key.items()
        for position, value in enumerate(series)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    window = SlicedWindow(["key"], ["place"])
    sliced_df = window.cut(
        session.createDataFrame(
            rng.sample(rows, len(rows)), "key string, place int, value int"
        )
    )

    assert (
        sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0]
        < len(rows) / 4
    )
    assert_same_rows(
        window.running_total(
            window.lag(sliced_df, "value", "before"), "value", "so_far"
        ).select("key", "place", "before", "so_far"),
        [
            (key, position, previous_value, running_total)
            for key, series in values_by_key.items()
            for position, (previous_value, running_total) in enumerate(
                zip([None, *series], itertools.accumulate(series))
            )
        ],
    )


def test_returning_to_previous_address_creates_new_version(spark):
    addresses = [
        (3, "Elm", None),
        (1, "Oak", None),
        (2, "Oak", "Town"),
        (3, "Oak", "City"),
    ]
    rows = [
        row(
            "#1",
            created_timestamp=f"2020-03-0{day}",
            billing_street=street,
            billing_city=city,
        )
        for day, street, city in addresses
    ]
    history = identity.customer_address_history(
        make_dataframe(spark, "order_export", rows)
    )
    assert_same_rows(
        history.select(
            "version_no",
            "billing_street",
            "billing_city",
            F.day("valid_from"),
            F.day("valid_to"),
        ),
        [(1, "Oak", "Town", 1, 3), (2, "Elm", None, 3, 3), (3, "Oak", "City", 3, None)],
    )


def test_equal_spend_gets_equal_rfm_scores(spark):
    spend = [1, 1, 1, 2, 3, 3, 3, 3, 4, 5]
    lines = make_dataframe(
        spark,
        LINE_SCHEMA,
        [
            line("#1", email=str(customer_id), sku_baseprice=amount)
            for customer_id, amount in enumerate(spend)
        ],
    )
    scores = loyalty.compute_rfm_scores(lines).orderBy("email").collect()
    assert [customer.m_score for customer in scores] == [1, 1, 1, 2, 3, 3, 3, 3, 5, 5]
    assert {(customer.r_score, customer.f_score) for customer in scores} == {(1, 1)}
