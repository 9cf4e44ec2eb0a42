"""Test the pruned iceberg cube against a full cube."""

import random
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, grouping, when

from tests.shops import make_dataframe, row
from tests.support import assert_same_rows
from tillscope.operators.revenue_changes import (
    aggregate_revenue_by_dimensions,
    find_revenue_change_drivers,
)
from tillscope.operators.transactions import transaction_master
from tillscope.scaling.iceberg import iter_cube_levels, iceberg_cube

DIMENSIONS = list("abcde")


def test_iceberg_cube_matches_filtered_cube_and_aggregates_fewer_rows(spark):
    rng = random.Random(0)
    shops = ["x", None]
    values = [None] * 20 + [0] * 20 + list(range(200))
    rows = [
        (rng.choice(shops), *rng.choices(values, k=5), rng.randrange(3), rng.random())
        for _ in range(4000)
    ]
    base_cells = spark.createDataFrame(
        rows,
        "shop string, a int, b int, c int, d int, e int, orders long, amount double",
    )
    grouped_dimensions = array_compact(
        array(*(when(grouping(name) == 0, name) for name in DIMENSIONS))
    )
    full_cube = base_cells.cube(*DIMENSIONS, "shop").agg(
        F.sum("orders").alias("orders"),
        F.sum("amount"),
        grouped_dimensions.alias("fixed"),
        grouping("shop").alias("all_shops"),
    )
    expected = (
        full_cube.filter("orders >= 14 AND all_shops = 0")
        .select("fixed", *full_cube.columns[:-2])
        .collect()
    )
    assert_same_rows(
        iceberg_cube(base_cells, DIMENSIONS, "orders", 14, ["shop"]), expected
    )
    assert any(len(segment.fixed) > 1 for segment in expected)
    aggregated_row_count = sum(
        level_input.count()
        for level_input, _ in iter_cube_levels(
            base_cells, DIMENSIONS, "orders", 14, ["shop"]
        )
    )
    assert aggregated_row_count < 2 ** len(DIMENSIONS) * len(rows) / 3


def test_order_spanning_multiple_categories_and_years_is_counted_once(spark):
    rows = [
        row(
            "#1",
            "A",
            created_timestamp="2019-12-31",
            subtotal=30,
            billing_province="North",
        ),
        row("#1", "B", 2, billing_province="not the header"),
        row("#2", "B", subtotal=10, billing_province="North"),
        row("#3", "unlisted", subtotal=10),
        row(
            "#4", created_timestamp="2018-01-01", subtotal=10, billing_province="North"
        ),
    ]
    export = make_dataframe(spark, "order_export", rows)
    catalog = make_dataframe(
        spark,
        "product_catalog",
        [{"sku": sku, "hier1_type": sku.lower()} for sku in "AB"],
    )
    base_cells = aggregate_revenue_by_dimensions(
        transaction_master(export), export, catalog, 2020
    )
    segments = find_revenue_change_drivers(base_cells, 1, Fraction(2, 3)).drop(
        "source", "discount_code"
    )
    assert_same_rows(
        segments.filter(
            "NOT arrays_overlap(dimensions, array('source', 'discount_code'))"
        ),
        [
            ([], None, None, 3, 10.0, 40.0, 30.0),
            (["billing_province"], "North", None, 2, 10.0, 30.0, 20.0),
            (["hier1_type"], None, "b", 2, 0.0, 30.0, 30.0),
            (["billing_province", "hier1_type"], "North", "b", 2, 0.0, 30.0, 30.0),
        ],
    )
