"""Tests for as-of joins, overlap joins and their reports, using nested-loop and FIFO reference implementations."""

import random
from collections import defaultdict, deque
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.shops import LINE_SCHEMA, make_dataframe, line, row, write_shop
from tests.support import assert_same_rows
from tillscope.operators.returns import match_returns_to_purchases
from tillscope.plans.attribution.jobs import order_last_mailing
from tillscope.scaling.ordered_joins import asof_join, overlap_join

SKEWED_KEYS = ["hot"] * 6 + ["a", "b", "", None]


@pytest.mark.parametrize("inclusive, tolerance", [(True, None), (False, 3)])
def test_asof_join_matches_nested_loop_join(spark, inclusive, tolerance):
    rng, times = random.Random(0), [*range(60), None]
    left = [
        (rng.choice([*SKEWED_KEYS, "unmarked"]), rng.choice(times), rng.randrange(3))
        for _ in range(500)
    ]
    right = [
        (rng.choice(SKEWED_KEYS), rng.choice(times[10::5]), rng.randrange(3), i)
        for i in range(60)
    ]

    def find_latest_match(key, time):
        key_matches = [
            record
            for record in right
            if None not in (key, time, record[1]) and record[0] == key
        ]
        candidates = [
            record[1:]
            for record in key_matches
            if 1 - inclusive <= time - record[1] <= (tolerance or 99)
        ]
        return min(
            candidates,
            key=lambda record: (-record[0], *record[1:]),
            default=(None,) * 3,
        )

    dfs = spark.createDataFrame(
        left, "key string, time int, slice int"
    ), spark.createDataFrame(right, "key string, `sent.on` int, rank int, match int")
    joined = asof_join(
        *dfs,
        ["key"],
        "time",
        "sent.on",
        ["rank"],
        inclusive,
        tolerance and lit(tolerance),
    )
    assert_same_rows(
        joined, [(*left_row, *find_latest_match(*left_row[:2])) for left_row in left]
    )
    with pytest.raises(ValueError, match="Both sides have slice, time"):
        asof_join(dfs[0], dfs[0], ["key"], "time", "time")


def test_asof_join_spreads_skewed_key_and_time_across_partitions(spark):
    session = spark.newSession()
    # AQE would otherwise coalesce these small partitions.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left = session.range(40_000).selectExpr("'hot' AS key", "5 AS time", "id")
    joined = asof_join(
        left,
        session.createDataFrame([("hot", 1)], "key string, sent int"),
        ["key"],
        "time",
        "sent",
    )
    partition_counts = [
        count
        for _, count in joined.groupBy(spark_partition_id())
        .agg(F.count("sent"))
        .collect()
    ]
    assert sum(partition_counts) == 40_000 and max(partition_counts) < 8000


def test_orders_are_attributed_to_latest_mailing_with_ties_broken_by_sheet_order(
    spark, tmp_path
):
    promo_starts = [
        ("B", "03-01"),
        ("A", "03-01"),
        ("A", "03-10"),
        ("No products", "03-05"),
    ]
    order_dates = {
        "#early": "2020-02-29",
        "#tie": "2020-03-01",
        "#between": "2020-03-09",
        "#again": "2020-04-01",
        "#no": None,
    }
    input_dir = write_shop(
        tmp_path,
        lists={name: ["ann@shop.example"] * 2 for name, _ in promo_starts},
        order_export=[
            row(order_id, created_timestamp=day, subtotal=10)
            for order_id, day in order_dates.items()
        ],
        promo_sheet=[
            {"event_name": name, "start_date": f"2020-{day}"}
            for name, day in promo_starts
        ],
        promo_products=[{"event_name": name, "sku": "other"} for name in "AB"],
    )
    assert_same_rows(
        order_last_mailing(spark, input_dir).select(
            "transaction_id", "event_name", "mailed_on", "days_since"
        ),
        [
            ("#early", None, None, None),
            ("#tie", "B", date(2020, 3, 1), 0),
            ("#between", "B", date(2020, 3, 1), 8),
            ("#again", "A", date(2020, 3, 10), 22),
            ("#no", None, None, None),
        ],
    )


def test_overlap_join_matches_nested_loop_join(spark):
    rng = random.Random(0)

    def make_intervals():
        bounds_by_key = {
            key: sorted(rng.choices(range(80), k=40))
            for key in dict.fromkeys(SKEWED_KEYS)
        }
        return [
            (key, *span)
            for key, bounds in bounds_by_key.items()
            for span in zip(bounds, bounds[1:])
            if rng.random() < 0.8
        ]

    left, right = make_intervals(), make_intervals()
    dfs = (
        spark.createDataFrame(rows, "key string, start long, stop long")
        for rows in (left, right)
    )
    pairs = [
        (*a, *b, min(a[2], b[2]) - max(a[1], b[1]))
        for a in left
        for b in right
        if a[0] == b[0] is not None
    ]
    actual = overlap_join(*dfs, ["key"]).select("left.*", "right.*", "overlap")
    assert_same_rows(actual, [pair for pair in pairs if pair[-1] > 0])


def test_returns_match_fifo_reference_and_preserve_unit_totals(spark):
    rng = random.Random(0)
    quantities = [1, 1, 2, 5, 30, -1, -1, -3, -40, 0, None]
    lines = [
        line(
            f"#{i}",
            rng.choice(["A", "A", "A", "", None]),
            row_seq=i,
            email=rng.choice(SKEWED_KEYS[:-1]),
            sku_qty=rng.choice(quantities),
            sku_revenue=rng.choice([7.0, 12.5, None]),
            created_timestamp=rng.choice(
                [datetime(2024, 1, 1) + timedelta(hours=7 * n) for n in range(90)]
                + [None]
            ),
        )
        for i in range(1500)
    ]
    purchase_queues, expected = defaultdict(deque), []
    valid_lines = [
        record
        for record in lines
        if record["sku_qty"]
        and record["created_timestamp"]
        and record["sku"] is not None
    ]
    for record in sorted(valid_lines, key=lambda record: record["created_timestamp"]):
        key = (record["email"], record["sku"])
        unmatched_units = -record["sku_qty"]
        if unmatched_units < 0:
            purchase_queues[key].append([record, record["sku_qty"]])
        while unmatched_units > 0 and purchase_queues[key]:
            purchase, remaining = purchase_queues[key].popleft()
            units = min(remaining, unmatched_units)
            if remaining > units:
                purchase_queues[key].appendleft([purchase, remaining - units])
            days = (
                record["created_timestamp"].date()
                - purchase["created_timestamp"].date()
            ).days
            revenue = (
                purchase["sku_revenue"]
                and units * purchase["sku_revenue"] / purchase["sku_qty"]
            )
            expected.append(
                (record["row_seq"], purchase["row_seq"], *key, units, days, revenue)
            )
            unmatched_units -= units
        if unmatched_units > 0:
            expected.append(
                (record["row_seq"], None, *key, unmatched_units, None, None)
            )
    actual = match_returns_to_purchases(
        make_dataframe(spark, LINE_SCHEMA, lines)
    ).collect()
    assert_same_rows(actual, expected)
    assert sum(match.units for match in actual) == -sum(
        min(record["sku_qty"], 0) for record in valid_lines
    )
