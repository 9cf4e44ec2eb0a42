"""Sales anomaly detection and price history, tested on synthetic sales with known outages and prices."""

from datetime import date, timedelta

from pyspark.sql.functions import col

from tests.shops import LINE_SCHEMA, make_dataframe, line
from tests.support import assert_same_rows
from tillscope.functions.dates import sale_day
from tillscope.operators.products import sku_price_history
from tillscope.operators.series import detect_sales_anomalies


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def test_detects_outages_and_unexplained_spikes_in_low_volume_shop(spark):
    # Day offset -> (non-promoted, promoted) order counts, for days that differ from the baseline.
    count_overrides = {20: (0, 0), 31: (40, 1), 42: (8, 40), 53: (3, 0)}
    rows = [
        line(f"#{offset}-{sku}-{order_index}", sku, created_timestamp=str(day(offset)))
        for offset in range(70)
        for sku, order_count in zip(
            ("plain", "promoted"), count_overrides.get(offset, (8, 0))
        )
        for order_index in range(order_count)
    ]
    derived_columns = {
        "sale_date": sale_day(),
        "numevents": (col("sku") == "promoted").cast("int"),
    }
    daily_rows = detect_sales_anomalies(
        make_dataframe(spark, LINE_SCHEMA, rows).withColumns(derived_columns),
        as_of=day(114),
    ).collect()
    assert len(daily_rows) == 115 and {row.usual_orders for row in daily_rows} == {8}
    expected = {day(20): "low", day(31): "high", day(42): "promoted"} | {
        day(offset): "low" for offset in range(70, 115)
    }
    assert {
        row.sale_date: row.verdict for row in daily_rows if row.verdict != "usual"
    } == expected


def test_price_history_ignores_one_off_prices_but_includes_latest(spark):
    prices = [10, 10, 99, 10, 10, 12, 12, 15]
    rows = [
        line("#1", created_timestamp=str(day(offset)), sku_baseprice=price)
        for offset, price in enumerate(prices)
    ]
    assert_same_rows(
        sku_price_history(make_dataframe(spark, LINE_SCHEMA, rows)).drop("sku"),
        [
            (1, 10, None, day(0), day(4), 4, True),
            (2, 12, 10, day(5), day(6), 2, True),
            (3, 15, 12, day(7), day(7), 1, False),
        ],
    )
