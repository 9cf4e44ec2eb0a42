"""Test watermarked streams one input batch at a time: their state, persisted output and late data handling."""

import itertools
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.shops import (
    LINE_SCHEMA,
    SCHEMAS,
    make_arrow_table,
    make_dataframe,
    line,
    row,
)
from tests.support import assert_same_rows, run_concurrently
from tillscope import Settings
from tillscope.functions.dates import from_micros, to_micros
from tillscope.scaling.chains import with_chain
from tillscope.streaming.feeds import run_available_now, read_feed
from tillscope.streaming.followups import OrderFollowups
from tillscope.streaming.refills import RefillAlerts
from tillscope.streaming.sessions import MERGE_BEFORE_SHUFFLE, ShoppingSessions

# Daylight saving time begins an hour later in the test session's time zone.
START = datetime(2024, 3, 10, 1)
TICK = timedelta(microseconds=1)
SETTINGS = Settings(stream_delay_minutes=120, key_buckets=2)
FILE_NUMBERS = itertools.count()


def append_to_feed(spark, feed_dir, schema, rows):
    """Write rows to a new Parquet file in the feed directory and return the feed as a streaming DataFrame."""
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows), feed_dir / f"{next(FILE_NUMBERS)}.parquet"
    )
    return read_feed(spark, str(feed_dir), schema)


def sessions_close_and_late_rows_unite_them(spark, folder):
    def at_minute(offset):
        return START + timedelta(minutes=offset)

    def run_batch(*events):
        rows = [
            row(order_id, email=email, created_timestamp=timestamp)
            for email, order_id, timestamp in events
        ]
        sessions = ShoppingSessions(spark, str(folder), SETTINGS)
        run_available_now(
            sessions.keep(
                append_to_feed(spark, folder / "feed", SCHEMAS["order_export"], rows)
            ),
            f"{folder}/checkpoint",
        )
        return sessions

    after_gap = at_minute(60) + TICK
    sessions = run_batch(
        ("a", "#1", at_minute(0)),
        ("a", "#2", at_minute(30)),
        ("a", "#1", after_gap),
        ("", "#3", at_minute(9)),
    )
    split_sessions = [
        ("a", at_minute(0), at_minute(30), 2, 2, Decimal(20)),
        ("a", after_gap, after_gap, 1, 1, Decimal(10)),
    ]
    empty_email_session = ("", at_minute(9), at_minute(9), 1, 1, Decimal(10))
    assert sessions.closed.read().isEmpty() and sessions.still_open().count() == 3

    sessions = run_batch(("b", "#4", at_minute(900)))
    assert_same_rows(sessions.closed.read(), [*split_sessions, empty_email_session])
    assert sessions.still_open().count() == 1

    sessions = run_batch(
        ("a", "#2", at_minute(45)),
        ("b", "#5", at_minute(880)),
        ("c", "#6", datetime(1950, 1, 1)),
    )
    late_sessions = [
        ("a", at_minute(0), after_gap, 2, 4, Decimal(40)),
        ("c", *[datetime(1950, 1, 1)] * 2, 1, 1, Decimal(10)),
    ]
    assert_same_rows(sessions.closed.read(), [*late_sessions, empty_email_session])
    assert_same_rows(
        sessions.read(),
        [
            *late_sessions,
            empty_email_session,
            ("b", at_minute(880), at_minute(900), 2, 2, Decimal(20)),
        ],
    )
    assert sessions.arrivals.log.read().groupBy().sum(
        "row_count", "late_count"
    ).first() == (8, 2)


def followups_match_expire_and_are_corrected(spark, folder):
    def at_day(offset):
        return START + timedelta(days=offset)

    def run_batch(order_events, followup_events):
        export = [
            row(order_id, created_timestamp=timestamp)
            for order_id, timestamp in order_events
        ]
        reexports = [
            row(order_id, exported_at=timestamp)
            for order_id, timestamp in followup_events
        ]
        feeds = {"order_export": export, "order_reexports": reexports}
        followups = OrderFollowups(spark, str(folder), SETTINGS)
        streams = (
            append_to_feed(spark, folder / name, SCHEMAS[name], rows)
            for name, rows in feeds.items()
        )
        run_available_now(followups.keep(*streams), f"{folder}/checkpoint")
        return followups

    def count_orders_in_state():
        return (
            spark.read.format("statestore")
            .load(f"{folder}/checkpoint", joinSide="left")
            .count()
        )

    order_events = [
        ("#1", at_day(0)),
        ("#1", at_day(0)),
        ("#2", at_day(0)),
        (None, at_day(0)),
    ]
    followups = run_batch(
        order_events,
        [("#1", at_day(180)), ("#2", at_day(180) + TICK), ("#3", at_day(170))],
    )
    matched, outside_window = ("#1", at_day(0), at_day(180), "matched", 180), (
        "#2",
        None,
        at_day(180) + TICK,
        "followup_only",
        None,
    )
    unmatched = [
        ("#2", at_day(0), None, "order_only", None),
        ("#3", None, at_day(170), "followup_only", None),
    ]
    assert_same_rows(followups.decided.read(), [matched])
    assert_same_rows(followups.read(), [matched, outside_window, *unmatched])
    assert count_orders_in_state() == 2

    followups = run_batch([("#4", at_day(400))], [("#5", at_day(400))])
    assert_same_rows(followups.decided.read(), [matched, outside_window, *unmatched])
    assert count_orders_in_state() == 1

    followups = run_batch(
        [("#3", at_day(170)), ("#5", at_day(300))], [("#2", at_day(7))]
    )
    corrected = [
        ("#2", at_day(0), at_day(7), 7),
        ("#3", at_day(170), at_day(170), 0),
        ("#5", at_day(300), at_day(400), 100),
    ]
    late_matches = [(*pair, "matched", days) for *pair, days in corrected]
    assert_same_rows(followups.decided.read(), [matched, outside_window, *late_matches])
    late_counts = followups.arrivals.log.read().groupBy("feed").sum("late_count")
    assert_same_rows(late_counts, [("order_export", 2), ("order_reexports", 1)])


def timers_alert_silent_customers_and_late_lines_withdraw_alerts(spark, folder):
    catalog = make_dataframe(
        spark, "product_catalog", [{"sku": "A", "hier1_type": "BALM"}]
    )

    def at_day(offset):
        return date(1969, 11, 1) + timedelta(days=offset)

    def run_batch(**day_offset_by_email):
        rows = [
            line("#1", email=email, created_timestamp=str(at_day(offset)))
            for email, offset in day_offset_by_email.items()
        ]
        alerts = RefillAlerts(spark, str(folder), SETTINGS)
        run_available_now(
            alerts.keep(
                append_to_feed(spark, folder / "feed", LINE_SCHEMA, rows), catalog
            ),
            f"{folder}/checkpoint",
        )
        return alerts.read().drop("hier1_type")

    def read_timer_keys():
        state = spark.read.format("statestore").load(f"{folder}/checkpoint")
        return sorted(date.fromordinal(entry.key.day) for entry in state.collect())

    assert_same_rows(run_batch(ann=0, bob=0, cy=90), [])
    assert read_timer_keys() == [at_day(0), at_day(90)]
    assert_same_rows(
        run_batch(cy=91),
        [("ann", at_day(0), at_day(90), None), ("bob", at_day(0), at_day(90), None)],
    )
    assert read_timer_keys() == [at_day(90), at_day(91)]
    expected_alerts = [
        ("bob", at_day(0), at_day(90), at_day(95)),
        ("dee", at_day(-10), at_day(80), None),
    ]
    assert_same_rows(run_batch(ann=90, bob=95, dee=-10), expected_alerts)


SCENARIOS = [
    sessions_close_and_late_rows_unite_them,
    followups_match_expire_and_are_corrected,
    timers_alert_silent_customers_and_late_lines_withdraw_alerts,
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    session = spark.newSession()
    folders = {scenario: tmp_path_factory.mktemp("story") for scenario in SCENARIOS}
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return run_concurrently(
        lambda scenario: scenario(session, folders[scenario]), SCENARIOS
    )


@pytest.mark.parametrize("story", SCENARIOS)
def test_streaming_scenario_across_restarts(outcomes, story):
    outcomes[story].result()


def test_timestamp_ntz_round_trips_through_microseconds(spark):
    timestamps = [
        datetime.min,
        datetime(1970, 1, 1) - TICK,
        START + timedelta(minutes=90),
        datetime.max,
    ]
    micros = to_micros(col("time").cast("timestamp_ntz"))
    actual = spark.createDataFrame(
        [(str(timestamp),) for timestamp in timestamps], "time string"
    ).select(micros, from_micros(micros))
    expected = [
        ((timestamp - datetime(1970, 1, 1)) // TICK, timestamp)
        for timestamp in timestamps
    ]
    assert (
        list(zip(*(column.to_pylist() for column in actual.toArrow().columns)))
        == expected
    )


def test_hot_key_sessions_merge_before_shuffle_without_explicit_config(spark, tmp_path):
    spark.conf.unset(MERGE_BEFORE_SHUFFLE)
    timestamps = [START + timedelta(minutes=offset) for offset in range(500)]
    rows = [
        row("#1", email="hot", created_timestamp=timestamp) for timestamp in timestamps
    ]
    sessions = ShoppingSessions(spark, str(tmp_path), SETTINGS)
    writer = sessions.keep(
        append_to_feed(spark, tmp_path / "feed", SCHEMAS["order_export"], rows)
    )
    assert spark.conf.get(MERGE_BEFORE_SHUFFLE) == "true"
    run_available_now(writer, f"{tmp_path}/checkpoint")
    assert_same_rows(
        sessions.read(), [("hot", timestamps[0], timestamps[-1], 1, 500, Decimal(5000))]
    )


def test_closing_session_does_not_process_rows_of_later_open_sessions(
    spark, tmp_path, monkeypatch
):
    row_counts = []

    def with_chain_spy(intervals, *args):
        row_counts.append(intervals.filter("transaction_id IS NOT NULL").count())
        return with_chain(intervals, *args)

    monkeypatch.setattr("tillscope.streaming.sessions.with_chain", with_chain_spy)
    rows = [
        row("#1", created_timestamp=START),
        *[row("#2", created_timestamp=START + timedelta(days=1))] * 50,
    ]
    sessions = ShoppingSessions(spark, str(tmp_path), SETTINGS)
    run_available_now(
        sessions.keep(
            append_to_feed(spark, tmp_path / "feed", SCHEMAS["order_export"], rows)
        ),
        f"{tmp_path}/checkpoint",
    )
    assert_same_rows(
        sessions.closed.read(), [("ann@shop.example", START, START, 1, 1, Decimal(10))]
    )
    assert sum(row_counts) == 1
