"""A stream interrupted between writing a batch and committing its checkpoint neither loses nor duplicates rows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.shops import (
    LINE_SCHEMA,
    make_arrow_table,
    make_edge_case_shop,
    line,
    row,
    write_shop,
)
from tests.support import (
    assert_same_rows,
    collect_result,
    get_query_plan,
    run_concurrently,
    sql_rows,
)
from tillscope import Settings, Shop
from tillscope.plans import registry
from tillscope.sources.partitioned import (
    MergeTable,
    PartitionedTable,
    partition_by_time,
)
from tillscope.streaming.feeds import ChangedInputError, replay
from tillscope.streaming.operators import upsert_weekly_demand

STREAMING_JOBS = {
    name: job for name, job in registry.jobs().items() if name.startswith("stream_")
}


@pytest.fixture(scope="module")
def runs(spark, awkward_dir, tmp_path_factory):
    """Interrupt each streaming job right after it writes its second batch, resume it, and return both sets of runs."""
    output_dir = str(tmp_path_factory.mktemp("streams"))
    original_write = PartitionedTable._write

    def write_then_interrupt(table, df, version, *args):
        original_write(table, df, version, *args)
        if version == 1 and table.path.endswith("/table"):
            raise InterruptedError("stopped for the test")

    def run_job(name):
        return collect_result(
            STREAMING_JOBS[name](
                spark,
                awkward_dir,
                output_dir,
                Settings(orders_per_partition=300, key_buckets=3),
            )
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "_write", write_then_interrupt)
        interrupted = run_concurrently(run_job, STREAMING_JOBS)
    return interrupted, run_concurrently(run_job, STREAMING_JOBS)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_replayed_batch_is_applied_exactly_once(name, runs, awkward_dir):
    interrupted, resumed = runs
    assert "stopped for the test" in str(interrupted[name].exception())
    assert_same_rows(
        resumed[name].result().rows, sql_rows(awkward_dir, f"SELECT * FROM {name}")
    )


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["few orders", "many orders and a huge one"]
)
def test_batch_is_priced_with_one_shuffle_except_for_oversized_groups(
    spark, tmp_path, monkeypatch, is_large
):
    tables = make_edge_case_shop(seed=1)
    original_write = MergeTable._write
    write_stats = []
    for record in tables["order_export"][::3]:
        record["transaction_id"] = "#7"
    if is_large:
        monkeypatch.setattr("tillscope.sources.partitioned.BROADCAST_LIMIT_BYTES", 100)
        monkeypatch.setattr(
            "tillscope.streaming.operators.LOT_ROWS", len(tables["order_export"]) // 4
        )

    def spy_write(table, df, version, replaced, prepartitioned_dfs):
        write_stats.append(
            (
                sum(
                    get_query_plan(part_df).count("hashpartitioning")
                    for part_df in prepartitioned_dfs
                ),
                df.isEmpty(),
            )
        )
        original_write(table, df, version, replaced, prepartitioned_dfs)

    monkeypatch.setattr(MergeTable, "_write", spy_write)
    input_dir = write_shop(tmp_path / "in", **tables)
    master = STREAMING_JOBS["stream_transaction_master"](
        spark, input_dir, str(tmp_path), Settings(orders_per_partition=300)
    )
    assert_same_rows(
        master, sql_rows(input_dir, "SELECT * FROM stream_transaction_master")
    )
    assert write_stats[-1] == (1, not is_large)


def test_ingests_late_arriving_files(spark, tmp_path):
    input_dir = write_shop(
        tmp_path / "in", order_export=[row("#1")], product_catalog=[{"sku": "A"}]
    )
    initial_stats = STREAMING_JOBS["stream_customer_stats"](
        spark, input_dir, str(tmp_path)
    ).first()
    late_rows = [
        line(order_id, created_timestamp="2019-01-01") for order_id in ("#1", "#0")
    ]
    pq.write_table(
        make_arrow_table(LINE_SCHEMA, late_rows),
        tmp_path / "stream_customer_stats" / "feed" / "late.parquet",
    )
    assert_same_rows(
        STREAMING_JOBS["stream_customer_stats"](spark, input_dir, str(tmp_path)),
        [(initial_stats.email, 2, initial_stats.last_trans_date)],
    )


def test_ingests_rows_added_between_runs(spark, awkward_dir, tmp_path):
    tables = make_edge_case_shop(seed=1)
    for name in ("order_export", "order_reexports"):
        tables[name] = [
            record for record in tables[name] if str(record["transaction_id"])[-1] < "5"
        ]
    initial_dir = write_shop(tmp_path / "earlier", **tables)

    def run_twice(name):
        STREAMING_JOBS[name](spark, initial_dir, str(tmp_path))
        return collect_result(STREAMING_JOBS[name](spark, awkward_dir, str(tmp_path)))

    for name, future in run_concurrently(run_twice, STREAMING_JOBS).items():
        assert_same_rows(
            future.result().rows, sql_rows(awkward_dir, f"SELECT * FROM {name}")
        )


def test_sku_level_basket_is_counted_once_when_clock_moves_backwards(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "1")

    def run_job(skus):
        rows, catalog = [row("#1", sku) for sku in skus], [
            {"sku": sku} for sku in "XYZ"
        ]
        input_dir = write_shop(
            tmp_path / skus, order_export=rows, product_catalog=catalog
        )
        return STREAMING_JOBS["stream_basket_correlations"](
            session, input_dir, str(tmp_path), Settings(hierarchy_level="sku")
        )

    run_job("X")
    # Set the first batch's checkpoint timestamp to the year 2100.
    offsets_dir = tmp_path / "stream_basket_correlations" / "checkpoint" / "offsets"
    (offsets_dir / "0").write_text(
        re.sub(
            r'(?<="batchTimestampMs":)\d+',
            "4102444800000",
            (offsets_dir / "0").read_text(),
        )
    )
    (offsets_dir / ".0.crc").unlink()
    assert_same_rows(
        run_job("XYX"), [(left, 1, right, 1, 1.0) for left in "XY" for right in "XY"]
    )
    with pytest.raises(ChangedInputError):
        run_job("ZYX")


def test_rejects_new_checkpoint_for_existing_table(spark, tmp_path):
    export = Shop(spark, write_shop(tmp_path / "in", order_export=[row("#1")])).export
    demand_table = MergeTable(
        spark, str(tmp_path / "table"), partition_by_time("window_start", "sku")
    )
    replay(
        export,
        lambda feed: upsert_weekly_demand(feed, demand_table),
        str(tmp_path / "first"),
    )
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        replay(
            export,
            lambda feed: upsert_weekly_demand(feed, demand_table),
            str(tmp_path / "second"),
        )
