"""Query plan scalability: scan pruning, size-checked broadcasts and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.shops import row, write_shop
from tests.support import data_dir, get_query_plan
from tillscope import Shop
from tillscope import shop as shop_module
from tillscope.operators.customers import customer_sales_stats
from tillscope.operators.lift import sales_summary
from tillscope.operators.transactions import transaction_master
from tillscope.plans import registry
from tillscope.scaling.joins import lookup_table, skew_join
from tillscope.sources.inputs import read_input


def make_shop_without_broadcast(spark, sql_conf: dict[str, str]) -> Shop:
    """Return the sample shop in a session whose auto-broadcast threshold is far below the size of its data."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "10k",
        "shuffle.partitions": "32",
        **sql_conf,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return Shop(session, data_dir("sf0.1"))


@pytest.fixture(scope="module")
def large_shop(spark):
    aqe_conf = {
        "adaptive.advisoryPartitionSizeInBytes": "20k",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    return make_shop_without_broadcast(spark, aqe_conf)


def test_lift_prunes_scan_and_avoids_sort_aggregates_and_windows(large_shop):
    plan = get_query_plan(sales_summary(large_shop.lines))
    assert "GreaterThanOrEqual(sku_baseprice,0.00)" in plan
    assert not re.search(
        "billing_|item_name|financial_status|SortAggregate|Window", plan
    )


def test_unpriced_lines_are_not_shuffled_before_aggregation(large_shop):
    plan = get_query_plan(
        customer_sales_stats(large_shop.purchases, large_shop.catalog)
    )
    assert "SortMergeJoin" not in plan
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {"email"}


def test_duplicate_detection_is_exact_without_grouping_by_string_columns(
    spark, tmp_path
):
    addresses = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "abc"),
        ("", "abc"),
        ("-", "abc"),
        ("abc", None),
        ("ab", "c"),
    ]
    rows = [
        row("#1", billing_street=street, billing_address1=address)
        for street, address in addresses
    ]
    rows += [
        row("#2", created_timestamp=f"2024-03-10 02:30:00.00000{micros}")
        for micros in (1, 2)
    ]
    reconciliation = registry.jobs()["order_reconciliation"](
        spark, write_shop(tmp_path, order_export=rows)
    )
    assert not re.search(
        r"Keys \[\d+\]: .*(billing_|shipping_|item_name)",
        get_query_plan(reconciliation),
    )
    assert {
        order.transaction_id: order.repeated_rows for order in reconciliation.collect()
    } == {"#1": 1, "#2": 0}


def with_skewed_order_key(export):
    skewed_key = when(col("row_seq") % 3 == 0, "#hot").otherwise(col("transaction_id"))
    return export.withColumn("transaction_id", skewed_key).repartition(16, "row_seq")


def largest_task_share(df) -> float:
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash("*"))
    )
    sizes = [size for _, size, _ in partition_stats.collect()]
    return max(sizes) / sum(sizes)


def test_skewed_order_is_priced_in_parallel_without_aqe(spark):
    shop = make_shop_without_broadcast(spark, {"adaptive.enabled": "false"})
    assert (
        largest_task_share(transaction_master(with_skewed_order_key(shop.export))) < 0.1
    )


def test_skew_join_to_aggregate_splits_hot_key_unlike_plain_join(large_shop):
    skewed_df = with_skewed_order_key(large_shop.export).select(
        "transaction_id", "row_seq", "email"
    )
    totals = skewed_df.groupBy("transaction_id").count()
    assert largest_task_share(skewed_df.join(totals, "transaction_id")) > 1 / 3
    assert largest_task_share(skew_join(skewed_df, totals, "transaction_id")) < 0.1


def test_lookup_table_is_broadcast_only_within_size_limit(large_shop):
    def get_join_plan(limit_bytes):
        return get_query_plan(
            large_shop.export.join(lookup_table(large_shop.scope, limit_bytes), "sku")
        )

    assert "BroadcastHashJoin" in get_join_plan(10_000_000)
    assert "BroadcastHashJoin" not in get_join_plan(10_000)


@pytest.mark.parametrize(
    "job", ["customer_master", "gap_opportunities", "build_master_tables"]
)
def test_customer_jobs_scan_export_twice(
    spark, awkward_dir, monkeypatch, tmp_path, job
):
    registry.jobs()["transaction_master"](spark, awkward_dir, str(tmp_path))
    options = {"tables": ["customer_master"]} if job == "build_master_tables" else {}
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_read_input(session, path, name, settings):
        df = read_input(session, path, name, settings)
        return df.mapInArrow(count_rows, df.schema) if name == "order_export" else df

    monkeypatch.setattr(shop_module, "read_input", spy_read_input)
    registry.jobs()[job](spark, awkward_dir, str(tmp_path), **options).collect()
    assert (
        rows_read.value
        == 2 * spark.read.parquet(f"{awkward_dir}/order_export.parquet").count()
    )
