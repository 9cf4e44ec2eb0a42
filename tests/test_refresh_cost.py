"""A refresh writes, shuffles and computes no more than it must, and what it saves changes no result."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from tests.shops import make_dataframe, line, row
from tests.support import assert_same_rows, count_shuffled_rows
from tillscope import Settings, Shop
from tillscope.incremental import upserts
from tillscope.operators import attribution, baskets, promotions
from tillscope.operators.customer_orders import CustomerOrders
from tillscope.operators.staff import EMPTY_STAFF_RULES
from tillscope.plans.warehouse import jobs
from tillscope.scaling import joins
from tillscope.sources import files
from tillscope.sources.masters import LINES, MasterFolder
from tillscope.sources.schemas import MASTER_SCHEMAS
from tillscope.sources.tables import write_table


def write_lines_master(spark, folder, *orders):
    write_table(
        make_dataframe(spark, MASTER_SCHEMAS[LINES], [line(order) for order in orders]),
        f"{folder}/masters/{LINES}",
    )


@pytest.mark.parametrize(
    "exported, amended, kind",
    [
        ([-5, 9], [-7, 3], "bigint"),
        ([1], [8, 9], "bigint"),
        ([], [1, 2], "bigint"),
        ([2**63 - 2], [0, 1], "decimal"),
    ],
)
def test_amendments_follow_the_export_in_plain_numbers_where_those_fit(
    spark, exported, amended, kind
):
    export = make_dataframe(
        spark, "order_export", [row("#1", quantity=at, row_seq=at) for at in exported]
    )
    followups = make_dataframe(
        spark, "order_reexports", [row("#2", quantity=at, row_seq=at) for at in amended]
    )
    merged = upserts.merged_export(export, upserts.amended_orders(followups))
    assert dict(merged.dtypes)["row_seq"].startswith(kind)
    by_position = {entry.row_seq: entry.sku_qty for entry in merged.collect()}
    assert [
        by_position[position] for position in sorted(by_position)
    ] == exported + amended


def test_too_many_amended_orders_to_broadcast_do_not_shuffle_the_export(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    numbered = {
        "row_seq": col("id"),
        "transaction_id": when(col("id") > 0, col("id").cast("string")),
    }
    ordinary = make_dataframe(spark, "order_reexports", [row("#1")])
    export = ordinary.withColumn(
        "id", explode(sequence(lit(0), lit(19_999)))
    ).withColumns(numbered)
    amendments = upserts.amended_orders(
        export.filter("id % 20 = 1").withColumn("sku_qty", lit(2))
    )
    quantities = upserts.merged_export(export, amendments).groupBy("sku_qty").count()
    assert 1_000 < count_shuffled_rows(spark, quantities.collect) < 6_000
    assert_same_rows(quantities, [(1, 19_000), (2, 1_000)])


def test_customers_are_the_same_if_the_unqualified_orders_are_too_many_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    expected = Shop(spark, awkward_dir).customers.collect()
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 128)
    assert_same_rows(Shop(spark, awkward_dir).customers, expected)


def test_orders_are_counted_for_more_categories_than_a_number_has_bits(spark):
    groups = [f"G{number:02d}" for number in range(70)]
    settings = Settings(
        category_keywords=tuple((group.lower(), group) for group in groups)
    )
    catalog = make_dataframe(
        spark,
        "product_catalog",
        [{"sku": group, "hier1_type": group} for group in groups],
    )
    bought = [
        ("#1", "G00"),
        ("#1", "G60"),
        ("#1", "G61"),
        ("#1", "G61"),
        ("#2", "G61"),
        ("#3", "G69"),
    ]
    export = make_dataframe(
        spark, "order_export", [row(*purchase) for purchase in bought]
    )
    customer = (
        CustomerOrders.from_export(export, catalog, EMPTY_STAFF_RULES, settings)
        .customer_master()
        .first()
        .asDict()
    )
    counts = {
        name[-3:]: count
        for name, count in customer.items()
        if name.startswith("transcount_") and count
    }
    assert (
        counts == {"g00": 1, "g60": 1, "g61": 2, "g69": 1}
        and customer["tot_trans_count"] == 3
    )


def test_recipients_who_bought_nothing_are_not_shuffled(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shop = Shop(session, awkward_dir)
    strangers = session.range(50_000).selectExpr(
        "'X' AS event_name", "concat(id, '@shop.example') AS email"
    )
    conversions = attribution.event_conversions(
        shop.lines, shop.offers, shop.audience.unionByName(strangers)
    )
    assert count_shuffled_rows(session, conversions.collect) < 10_000
    assert_same_rows(
        conversions,
        attribution.event_conversions(shop.lines, shop.offers, shop.audience),
    )


def test_a_refresh_lists_the_recipients_and_counts_the_baskets_once(
    spark, awkward_dir, monkeypatch
):
    calls = Counter()

    def counted(operator):
        def call(*arguments):
            calls[operator.__name__] += 1
            return operator(*arguments)

        return call

    monkeypatch.setattr(
        promotions, "unpivot_audience", counted(promotions.unpivot_audience)
    )
    monkeypatch.setattr(
        baskets, "basket_correlations", counted(baskets.basket_correlations)
    )
    jobs.refresh_master_tables(spark, awkward_dir)
    assert calls == {"unpivot_audience": 1, "basket_correlations": 1}


def test_stored_lines_skip_idle_dictionaries_and_ranges_and_are_still_filtered_right(
    spark, tmp_path
):
    lines = spark.range(50_000, numPartitions=1).selectExpr(
        "concat('#', id div 9) AS transaction_id",
        "if(id = 7, NULL, 'A') AS sku",
        "id AS sku_qty",
    )
    stored = write_table(lines, str(tmp_path))
    order, sku, quantity = map(
        pq.read_metadata(next(tmp_path.glob("*.parquet"))).row_group(0).column, range(3)
    )
    assert sku.has_dictionary_page and not order.has_dictionary_page
    assert quantity.is_stats_set and not sku.is_stats_set
    conditions = [
        "transaction_id = '#5000'",
        "sku IS NULL",
        "sku >= 'A' AND sku_qty >= 30000",
    ]
    assert [stored.filter(condition).count() for condition in conditions] == [
        9,
        1,
        20_000,
    ]
