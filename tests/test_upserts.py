"""Upserts of re-exports are order-independent, idempotent and recoverable after a failure."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, day

from tests.shops import (
    make_edge_case_shop,
    make_dataframe,
    row,
    staff_rules,
    write_shop,
)
from tests.support import assert_same_rows, sql_rows
from tillscope import Settings, Shop
from tillscope.incremental import upserts
from tillscope.operators.transactions import transaction_master
from tillscope.plans.updates import jobs
from tillscope.sources.partitioned import (
    MergeTable,
    partition_by_hash,
    partition_by_order,
)


def test_merge_orders_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    shop = Shop(spark, awkward_dir)
    orders = MergeTable(
        spark, str(tmp_path), partition_by_order(Settings(orders_per_partition=230))
    )
    orders.replace_all(upserts.original_orders(shop.export))
    is_late = day("exported_at") > 15
    is_odd = col("row_seq") % 2 == 1
    for batch_filter in (is_late & is_odd, ~is_late, is_late & ~is_odd, ~is_late):
        upserts.merge_orders(orders, shop.reexports.filter(batch_filter))
    assert_same_rows(
        orders.read(), sql_rows(awkward_dir, "SELECT * FROM order_export_upsert")
    )


def test_rows_without_order_id_are_quarantined_once(spark, tmp_path):
    no_id_row = row(None, row_seq=7, exported_at=datetime(2025, 1, 6))
    reexports = make_dataframe(
        spark,
        "order_reexports",
        [no_id_row, no_id_row, {**no_id_row, "row_seq": 8, "transaction_id": "#1"}],
    )
    quarantine = MergeTable(spark, str(tmp_path), partition_by_hash("row_seq"))
    for _ in range(2):
        upserts.quarantine_missing_order_ids(quarantine, reexports)
    assert_same_rows(
        quarantine.read().select("row_seq", "reason"), [(7, "no_order_id")]
    )


def test_stale_export_does_not_restore_excluded_staff_order(spark, tmp_path):
    lines, amendments = (
        MergeTable(spark, str(tmp_path / name), partition_by_order())
        for name in ("lines", "amendments")
    )
    ledger = upserts.SalesLedger(
        lines, amendments, staff_rules(spark, email_contains=["@staff."])
    )
    export = make_dataframe(spark, "order_export", [row("#1"), row("#2")])
    lines.replace_all(upserts.with_origin(transaction_master(export), "export"))
    newer = row(
        "#1", row_seq=1, email="x@staff.example", exported_at=datetime(2025, 1, 13)
    )
    for version in (newer, row("#1", row_seq=2, exported_at=datetime(2025, 1, 6))):
        ledger.merge(make_dataframe(spark, "order_reexports", [version]))
    assert_same_rows(
        lines.read().select("origin", "transaction_id"), [("export", "#2")]
    )


def test_customer_stats_recover_from_failure_between_stats_and_lines_commits(
    spark, awkward_dir, tmp_path
):
    jobs.customer_stats_upsert(spark, awkward_dir, str(tmp_path))
    max(tmp_path.glob("*/current_lines/*/_SUCCESS")).unlink()
    expected = sql_rows(
        awkward_dir,
        "SELECT * REPLACE ('unchanged' AS change_kind) FROM customer_stats_upsert",
    )
    for _ in range(2):
        assert_same_rows(
            jobs.customer_stats_upsert(spark, awkward_dir, str(tmp_path)), expected
        )


def test_customer_stats_upsert_reads_only_affected_partitions(
    spark, awkward_dir, tmp_path
):
    settings = Settings(orders_per_partition=230)
    initial_shop = make_edge_case_shop(seed=1) | {"order_reexports": []}
    jobs.customer_stats_upsert(
        spark, write_shop(tmp_path / "in", **initial_shop), str(tmp_path), settings
    )
    # Corrupt the oldest partition so that any attempt to read it fails.
    oldest_files = list(tmp_path.glob("*/current_lines/*/*=0/*.parquet"))
    assert [path.write_bytes(b"unreadable") for path in oldest_files]
    updated_stats = jobs.customer_stats_upsert(
        spark, awkward_dir, str(tmp_path), settings
    )
    assert_same_rows(
        updated_stats, sql_rows(awkward_dir, "SELECT * FROM customer_stats_upsert")
    )


def test_merge_products_backfills_name_and_preserves_category(spark, tmp_path):
    schema = "product_h0 string, product_h1 string, sku string, common_text_desc string"
    products = MergeTable(spark, str(tmp_path), partition_by_hash("sku"))
    products.replace_all(
        spark.createDataFrame(
            [("OTHER", "OTHER", "A", None), ("OTHER", "OTHER", "B", "Hat")], schema
        )
    )
    before = products.read()
    reexports = make_dataframe(
        spark, "order_reexports", [row("#1", sku, item_name="Bundle") for sku in "ABC"]
    )
    upserts.merge_products(products, reexports)
    assert_same_rows(
        upserts.label_changes(before, products.read(), "sku").drop("product_h0"),
        [
            ("OTHER", "A", "Bundle", "updated"),
            ("OTHER", "B", "Hat", "unchanged"),
            ("BUNDLE", "C", "Bundle", "inserted"),
        ],
    )
    products.replace_all(before.union(before))
    with pytest.raises(upserts.DuplicateKeyError):
        upserts.merge_products(products, reexports)
