"""Jobs that upsert follow-up exports. Each runs an initial load if its target table is missing from `output_dir`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from tillscope.incremental import upserts
from tillscope.plans.output import resolve_output_dir
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop
from tillscope.sources.partitioned import (
    PartitionSpec,
    MergeTable,
    partition_by_hash,
    partition_by_order,
)


def _open(
    shop: Shop,
    path: str,
    partition_spec: PartitionSpec,
    load_initial_rows: Callable[[], DataFrame],
) -> MergeTable:
    table = MergeTable(shop.spark, path, partition_spec)
    if not table.exists():
        table.replace_all(load_initial_rows())
    return table


def _open_sales_ledger(shop: Shop, ledger_dir: str) -> upserts.SalesLedger:
    return upserts.SalesLedger.open(
        shop.spark, ledger_dir, lambda: shop.lines, shop.staff, shop.settings
    )


def order_export_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    runs: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert follow-up exports into the order table, fully replacing changed orders and inserting missing ones.

    The exports are merged in `runs` batches, so an interruption loses only the batch in progress.
    """
    shop = Shop(spark, input_dir, settings)
    base_dir = resolve_output_dir(spark, output_dir)
    batch_id_col = pmod(xxhash64("exported_at"), runs)
    batches = [
        shop.reexports.filter(batch_id_col == batch_id) for batch_id in range(runs)
    ]
    orders = _open(
        shop,
        f"{base_dir}/current_orders",
        partition_by_order(settings),
        lambda: upserts.original_orders(shop.export),
    )
    upserts.quarantine_missing_order_ids(
        MergeTable(
            spark, f"{base_dir}/reexport_quarantine", partition_by_hash("row_seq")
        ),
        shop.reexports,
    )
    for batch in batches:
        upserts.merge_orders(orders, batch)
    return orders.read()


def transaction_master_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the transaction master, repricing only the orders affected by follow-up exports."""
    shop = Shop(spark, input_dir, settings)
    ledger = _open_sales_ledger(
        shop, f"{resolve_output_dir(spark, output_dir)}/current_transactions"
    )
    ledger.merge(shop.reexports)
    return ledger.lines.read()


def customer_stats_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh stored statistics only for customers whose orders were changed, reassigned or added.

    The job keeps its own copy of the order lines because it needs their state before each merge.
    """
    shop = Shop(spark, input_dir, settings)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/current_customers"
    ledger = _open_sales_ledger(shop, job_dir)
    partition_spec = partition_by_hash("email", buckets=settings.key_buckets)
    stats = _open(
        shop,
        f"{job_dir}/stats",
        partition_spec,
        lambda: ledger.customer_stats(ledger.lines.read(), shop.catalog),
    )
    previous_stats = stats.read()
    ledger.merge_with_stats(shop.reexports, stats, shop.catalog)
    return upserts.label_changes(
        previous_stats, stats.read().drop("by_partition"), "email"
    )


def product_master_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Insert newly sold SKUs into the product master without reclassifying existing ones."""
    shop = Shop(spark, input_dir, settings)
    base_dir = resolve_output_dir(spark, output_dir)
    products = _open(
        shop,
        f"{base_dir}/current_products",
        partition_by_hash("sku"),
        lambda: shop.products,
    )
    previous_products = products.read()
    upserts.merge_products(products, shop.reexports, settings)
    return upserts.label_changes(previous_products, products.read(), "sku")


def revenue_restatement(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how follow-up exports changed historical daily orders, units and revenue."""
    shop = Shop(spark, input_dir)
    return upserts.revenue_restatement(
        shop.export, shop.reexports, shop.staff, settings
    )
