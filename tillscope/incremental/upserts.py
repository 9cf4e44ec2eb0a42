"""Upsert follow-up exports into stored tables.

A follow-up export contains each of its orders in full, so rows that share `transaction_id` and `exported_at` form one
version of an order, and the latest version is kept. Merges are idempotent and independent of arrival order, and an
export can be merged in batches. Only the affected orders, customers and products are recomputed and written.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tillscope.functions.dates import sale_day
from tillscope.functions.measures import total
from tillscope.operators.customers import customer_sales_stats
from tillscope.operators.products import product_master
from tillscope.operators.staff import StaffRules
from tillscope.operators.transactions import filter_dated_lines, transaction_master
from tillscope.scaling.joins import SparseLookup, lookup_table, skew_join
from tillscope.scaling.scratch import materialize
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources.masters import MasterFolder
from tillscope.sources.partitioned import MergeTable, AffectedKeys, partition_by_order
from tillscope.sources.schemas import EXPORT_COLUMNS, TIMESTAMP

ORDER_KEY = ["transaction_id"]
MAX_LONG = 2**63 - 1


class DuplicateKeyError(ValueError):
    """Raised when a table that requires unique keys contains duplicates."""


def with_origin(df: DataFrame, origin: str) -> DataFrame:
    """Prepend an `origin` column ('export' or 'reexport') identifying the source table that `row_seq` refers to."""
    return df.select(lit(origin).alias("origin"), "*")


def original_orders(export: DataFrame) -> DataFrame:
    """Convert the order export to the stored order table's schema."""
    return with_origin(
        export.select(
            "row_seq", lit(None).cast(TIMESTAMP).alias("exported_at"), *EXPORT_COLUMNS
        ),
        "export",
    )


def amended_orders(reexports: DataFrame) -> DataFrame:
    """Convert follow-up rows with a non-null order ID to the stored order table's schema."""
    valid_rows = reexports.filter(col("transaction_id").isNotNull())
    return with_origin(
        valid_rows.select("row_seq", "exported_at", *EXPORT_COLUMNS), "reexport"
    )


def latest_versions(amendments: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each order's latest version."""
    latest = amendments.groupBy(*ORDER_KEY).agg(
        F.max("exported_at").alias("exported_at")
    )
    return (
        skew_join(amendments, latest, [*ORDER_KEY, "exported_at"], "left_semi")
        .select(*amendments.columns)
        .distinct()
    )


def _semi_join_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    return skew_join(
        df, lookup_table(orders.select(*ORDER_KEY).distinct()), ORDER_KEY, "left_semi"
    ).select(*df.columns)


def _anti_join_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    return SparseLookup(orders.select(*ORDER_KEY).distinct(), *ORDER_KEY).drop_from(df)


def _compute_row_seq_offset(export: DataFrame, amendments: DataFrame) -> int | Decimal:
    """Return the `row_seq` offset that sorts amendments last. Decimals are slow, so use one only to avoid overflow."""
    (max_export_seq,) = export.agg(F.max("row_seq")).first()
    min_amendment_seq, max_amendment_seq = amendments.agg(
        F.min("row_seq"), F.max("row_seq")
    ).first()
    if max_export_seq is None or min_amendment_seq is None:
        return 0
    offset = max(max_export_seq + 1 - min_amendment_seq, 0)
    return (
        offset
        if max(offset, max_amendment_seq + offset) <= MAX_LONG
        else Decimal(2**64)
    )


def merged_export(export: DataFrame, amendments: DataFrame) -> DataFrame:
    """Replace amended orders in the export with their latest versions, sequenced after all original rows."""
    merged = _anti_join_orders(original_orders(export), amendments).unionByName(
        amendments
    )
    seq_offset = when(
        col("origin") == "reexport", _compute_row_seq_offset(export, amendments)
    ).otherwise(0)
    return merged.select(
        (col("row_seq") + seq_offset).alias("row_seq"), *EXPORT_COLUMNS
    )


def merge_orders(orders: MergeTable, reexports: DataFrame) -> DataFrame:
    """Upsert the latest version of each order in `reexports` and return the current rows for those orders."""
    amendments = amended_orders(reexports)
    affected_orders = orders.locate(amendments) if orders.exists() else None
    if affected_orders:
        amendments = amendments.unionByName(
            orders.rows_for(affected_orders).filter(col("origin") == "reexport")
        )
    current = materialize(latest_versions(amendments))
    orders.merge(current, affected_orders)
    return current


def would_change(orders: MergeTable, reexports: DataFrame) -> bool:
    """Return whether any row in `reexports` is neither stored nor superseded in the amended orders table."""
    pending = amended_orders(reexports).select(*ORDER_KEY, "exported_at", "row_seq")
    if orders.exists():
        stored = orders.rows_for(pending).select(*pending.columns)
        pending = latest_versions(pending.union(stored)).subtract(stored)
    return not pending.isEmpty()


def amend_stored_lines(masters: MasterFolder, staff: StaffRules) -> None:
    """Idempotently apply amendments to the stored transaction master, repricing only the amended orders."""
    amendments = masters.amendments().read()
    unchanged = with_origin(
        _anti_join_orders(masters.lines_to_amend(), amendments), "export"
    )
    repriced = with_origin(
        transaction_master(amendments, staff, masters.settings), "reexport"
    )
    masters.store_amended_lines(unchanged.unionByName(repriced))


def quarantine_missing_order_ids(quarantine: MergeTable, reexports: DataFrame) -> None:
    """Quarantine follow-up rows that cannot be merged because their order ID is null, keyed by `row_seq`."""
    invalid_rows = reexports.filter(col("transaction_id").isNull()).distinct()
    quarantine.merge(invalid_rows.withColumn("reason", lit("no_order_id")))


@dataclass
class SalesLedger:
    """A stored transaction master and optional customer statistics, updated incrementally from follow-up exports.

    Attributes:
        lines: The transaction master with an `origin` column, keyed by order.
        amendments: The latest version of each amended order. Versions that produce no lines are retained as
            tombstones, so an older export cannot restore deleted lines.
        staff: Rules that identify the shop's internal orders.
        settings: The shop's pricing rules.
    """

    lines: MergeTable
    amendments: MergeTable
    staff: StaffRules
    settings: Settings = DEFAULTS

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        load_master: Callable[[], DataFrame],
        staff: StaffRules,
        settings: Settings,
    ) -> "SalesLedger":
        """Open the ledger in `folder`, initialising it from `load_master()` if it does not exist."""
        lines = MergeTable(
            spark, f"{folder}/current_lines", partition_by_order(settings)
        )
        if not lines.exists():
            lines.replace_all(with_origin(load_master(), "export"))
        return cls(
            lines,
            MergeTable(spark, f"{folder}/amended_orders", partition_by_order(settings)),
            staff,
            settings,
        )

    def merge(self, reexports: DataFrame) -> None:
        """Reprice the affected orders, and insert, replace or delete their lines."""
        affected_orders, repriced = self._reprice(reexports)
        self.lines.merge(repriced, affected_orders)

    def customer_stats(
        self,
        lines: DataFrame,
        catalog: DataFrame,
        other_partials: DataFrame | None = None,
    ) -> DataFrame:
        """Compute `customer_sales_stats`, with each partition's partial aggregates in the `by_partition` array.

        `other_partials` supplies aggregates for partitions not covered by `lines`, one row per `email` and partition.
        """
        keyed_lines = lines.withColumn(
            "email", struct("email", self.lines.layout.partition.alias("partition"))
        )
        partials = customer_sales_stats(keyed_lines, catalog).select(
            "email.*", "tot_trans_count", "last_trans_date"
        )
        return (
            (
                partials
                if other_partials is None
                else partials.unionByName(other_partials)
            )
            .groupBy("email")
            .agg(
                F.sum("tot_trans_count").alias("tot_trans_count"),
                F.max("last_trans_date").alias("last_trans_date"),
                collect_list(struct(*partials.drop("email").columns)).alias(
                    "by_partition"
                ),
            )
        )

    def merge_with_stats(
        self, reexports: DataFrame, stats: MergeTable, catalog: DataFrame
    ) -> None:
        """Like `merge`, but also refresh stored `customer_stats` for previous and current customers of affected orders.

        Only affected partitions of `lines` are read, since the statistics store partial aggregates for the rest.
        Statistics are written before the lines so that a retry can still identify an order's previous customer.
        """
        affected_orders, repriced = self._reprice(reexports)
        repriced = materialize(repriced)
        affected_customers = stats.locate(
            self.lines.rows_for(affected_orders).unionByName(repriced)
        )
        customer_lines = skew_join(
            self.lines.in_partitions(affected_orders.partitions),
            affected_customers.keys,
            "email",
            "left_semi",
        )
        unchanged = skew_join(
            customer_lines, affected_orders.keys, ORDER_KEY, "left_anti"
        )
        stored_partials = stats.rows_for(affected_customers).select(
            "email", inline("by_partition")
        )
        other_partials = stored_partials.filter(
            ~col("partition").isin(*affected_orders.partitions)
        )
        stats.merge(
            self.customer_stats(
                unchanged.unionByName(repriced), catalog, other_partials
            ),
            affected_customers,
        )
        self.lines.merge(repriced, affected_orders)

    def _reprice(self, reexports: DataFrame) -> tuple[AffectedKeys, DataFrame]:
        current = merge_orders(self.amendments, reexports)
        repriced = with_origin(
            transaction_master(current, self.staff, self.settings), "reexport"
        )
        return self.lines.locate(current), repriced


def merge_products(
    products: MergeTable, reexports: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Insert new SKUs from follow-up exports and backfill missing names, preserving existing categories."""
    stored = products.read().alias("stored")
    incoming = product_master(reexports, settings).alias("seen")
    is_new = col("stored.product_h1").isNull()
    fills_missing_name = (
        col("stored.common_text_desc").isNull()
        & col("seen.common_text_desc").isNotNull()
    )
    columns = [
        (
            name
            if name == "sku"
            else coalesce(f"stored.{name}", f"seen.{name}").alias(name)
        )
        for name in incoming.columns
    ]
    products.merge(
        incoming.join(stored, "sku", "left")
        .filter(is_new | fills_missing_name)
        .select(*columns)
    )
    duplicate = products.read().groupBy("sku").count().filter(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"The product master has {duplicate['count']} rows for SKU {duplicate['sku']!r}"
        )


def label_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Add a `change_kind` column to `after`: 'inserted', 'updated' or 'unchanged' relative to `before`."""
    values = struct(*after.drop(key).columns)
    change_kind = (
        when(col("before").isNull(), "inserted")
        .when(col("before").eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(before.select(key, values.alias("before")), key, "left")
    return joined.select(*after.columns, change_kind.alias("change_kind"))


def revenue_restatement(
    export: DataFrame,
    reexports: DataFrame,
    staff: StaffRules,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily order counts, units and revenue before and after follow-up exports, for affected orders only."""
    amendments = amended_orders(reexports)
    versions = {
        "before": _semi_join_orders(export, amendments),
        "after": latest_versions(amendments),
    }
    before, after = (
        filter_dated_lines(transaction_master(df, staff, settings))
        .groupBy(sale_day())
        .agg(
            count_distinct("transaction_id").alias(f"orders_{suffix}"),
            total("sku_qty").alias(f"units_{suffix}"),
            total("sku_revenue").alias(f"revenue_{suffix}"),
        )
        for suffix, df in versions.items()
    )
    measures = [
        f"{measure}_{suffix}"
        for measure in ("orders", "units", "revenue")
        for suffix in versions
    ]
    return (
        before.join(after, "sale_date", "full").select("sale_date", *measures).fillna(0)
    )
