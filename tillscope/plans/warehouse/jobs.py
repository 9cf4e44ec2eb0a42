"""Nightly batch entry points: build the master tables, then export reports for downstream tools."""

import functools
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillscope.plans.output import write_concurrently, resolve_output_dir, publish_table
from tillscope.plans.warehouse.masters import (
    CHECK_TOTALS,
    MASTER_TABLES,
    describe_master,
    refresh_masters,
    store_masters,
)
from tillscope.plans.warehouse.reports import (
    LINES,
    PIVOT_TABLE_NAME,
    REFRESHED_REPORTS,
    REPORTS,
    summarize_report,
    write_pivot,
)
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop

# After a refresh, the gap_opportunities check total uses a column sourced from the customer master.
REFRESH_CHECK_COLUMNS = {"gap_opportunities": "tot_trans_count"}


def _select_names(requested: Sequence[str], available: Collection[str]) -> list[str]:
    if not requested or set(requested) - set(available):
        raise ValueError(
            f"Choose one or more of {', '.join(available)}, not {list(requested)}"
        )
    return [name for name in available if name in requested]


def _load_shop_from_masters(
    shop: Shop, masters_dir: str, required_masters: Sequence[str]
) -> Shop:
    """Return a shop backed by the stored master tables, after checking that all `required_masters` exist."""
    stored_shop = shop.with_masters(masters_dir)
    for name in required_masters:
        stored_shop.masters.read(name)
    return stored_shop


def _export_reports(
    shop: Shop,
    target_dir: str,
    report_names: Sequence[str],
    other_checks: Mapping[str, str],
) -> DataFrame:
    def export_report(name: str) -> DataFrame:
        exported_df = publish_table(REPORTS[name].build(shop), target_dir, name, "csv")
        return summarize_report(
            name, exported_df, other_checks.get(name, REPORTS[name].check_column)
        )

    return functools.reduce(
        DataFrame.union,
        write_concurrently(shop.spark, export_report, report_names).values(),
    )


def build_master_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    tables: Sequence[str] = tuple(MASTER_TABLES),
) -> DataFrame:
    """Build and write the master tables, and return the row, SKU and email counts for each.

    All inputs are validated before anything is written, and a table counts as built only once it is fully written.
    After an interruption, a run with the same inputs and settings builds only the missing tables; any other run
    overwrites them all. Previously merged follow-up exports are preserved unless the transaction master is rebuilt.
    """
    shop = Shop(spark, input_dir, settings)
    target_dir = resolve_output_dir(spark, output_dir)
    masters = store_masters(shop, target_dir, _select_names(tables, MASTER_TABLES))
    return functools.reduce(
        DataFrame.union, (describe_master(name, df) for name, df in masters.items())
    )


def run_analyses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
    reports: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Export the lift, series and cross-sell reports as CSV, and return a row count and check total for each.

    The reports read the master tables that `build_master_tables` wrote to `masters_dir`, and only the catalog from
    `input_dir`. If `masters_dir` is omitted, the required masters are first written to the shared scratch directory.
    A master that is older than its upstream tables is rejected as stale; use `refresh_master_tables` to rebuild it.
    """
    shop = Shop(spark, input_dir, settings)
    target_dir = resolve_output_dir(spark, output_dir)
    report_names = _select_names(reports, REPORTS)
    required_masters = sorted(
        {master for name in report_names for master in REPORTS[name].masters}
    )
    if masters_dir is None:
        masters_dir = resolve_output_dir(spark, None)
        store_masters(shop, masters_dir, required_masters)
    return _export_reports(
        _load_shop_from_masters(shop, masters_dir, required_masters),
        target_dir,
        report_names,
        other_checks={},
    )


def refresh_stored_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
    reports: Sequence[str] = (*REFRESHED_REPORTS, PIVOT_TABLE_NAME),
    pivot_level: str = "product_line",
) -> DataFrame:
    """Merge follow-up exports into the stored masters, rewrite the reports, and return a check total for each.

    The reports read only the catalog and mailing lists from `input_dir`. If it has no follow-up exports, the masters
    are used as of their last merge. If `masters_dir` is omitted, they are first built in the shared scratch directory.
    Other masters in the directory are also refreshed if their inputs are available; the rest are then rejected as stale.
    """
    shop = Shop(spark, input_dir, settings)
    target_dir = resolve_output_dir(spark, output_dir)
    report_names = _select_names(reports, [*REFRESHED_REPORTS, PIVOT_TABLE_NAME])
    required_masters = sorted(
        {
            LINES,
            *(
                master
                for name in set(report_names) - {PIVOT_TABLE_NAME}
                for master in REFRESHED_REPORTS[name].masters
            ),
        }
    )
    if masters_dir is None:
        masters_dir = resolve_output_dir(spark, None)
        store_masters(shop, masters_dir, required_masters)
    refresh_masters(shop, masters_dir)
    stored_shop = _load_shop_from_masters(shop, masters_dir, required_masters)

    def refresh_report(name: str) -> DataFrame:
        if name == PIVOT_TABLE_NAME:
            return summarize_report(
                name, write_pivot(stored_shop, pivot_level, target_dir), "order_count"
            )
        spec = REFRESHED_REPORTS[name]
        return summarize_report(
            name,
            publish_table(spec.build(stored_shop), target_dir, name),
            spec.check_column,
        )

    return functools.reduce(
        DataFrame.union,
        write_concurrently(spark, refresh_report, report_names).values(),
    )


def refresh_master_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    masters_dir: str | None = None,
    rebuild: str = "sales_and_events",
) -> DataFrame:
    """Apply follow-up exports to every master and exported report, and return a row count and check total for each.

    Stale or missing masters are built, so an interrupted job can simply be rerun. The master named by `rebuild`, if
    any, is then rebuilt separately, and the `run_analyses` reports in `output_dir` are overwritten. If `masters_dir`
    is omitted, the masters are first written to the shared scratch directory.
    """
    shop = Shop(spark, input_dir, settings)
    target_dir = resolve_output_dir(spark, output_dir)
    tables_to_rebuild = (
        _select_names([rebuild], [name for name in MASTER_TABLES if name != LINES])
        if rebuild
        else []
    )
    if masters_dir is None:
        masters_dir = resolve_output_dir(spark, None)
        store_masters(shop, masters_dir, list(MASTER_TABLES))
    masters = refresh_masters(shop, masters_dir, wanted=MASTER_TABLES)
    if tables_to_rebuild:
        store_masters(shop, masters_dir, tables_to_rebuild)
    report_summary_df = _export_reports(
        shop.with_masters(masters_dir), target_dir, list(REPORTS), REFRESH_CHECK_COLUMNS
    )
    master_summaries = [
        summarize_report(name, masters.read_whole(name), expr(check_expr))
        for name, check_expr in CHECK_TOTALS.items()
    ]
    return functools.reduce(
        DataFrame.union, [*master_summaries, report_summary_df]
    ).withColumnRenamed("report_name", "table_name")


def master_csv_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the tagged sales as CSV for downstream tools, and read the main columns back from the files."""
    exported_df = publish_table(
        Shop(spark, input_dir, settings).tagged_lines,
        output_dir,
        "sales_and_events_csv",
        "csv",
    )
    line_columns = ["row_seq", "transaction_id", "email", "created_timestamp", "sku"]
    return exported_df.select(
        *line_columns, "sku_qty", "sku_baseprice", "sku_revenue", "events", "numevents"
    )
