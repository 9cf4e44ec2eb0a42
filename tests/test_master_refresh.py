"""Tests that, after order re-exports, master tables match a full rebuild on merged orders or are rejected as stale."""

import os
import shutil
from pathlib import Path

import pytest

from tests.shops import make_edge_case_shop, csv_bytes, row, write_shop
from tests.support import assert_same_rows, sql_rows
from tillscope.plans import registry
from tillscope.plans.warehouse import jobs
from tillscope.sources import masters as master_files
from tillscope.sources.masters import LINES, MasterFolder, StaleMasterError
from tillscope.sources.schemas import MASTER_SCHEMAS
from tillscope.sources.tables import MissingTableError, write_table

JOBS = registry.jobs()
MERGED_ORDERS_NAME = f"{registry.SOURCE_OVERRIDE_SEPARATOR}merged_orders"


def merged_totals(input_dir, names):
    check_columns = jobs.CHECK_TOTALS | {
        name: report.check_column for name, report in jobs.REPORTS.items()
    }
    check_columns |= (
        jobs.REFRESH_CHECK_COLUMNS if len(names) > len(jobs.REPORTS) else {}
    )
    queries = [
        f"SELECT '{name}', count(*), sum({check_columns[name]})::DOUBLE FROM {name}{MERGED_ORDERS_NAME}"
        for name in names
    ]
    return sql_rows(input_dir, " UNION ALL ".join(queries))


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("built")
    jobs.build_master_tables(spark, awkward_dir, str(output_dir))
    return output_dir


@pytest.fixture
def masters(built, tmp_path):
    return str(shutil.copytree(built, tmp_path / "masters"))


def test_interrupted_out_of_order_refresh_matches_full_rebuild(
    spark, awkward_dir, masters, tmp_path, monkeypatch
):
    tables = make_edge_case_shop(seed=1)
    tables["order_reexports"] = [
        record for record in tables["order_reexports"] if record["exported_at"].day > 15
    ]

    def write_and_interrupt(table, path):
        stored = write_table(table, path)
        if path.endswith(LINES):
            os.remove(f"{path}/_SUCCESS")
            raise InterruptedError
        return stored

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(master_files, "write_table", write_and_interrupt)
        jobs.refresh_master_tables(
            spark, write_shop(tmp_path / "newest", **tables), masters_dir=masters
        )
    summary = jobs.refresh_master_tables(spark, awkward_dir, masters_dir=masters)
    assert_same_rows(
        summary, merged_totals(awkward_dir, [*jobs.MASTER_TABLES, *jobs.REPORTS])
    )
    for name in ("product_master", "customer_master"):
        stored = spark.read.parquet(f"{masters}/{name}")
        assert_same_rows(
            stored, sql_rows(awkward_dir, f"SELECT * FROM {name}{MERGED_ORDERS_NAME}")
        )


def test_jobs_are_consistent_after_report_refresh(spark, awkward_dir, masters):
    jobs.refresh_stored_reports(
        spark, awkward_dir, masters_dir=masters, reports=["customer_sales_stats"]
    )
    gaps = JOBS["gap_opportunities"](spark, awkward_dir, masters_dir=masters)
    assert_same_rows(
        gaps,
        sql_rows(awkward_dir, f"SELECT * FROM gap_opportunities{MERGED_ORDERS_NAME}"),
    )
    jobs.build_master_tables(spark, awkward_dir, masters, tables=["sales_and_events"])
    customers = JOBS["customer_master"](
        spark, awkward_dir, masters, masters_dir=masters
    )
    assert_same_rows(
        customers,
        sql_rows(awkward_dir, f"SELECT * FROM customer_master{MERGED_ORDERS_NAME}"),
    )
    summary = jobs.run_analyses(spark, awkward_dir, masters_dir=masters)
    assert_same_rows(summary, merged_totals(awkward_dir, jobs.REPORTS))


def test_master_that_cannot_be_refreshed_is_rejected_as_stale(
    spark, awkward_dir, masters, tmp_path
):
    input_dir = str(
        shutil.copytree(
            awkward_dir, tmp_path / "in", ignore=shutil.ignore_patterns("order_export*")
        )
    )
    jobs.refresh_stored_reports(
        spark, input_dir, masters_dir=masters, reports=["customer_sales_stats"]
    )
    summary = jobs.run_analyses(
        spark, input_dir, masters_dir=masters, reports=["sales_series"]
    )
    assert_same_rows(summary, merged_totals(awkward_dir, ["sales_series"]))
    files_before = set(Path(masters).rglob("*.parquet"))
    jobs.refresh_stored_reports(
        spark, input_dir, masters_dir=masters, reports=["customer_sales_stats"]
    )
    assert set(Path(masters).rglob("*.parquet")) == files_before
    with pytest.raises(StaleMasterError, match="customer_master"):
        JOBS["gap_opportunities"](spark, input_dir, masters_dir=masters)


def test_overwriting_transaction_master_invalidates_downstream_masters(
    spark, awkward_dir, masters
):
    store = MasterFolder(spark, masters)
    assert all(map(store.is_current, jobs.MASTER_TABLES))
    JOBS["transaction_master"](spark, awkward_dir, masters)
    assert {name for name in jobs.MASTER_TABLES if not store.is_current(name)} == set(
        master_files.MASTER_DEPENDENCIES
    )


def test_detects_modified_csv_master_with_same_size_and_mtime(spark, tmp_path):
    reexport = row("#2", row_seq=1, exported_at="2025-01-06")
    input_dir = write_shop(
        tmp_path / "in", product_catalog=[{"sku": "A"}], order_reexports=[reexport]
    )
    path = tmp_path / "transaction_master.csv"
    header = MASTER_SCHEMAS[LINES].names

    def write_csv_master(email):
        path.write_bytes(
            csv_bytes(
                [
                    header,
                    map(
                        {"transaction_id": "#1", "email": email, "sku": "A"}.get, header
                    ),
                ]
            )
        )
        os.utime(path, (0, 0))

    def get_customer_emails():
        return JOBS["customer_sales_stats"](
            spark, input_dir, masters_dir=str(tmp_path)
        ).select("email")

    write_csv_master("bob@shop.example")
    jobs.refresh_stored_reports(
        spark, input_dir, masters_dir=str(tmp_path), reports=["customer_sales_stats"]
    )
    write_csv_master("rob@shop.example")
    with pytest.raises(StaleMasterError, match=LINES):
        get_customer_emails()
    os.remove(f"{input_dir}/order_reexports.parquet")
    jobs.refresh_stored_reports(
        spark, input_dir, masters_dir=str(tmp_path), reports=["customer_sales_stats"]
    )
    assert_same_rows(
        get_customer_emails(), [("rob@shop.example",), (reexport["email"],)]
    )


def test_customer_master_requires_stored_transaction_master(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(MissingTableError, match=LINES):
        JOBS["customer_master"](spark, awkward_dir, masters_dir=str(tmp_path))
