"""Reports built from stored master tables when the raw exports are unavailable."""

import shutil

import pytest

from tests.shops import csv_bytes, write_shop
from tests.support import assert_same_rows, sql_rows
from tillscope import Settings
from tillscope.plans import registry
from tillscope.plans.warehouse import jobs
from tillscope.settings import LATIN_1
from tillscope.sources.schemas import MASTER_SCHEMAS
from tillscope.sources.tables import MissingTableError

REQUIRED_MASTERS = ["transaction_master", "event_master_concise"]
CHECK_COLUMNS = {
    name: report.check_column for name, report in jobs.REFRESHED_REPORTS.items()
}
CHECK_COLUMNS[jobs.PIVOT_TABLE_NAME] = "order_count"


@pytest.fixture(scope="module")
def refreshed(spark, awkward_dir, tmp_path_factory):
    """Return a masters directory with re-exports merged in, the refresh summary, and an input directory without exports."""
    masters_dir = str(tmp_path_factory.mktemp("masters"))
    no_exports_dir = tmp_path_factory.mktemp("bare")
    jobs.build_master_tables(spark, awkward_dir, masters_dir, tables=REQUIRED_MASTERS)
    for name in ("product_catalog", "audience_sheet"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", no_exports_dir)
    return (
        masters_dir,
        jobs.refresh_stored_reports(
            spark, awkward_dir, masters_dir=masters_dir
        ).collect(),
        str(no_exports_dir),
    )


def test_refreshed_reports_reflect_merged_orders(refreshed, awkward_dir):
    summary_queries = [
        f"SELECT '{name}', count(*), sum({column})::DOUBLE FROM {name}{registry.SOURCE_OVERRIDE_SEPARATOR}merged_orders"
        for name, column in CHECK_COLUMNS.items()
    ]
    assert_same_rows(
        refreshed[1], sql_rows(awkward_dir, " UNION ALL ".join(summary_queries))
    )


def test_single_report_refresh_is_idempotent_and_works_without_exports(
    spark, refreshed, awkward_dir, tmp_path
):
    masters_dir, summary, no_exports_dir = refreshed
    for input_dir in (awkward_dir, no_exports_dir):
        actual = jobs.refresh_stored_reports(
            spark,
            input_dir,
            str(tmp_path),
            masters_dir=masters_dir,
            reports=["sales_series"],
        )
        assert_same_rows(
            actual, [row for row in summary if row.report_name == "sales_series"]
        )
    assert [path.name for path in tmp_path.iterdir()] == ["sales_series"]


def test_report_job_runs_from_stored_masters(spark, refreshed, awkward_dir):
    masters_dir, _, no_exports_dir = refreshed
    funnel = registry.jobs()["promo_audience_funnel"](
        spark, no_exports_dir, masters_dir=masters_dir
    )
    reference_sql = f"SELECT * FROM promo_audience_funnel{registry.SOURCE_OVERRIDE_SEPARATOR}merged_orders"
    assert_same_rows(funnel, sql_rows(awkward_dir, reference_sql))


def test_partial_build_reads_stored_lines_and_rebuild_discards_previous_merges(
    spark, refreshed, empty_dir, tmp_path
):
    masters_dir = str(shutil.copytree(refreshed[0], tmp_path / "masters"))
    assert (
        jobs.build_master_tables(
            spark, empty_dir, masters_dir, tables=["sales_and_events"]
        )
        .first()
        .row_count
        > 0
    )
    jobs.build_master_tables(
        spark, empty_dir, masters_dir, tables=["transaction_master"]
    )
    assert registry.jobs()["customer_sales_stats"](
        spark, refreshed[2], masters_dir=masters_dir
    ).isEmpty()


def test_reads_latin1_csv_master_and_raises_on_missing_master(spark, tmp_path):
    input_dir = write_shop(
        tmp_path / "in", product_catalog=[{"sku": "é", "hier1_type": "Crème"}]
    )
    values = {
        "row_seq": 1,
        "transaction_id": "#1",
        "email": "zoë@shop.example",
        "sku": "é",
    }
    header = MASTER_SCHEMAS["transaction_master"].names[::-1]
    (tmp_path / "transaction_master.csv").write_bytes(
        csv_bytes([header, map(values.get, header)], "latin-1", "\r\n")
    )

    def refresh_report(report_name):
        settings = Settings(csv_encoding=LATIN_1)
        output_dir = str(tmp_path / "out")
        return jobs.refresh_stored_reports(
            spark,
            input_dir,
            output_dir,
            settings,
            str(tmp_path),
            [report_name],
            "hier1_type",
        )

    assert_same_rows(
        refresh_report(jobs.PIVOT_TABLE_NAME), [(jobs.PIVOT_TABLE_NAME, 1, 1.0)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / jobs.PIVOT_TABLE_NAME)),
        [("zoë@shop.example", 1)],
    )
    with pytest.raises(MissingTableError, match="event_master_concise"):
        refresh_report("promo_master")
