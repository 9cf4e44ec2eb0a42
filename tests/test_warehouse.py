"""Tests for the nightly job entry points and the CLI."""

import json
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, sql_pandas, sql_rows
from tillscope import Settings, cli
from tillscope.plans.warehouse import jobs
from tillscope.sources.progress import Run
from tillscope.sources.schemas import MissingColumnsError
from tillscope.sources.tables import MissingTableError


class SimulatedClusterFailure(Exception):
    """Raised to simulate a cluster failure during a job."""


def stop(_):
    raise SimulatedClusterFailure


@pytest.fixture(scope="module")
def restarted_build(spark, awkward_dir, tmp_path_factory):
    """Interrupt and restart a build; return its output directory, files written before the failure, and summary."""
    output_dir = tmp_path_factory.mktemp("masters")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedClusterFailure):
        patch.setitem(jobs.MASTER_TABLES, "sales_and_events", stop)
        jobs.build_master_tables(spark, awkward_dir, str(output_dir))
    files_before_failure = set(output_dir.glob("*/*.parquet"))
    return (
        output_dir,
        files_before_failure,
        jobs.build_master_tables(spark, awkward_dir, str(output_dir)).collect(),
    )


def test_restart_builds_only_missing_tables(restarted_build, awkward_dir):
    output_dir, files_before_failure, summary = restarted_build
    assert files_before_failure and files_before_failure < set(
        output_dir.glob("*/*.parquet")
    )
    expected = []
    for name in jobs.MASTER_TABLES:
        query = f"SELECT * FROM {name}"
        stored = sql_rows(awkward_dir, f"SELECT * FROM '{output_dir}/{name}/*.parquet'")
        assert_same_rows(stored, sql_rows(awkward_dir, query))
        table = sql_pandas(awkward_dir, query)
        distinct_counts = [
            table[key].nunique() if key in table else None for key in ("sku", "email")
        ]
        expected.append((name, len(table), *distinct_counts))
    assert_same_rows(summary, expected)


def test_rerun_overwrites_completed_build(spark, awkward_dir, tmp_path):
    def build():
        summary = jobs.build_master_tables(
            spark, awkward_dir, str(tmp_path), tables=["product_master"]
        ).collect()
        return summary, set(tmp_path.glob("*/*.parquet"))

    (first_summary, first_files), (second_summary, second_files) = build(), build()
    assert first_summary == second_summary and first_files.isdisjoint(second_files)


def test_run_resumes_only_if_unfinished_with_same_inputs(spark, tmp_path):
    def check_and_mark_done(fingerprint):
        run = Run(spark, str(tmp_path), fingerprint)
        was_done = run.is_done("step")
        run.mark_done("step")
        return was_done

    assert [check_and_mark_done(fingerprint) for fingerprint in "aaba"] == [
        False,
        True,
        False,
        False,
    ]
    Run(spark, str(tmp_path), "a").finish()
    assert not check_and_mark_done("a")


def test_inputs_are_validated_before_any_write(spark, awkward_dir, tmp_path):
    sheet_path = shutil.copytree(awkward_dir, tmp_path / "in") / "promo_sheet.parquet"
    pq.write_table(pq.read_table(sheet_path).drop_columns("code"), sheet_path)
    with pytest.raises(
        MissingColumnsError, match="promo_sheet lacks required columns: code"
    ):
        jobs.build_master_tables(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("prebuilt", [True, False])
def test_reports_from_stored_masters(
    spark, awkward_dir, restarted_build, tmp_path, prebuilt
):
    masters_dir = str(restarted_build[0]) if prebuilt else None
    summary = jobs.run_analyses(
        spark, awkward_dir, str(tmp_path), masters_dir=masters_dir
    )
    total_queries = [
        f"SELECT '{name}', count(*), sum({report.check_column}) FROM {name}"
        for name, report in jobs.REPORTS.items()
    ]
    assert_same_rows(summary, sql_rows(awkward_dir, " UNION ALL ".join(total_queries)))


def test_writes_only_selected_report_and_overwrites_on_rerun(
    spark, awkward_dir, restarted_build, tmp_path
):
    options = ["--output-dir", str(tmp_path), "--masters-dir", str(restarted_build[0])]
    for _ in range(2):
        cli.main(
            ["run_analyses", awkward_dir, *options, "--reports", "gap_opportunities"]
        )
    assert [path.name for path in tmp_path.iterdir()] == ["gap_opportunities"]
    exported_query = f"SELECT ind_item, dep_item FROM read_csv('{tmp_path}/*/*.csv', header = true, quote = '\"')"
    expected_query = "SELECT ind_item, dep_item FROM gap_opportunities"
    assert_same_rows(
        sql_rows(awkward_dir, exported_query), sql_rows(awkward_dir, expected_query)
    )


def test_missing_master_and_unknown_report_raise_clear_errors(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(MissingTableError, match="sales_and_events"):
        jobs.run_analyses(
            spark, awkward_dir, masters_dir=str(tmp_path), reports=["sales_series"]
        )
    spark.range(1).write.parquet(str(tmp_path / "sales_and_events"))
    with pytest.raises(
        SystemExit, match="sales_and_events lacks required columns: transaction_id"
    ):
        cli.main(
            [
                "run_analyses",
                awkward_dir,
                "--masters-dir",
                str(tmp_path),
                "--reports",
                "sales_series",
            ]
        )
    with pytest.raises(ValueError, match="promo_master"):
        jobs.run_analyses(spark, awkward_dir, reports=["promos"])


def test_tagged_sales_round_trip_through_csv(spark, awkward_dir):
    actual = jobs.master_csv_round_trip(spark, awkward_dir)
    assert_same_rows(
        actual,
        sql_rows(
            awkward_dir, f"SELECT {', '.join(actual.columns)} FROM sales_and_events"
        ),
    )


def test_cli_writes_result_with_custom_settings(spark, awkward_dir, tmp_path):
    settings_path = tmp_path / "rules.json"
    settings_path.write_text(
        json.dumps({"free_shipping_cost": 0.0, "category_keywords": [["gel", "GEL"]]})
    )
    assert cli.read_settings(str(settings_path)) == Settings(
        free_shipping_cost=Decimal(0), category_keywords=(("gel", "GEL"),)
    )
    cli.main(
        [
            "line_tax_allocation",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--settings",
            str(settings_path),
        ]
    )
    stored = spark.read.parquet(str(tmp_path / "line_tax_allocation"))
    assert_same_rows(stored.select("sku_shipping_cost").distinct(), [(0.0,)])
