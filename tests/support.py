"""Test helpers for running jobs and comparing their results."""

import math
import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from decimal import Decimal
from typing import NamedTuple

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillscope.plans.registry import build_standalone_sql
from tillscope.sources.schemas import INPUT_SCHEMAS

SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


class QueryResult(NamedTuple):
    """The column types and collected rows of a query."""

    dtypes: list[tuple[str, str]]
    rows: list[tuple]


def data_dir(scale_factor: str) -> str:
    """Return the sample dataset directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection


def sql_result(folder: str, query: str) -> QueryResult:
    """Run a DuckDB query, which may reference the input tables and the library's SQL definitions."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(build_standalone_sql(query))
        types = [
            SPARK_TYPE_NAMES.get(str(data_type), str(data_type).lower())
            for data_type in relation.types
        ]
        return QueryResult(list(zip(relation.columns, types)), relation.fetchall())


def sql_rows(folder: str, query: str) -> list[tuple]:
    """Run a query with `sql_result` and return only its rows."""
    return sql_result(folder, query).rows


def sql_pandas(folder: str, query: str) -> pd.DataFrame:
    """Run a query with `sql_result` and return a pandas DataFrame."""
    dtypes, rows = sql_result(folder, query)
    return pd.DataFrame(rows, columns=[name for name, _ in dtypes])


def collect_result(df: DataFrame) -> QueryResult:
    """Collect a Spark DataFrame into a `QueryResult`."""
    return QueryResult(df.dtypes, [tuple(row) for row in df.collect()])


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written by its Spark jobs."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = filter(
        context.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run `func` on each case in a thread pool, since one small Spark job leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {case: pool.submit(func, case) for case in cases}


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, Decimal))
    ]
    return exact_values, [
        round(float(value), 4) for value in row if isinstance(value, (float, Decimal))
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, in any order and within floating-point tolerance."""
    left, right = (
        sorted(
            map(tuple, side.collect() if isinstance(side, DataFrame) else side),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
