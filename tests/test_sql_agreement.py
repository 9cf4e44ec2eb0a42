"""Every job and step matches the schema and rows of its reference SQL and uses only equi-joins."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    data_dir,
    collect_result,
    get_query_plan,
    run_concurrently,
    sql_result,
)
from tillscope.plans import registry

JOBS = registry.jobs()
JOBS_AND_STEPS = JOBS | registry.steps()
NAMES_WITH_SQL = [name for name in JOBS_AND_STEPS if name in registry.sql_definitions()]
CASES = [
    *(("sample", name) for name in NAMES_WITH_SQL if name in JOBS),
    *(("awkward", name) for name in NAMES_WITH_SQL),
    *(("empty", name) for name in JOBS),
]


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir):
    return {"sample": data_dir("sf0.001"), "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_case(case):
        dataset, name = case
        df = JOBS_AND_STEPS[name](spark, folders[dataset])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(df)
        )
        return collect_result(df)

    return run_concurrently(run_case, selected_cases)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_result_matches_reference_sql(case, results, folders):
    dataset, name = case
    actual = results[case].result()
    if name in NAMES_WITH_SQL:
        expected = sql_result(folders[dataset], f"SELECT * FROM {name}")
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual.rows, expected.rows)
        assert actual.rows or dataset == "empty"
    elif name not in (
        "build_master_tables",
        "run_analyses",
        "refresh_stored_reports",
        "refresh_master_tables",
    ):
        assert actual.rows == []
