"""Tests that every report with an SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql_definition, get_physical_plan
from waypost.catalog import reports
from waypost.definitions import list_definition_names

REPORTS = reports()
SLOW_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected cases concurrently, since a single report leaves most cores idle."""

    def run_report(name, data_dir):
        result = REPORTS[name](spark, data_dir)
        return result.toArrow(), get_physical_plan(result)

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(run_report, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", sorted(list_definition_names() & REPORTS.keys()))
def test_report_matches_sql_definition(runs, request, name, tables):
    expected = run_sql_definition(
        request.getfixturevalue(tables), name
    ).to_arrow_table()
    actual, plan = runs[name, tables].result()

    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert not [node for node in SLOW_PLAN_NODES if node in plan]
