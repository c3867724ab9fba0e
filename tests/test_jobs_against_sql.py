"""Tests that each job with reference SQL returns the same columns, types and rows as that SQL.

Each job runs on sample data, on edge-case data with automatic broadcast joins disabled, and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import NO_BROADCAST, DataFolder, assert_matches_sql, run_sql
from trunkline.jobs import get_all_jobs
from trunkline.session import session_settings
from trunkline.specs import load_expected_sql

JOBS, SQL = get_all_jobs(), load_expected_sql()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, test_data, awkward, tmp_path_factory):
    """Run the selected jobs' comparisons on one dataset concurrently, since one job leaves most cores idle."""
    empty_dir = DataFolder(tmp_path_factory.mktemp("empty")).path
    data_dir = {
        "sample": str(test_data / "sf0.01"),
        "awkward": awkward,
        "empty": empty_dir,
    }[request.param]

    def assert_job_matches_sql(name):
        assert_matches_sql(JOBS[name](spark, data_dir), SQL[name], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected_jobs = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with session_settings(
        spark, NO_BROADCAST if data_dir == awkward else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(assert_job_matches_sql, name) for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_reference_query_returns_rows_on_edge_case_data(awkward):
    assert [
        name for name, sql in SQL.items() if not run_sql(sql, awkward).num_rows
    ] == []
