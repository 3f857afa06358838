"""Tests that each job with a SQL definition returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql
from timebraid.catalog import discover_reports
from timebraid.definitions import list_sql_jobs, load_sql_definition


@pytest.fixture(scope="module", params=["sample_dir", "rough_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job, keyed by name. Jobs run concurrently because they mostly wait on small data."""
    selected = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.function is test_job_matches_definition
    ]
    jobs = discover_reports()
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda job=jobs[name]: job(spark, data_dir).toArrow())
        for name in dict.fromkeys(selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_definition(results, data_dir, job):
    actual = results[job].result()
    expected = run_sql(load_sql_definition(job), data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
