"""Tests that jobs match their reference SQL and handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from tests.comparison import assert_same_table, duckdb_table
from waypost.catalog import JOBS
from waypost.sources.workspace import scratch_scope
from waypost.statements import get_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture(scope="module")
def start_job(spark):
    """Submit each job once per input folder. Query planning dominates on tiny tables, so jobs run concurrently."""

    def run_job(name, input_dir):
        with scratch_scope():
            return JOBS[name](spark, input_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield cache(lambda name, input_dir: pool.submit(run_job, name, input_dir))
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_of(request, start_job):
    """Return a function that submits the jobs for all cases of the current test, then waits for the requested result."""

    def get_result(name, input_dir):
        for item in request.session.items:
            if item.originalname == request.node.originalname:
                start_job(item.callspec.params["name"], input_dir)
        return start_job(name, input_dir).result()

    return get_result


def expected(name, input_dir):
    return duckdb_table(input_dir, get_job_sql(JOBS[name]))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_edge_cases(result_of, awkward, name):
    assert_same_table(result_of(name, awkward), expected(name, awkward))
    assert result_of(name, awkward).num_rows > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_city_dataset(result_of, small_city, name):
    assert_same_table(result_of(name, small_city), expected(name, small_city))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(result_of, empty, name):
    result = result_of(name, empty)
    if name in JOBS_WITH_SQL:
        assert_same_table(result, expected(name, empty))
    else:
        expected_rows = (
            [(None, None, 0, 0)] if name == "distinct_vehicles_approx" else []
        )
        assert [tuple(row.values()) for row in result.to_pylist()] == expected_rows
