"""Check that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from dwellflow.catalog import Job, discover_jobs
from tests.support import assert_same_rows, large_data_paths, collect_rows, run_sql


def plain_sql(job: Job) -> str | None:
    module_name = f"{job.__module__.rpartition('.')[0]}.plain_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS = discover_jobs()
SQL_BY_JOB = {name: sql for name, job in JOBS.items() if (sql := plain_sql(job))}


def run_selected_jobs(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run a test class's jobs in a thread pool, since a single job leaves most cores idle on small tables."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: collect_rows(job(spark, data_dir)), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample_results(request, spark, sample_dir):
    yield from run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="class")
def awkward_results(request, spark, awkward_dir):
    with large_data_paths(spark):
        yield from run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="class")
def empty_results(request, spark, empty_dir):
    yield from run_selected_jobs(request, spark, empty_dir)


class TestSampleTables:
    @pytest.mark.parametrize("name", SQL_BY_JOB)
    def test_rows_and_column_order_match_reference(
        self, sample_results, sample_dir, name
    ):
        expected = run_sql(sample_dir, SQL_BY_JOB[name])
        actual = sample_results[name].result()
        assert list(actual[0]) == list(expected[0])
        assert_same_rows(actual, expected)


class TestAwkwardTables:
    @pytest.mark.parametrize("name", SQL_BY_JOB)
    def test_rows_match_reference_on_large_data_code_paths(
        self, awkward_results, awkward_dir, name
    ):
        expected = run_sql(awkward_dir, SQL_BY_JOB[name])
        assert expected
        assert_same_rows(awkward_results[name].result(), expected)


class TestEmptyTables:
    @pytest.mark.parametrize("name", JOBS)
    def test_handles_empty_input(self, empty_results, empty_dir, name):
        expected = run_sql(empty_dir, SQL_BY_JOB[name]) if name in SQL_BY_JOB else []
        assert empty_results[name].result() == expected
