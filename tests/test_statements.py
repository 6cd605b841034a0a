"""Tests that every job with a SQL spec returns exactly the same rows as that spec.

The shared dataset covers the default code paths; the edge-case ("awkward") dataset covers
the paths for large, skewed input.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from payloom.catalog import get_jobs
from tests.support import (
    LARGE_INPUT_SETTINGS,
    SQL_STATEMENTS,
    assert_matches_sql_spec,
    data_dir,
    settings,
)

JOBS = get_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Start the selected comparisons up front and in parallel, as each leaves most cores idle."""
    datasets = {
        "shared": (data_dir("sf0.01"), {}),
        "awkward": (awkward_dir, LARGE_INPUT_SETTINGS),
    }

    def run_comparison(job_name, dataset):
        session, (input_dir, conf) = spark.newSession(), datasets[dataset]
        with settings(session, conf):
            return assert_matches_sql_spec(
                JOBS[job_name](session, input_dir), job_name, input_dir
            )

    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            job_name, dataset = (
                item.callspec.params["name"],
                item.callspec.params["data"],
            )
            pool = stream_pool if job_name.startswith("stream_") else batch_pool
            futures[job_name, dataset] = pool.submit(run_comparison, job_name, dataset)
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("data", ["shared", "awkward"])
def test_job_matches_sql_spec(comparisons, name, data):
    rows_compared = comparisons[name, data].result()
    assert rows_compared > 0
