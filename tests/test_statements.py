"""Compare each job with its reference SQL, where it has one, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.comparing import assert_matches_reference_sql
from yieldmap.catalog import discover_jobs
from yieldmap.statements import list_statement_names

JOBS_REJECTING_EMPTY_INPUT = {"investment_ranking", "load_listings", "load_rentals"}
CASES = [
    (folder, name)
    for folder in ("data_dir", "odd_dir", "empty_dir")
    for name in list_statement_names()
    if folder != "empty_dir" or name not in JOBS_REJECTING_EMPTY_INPUT
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs in a thread pool, since query planning dominates the runtime on small inputs."""
    # The first foreachBatch call in a session initializes shared state, so make it up front to avoid a race.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)

    def run_job(job_name, data_dir):
        return discover_jobs()[job_name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            inheritable_thread_target(spark)(run_job),
            case["name"],
            request.getfixturevalue(case["folder"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_job_output_matches_reference_sql(results, request, folder, name):
    assert_matches_reference_sql(
        results[name, folder].result(), name, request.getfixturevalue(folder)
    )
