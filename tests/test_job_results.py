"""Test every job with an exact result against its SQL spec or brute-force model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from matinee.cli import discover_jobs
from matinee.specs import has_spec
from tests import serial_models
from tests.support import assert_matches_reference, limit_task_rows

JOBS = discover_jobs()
EXACT_JOBS = sorted(
    name for name, job in JOBS.items() if has_spec(job) or hasattr(serial_models, name)
)

# These jobs have no single exact result and are tested against their bounds elsewhere.
APPROXIMATE_JOBS = {
    "approx_cost_quantiles",
    "approx_monthly_distinct_films",
    "estimate_film_cost",
    "predict_film_popularity",
    "recommend_dishes",
    "stream_cost_audit",
}


@pytest.fixture(scope="module")
def results(request, spark, delivered_dir, odd_dir):
    """Yield a future per selected case, run concurrently since small jobs leave most cores idle."""
    data_dirs = {"delivered": delivered_dir, "odd": odd_dir}

    def run_job(name: str, dataset: str):
        return (
            JOBS[name](spark.newSession(), data_dirs[dataset]).toArrow(),
            data_dirs[dataset],
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["delivered", "odd"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_result_matches_reference(results, name, tables):
    result, data_dir = results[name, tables].result()
    assert_matches_reference(result, JOBS[name], data_dir)


@pytest.mark.parametrize(
    "name", ["register_films_serial", "maintain_drink_menus", "feed_health"]
)
def test_splitting_groups_across_tasks_preserves_results(spark, odd_dir, name):
    with limit_task_rows(spark, 8 if name == "maintain_drink_menus" else 40):
        assert_matches_reference(JOBS[name](spark, odd_dir), JOBS[name], odd_dir)
