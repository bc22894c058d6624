"""Tests that every job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_sql
from treeferry.queries import all_queries

# Small jobs spend most of their time in single-threaded query planning, so run several concurrently.
_MAX_CONCURRENT_JOBS = 4

JOBS = {
    name: (job, sql)
    for name, job in all_queries().items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}

# Every job runs on the "awkward" dataset. Only these jobs also run on the others, unless --every-dataset is set.
_EXTRA_JOBS_BY_DATASET = {
    "sample": (
        "incremental_sync",
        "fleet_sync",
        "crawl_listing_pages",
        "run_history",
        "destination_usage",
    ),
    "empty": ("audit_trail", "listing_gaps", "streaming_status_counts"),
}


def pytest_generate_tests(metafunc):
    cases = [("awkward", name) for name in JOBS]
    for dataset, names in _EXTRA_JOBS_BY_DATASET.items():
        cases += [
            (dataset, name)
            for name in (
                JOBS if metafunc.config.getoption("--every-dataset") else names
            )
        ]
    metafunc.parametrize(("dataset", "name"), cases)


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Submit the selected cases to a thread pool in test order and yield their futures, keyed by (dataset, name)."""

    def run_job(dataset: str, name: str):
        return JOBS[name][0](spark, datasets[dataset]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    yield {
        (case["dataset"], case["name"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_job_matches_reference_sql(results, datasets, dataset, name):
    assert_same_rows(
        results[dataset, name].result(), run_sql(JOBS[name][1], datasets[dataset])
    )
