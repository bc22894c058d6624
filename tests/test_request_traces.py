"""Tests that traced runs respect each job's page size and concurrency limit, and record every request exactly once."""

from __future__ import annotations

import random
import sys
import time
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import count, islice, pairwise
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tests.support import (
    assert_same_rows,
    frame,
    get_peak_concurrency,
    run_sql,
    collect_sorted_tuples,
    utc,
)
from treeferry.functions.items import FOLDER_MIME_TYPE
from treeferry.operators.waves import RESULTS_AHEAD, run_lanes
from treeferry.queries.dataset import Dataset
from treeferry.queries.syncs import request_trace
from treeferry.queries.syncs_sql import SIMULATED_REQUESTS
from treeferry.reports.requests import summarise_load

cloudpickle.register_pickle_by_value(sys.modules[__name__])

JOB_SCHEMA = "job_id BIGINT, folder_id STRING, page_size INT, concurrency INT, is_recursive BOOLEAN"
REQUEST_SCHEMA = "job_id BIGINT, kind STRING, amount BIGINT, started_at TIMESTAMP, finished_at TIMESTAMP"
# Maps each folder to its children. dir0 links back to the root, forming a cycle, and most folders are empty.
TREE = {
    "root": [f"dir{n}" for n in range(24)],
    "dir0": ["a.txt", "b.txt", "root"],
    "dir1": ["a.txt"],
}


class SlowFolderService:
    """Fake folder service that logs each listing to a file and fails on ``dir1`` while the ``outage`` file exists."""

    def __init__(self, folder: Path, seconds: float):
        self.folder, self.seconds = folder, seconds

    def list_pages(self, folder_id: str, page_size: int):
        if folder_id == "dir1" and (self.folder / "outage").exists():
            raise ConnectionError("the service is down")
        with open(self.folder / "listed", "a") as log_file:
            log_file.write(f"{folder_id}\n")
        children = TREE.get(folder_id, [])
        items = [
            {"id": n, "name": n, "size": "5"}
            | ({} if "." in n else {"mimeType": FOLDER_MIME_TYPE})
            for n in children
        ]
        time.sleep(self.seconds)
        for start in range(0, len(items), page_size):
            yield items[start : start + page_size]

    def read(self, file_id: str, chunk_size: int):
        yield file_id.encode()


class MissingFieldsService:
    """Fake folder service where every listing returns a file, a folder with no id and a folder with no name."""

    def list_pages(self, folder_id: str, page_size: int):
        yield [
            {"id": "f", "name": "f"},
            {"name": "n", "mimeType": FOLDER_MIME_TYPE},
            {"id": "d", "mimeType": FOLDER_MIME_TYPE},
        ]


def group_rows(rows: list[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_simulated_requests_match_reference_sql_and_respect_page_order_and_concurrency(
    spark, datasets, dataset
):
    trace = request_trace(spark, datasets[dataset]).toArrow()
    assert_same_rows(
        trace.drop_columns(["started_at", "finished_at"]),
        run_sql(SIMULATED_REQUESTS, datasets[dataset]),
    )
    rows = trace.sort_by("page_no").to_pylist()
    assert all(row["started_at"] <= row["finished_at"] for row in rows)
    for pages in group_rows(rows, "job_id", "kind", "target").values():
        assert all(
            page["finished_at"] <= next_page["started_at"]
            for page, next_page in pairwise(pages)
        )
    concurrency_limits = dict(
        collect_sorted_tuples(
            Dataset(spark, datasets[dataset]).jobs(), "job_id", "concurrency"
        )
    )
    copies_by_job = group_rows([row for row in rows if row["kind"] == "copy"], "job_id")
    assert all(
        get_peak_concurrency(copies) <= concurrency_limits[job_id]
        for (job_id,), copies in copies_by_job.items()
    )


def test_unbounded_lane_respects_backpressure_and_stops_when_consumer_closes():
    counter = count()
    results = run_lanes(
        [{"job_id": 1, "lane": n, "place": 0} for n in range(5)],
        2,
        lambda _: ({"n": n} for n in counter),
    )
    assert len(list(islice(results, 1000))) == 1000
    results.close()
    assert next(counter) <= 1000 + 2 + RESULTS_AHEAD


@pytest.mark.parametrize("sorted_across_tasks", [False, True])
def test_load_summary_matches_brute_force_per_second_count(
    request, spark, sorted_across_tasks
):
    if sorted_across_tasks:
        request.getfixturevalue("no_broadcasts")
    rng, midnight = random.Random(5), utc(2025, 3, 1)
    spans = [
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(200), rng.choice([0, 1, 1, 9]))
        for _ in range(300)
    ]
    rows = [
        (
            job_id,
            "copy",
            2,
            *(midnight + timedelta(seconds=s) for s in (start, start + duration)),
        )
        for job_id, start, duration in spans
    ]
    expected = [(4, "list", 1, 0, 0.0, 0, 0.0)]
    for job_id in (1, 2, 3):
        job_spans = [
            range(start, start + duration)
            for span_job_id, start, duration in spans
            if span_job_id == job_id
        ]
        in_flight = Counter(second for span in job_spans for second in span)
        expected.append(
            (
                job_id,
                "copy",
                len(job_spans),
                2 * len(job_spans),
                in_flight.total(),
                max(in_flight.values()),
                len(in_flight),
            )
        )
    assert collect_sorted_tuples(
        summarise_load(
            frame(spark, REQUEST_SCHEMA, [*rows, (4, "list", None, None, None)])
        )
    ) == sorted(expected)
