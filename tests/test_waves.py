"""Test that wave scheduling enforces per-task cost limits and per-job concurrency limits."""

from __future__ import annotations

import random
import sys
import threading
import time
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark import TaskContext, cloudpickle

from tests.support import frame, collect_records, make_table_source
from treeferry import SyncFailed, SyncOptions, Workspace, run_sync
from treeferry.operators import waves as scheduling
from treeferry.operators.waves import schedule_waves, run_lanes
from treeferry.sinks.client import ObjectInfo
from treeferry.sinks.client_store import REQUEST_BYTES, ClientStore
from treeferry.storage import SizedDataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORK_ITEM_SCHEMA = "job_id BIGINT, concurrency INT, number INT, cost BIGINT"
# Job ID -> (concurrency, row count). Job 0 has a third of the rows, and job 2 has no concurrency limit.
JOBS = {
    0: (3, 1000),
    1: (32, 700),
    2: (None, 700),
    3: (1, 1),
    **{job: (4, 6) for job in range(4, 104)},
}


class TaskIdStore:
    """Fake store that returns the calling task's attempt ID as the ETag."""

    def put(self, request, chunks) -> ObjectInfo:
        return ObjectInfo(
            str(TaskContext.get().taskAttemptId()), len(b"".join(chunks)), {}
        )


class TaskIdService:
    """Fake folder service that lists one file per folder, named after the calling task's attempt ID."""

    def list_pages(self, folder_id: str, page_size: int):
        yield [
            {"id": f"{folder_id}/file", "name": str(TaskContext.get().taskAttemptId())}
        ]


class InflatedSizeService:
    """Fake folder service that reports its one-byte files as 5 GiB each."""

    def list_pages(self, folder_id: str, page_size: int):
        yield [
            {"id": f"f{n}", "name": f"f{n}", "size": str(5 << 30)} for n in range(12)
        ]

    def read(self, file_id: str, chunk_size: int):
        yield b"x"

    def read_range(self, file_id: str, start: int, stop: int, chunk_size: int):
        yield b"x"[start:stop]


@pytest.mark.parametrize(
    ("measured_bytes", "max_tasks"), [(0, None), (1 << 40, None), (0, 2)]
)
def test_schedule_respects_task_cost_and_job_concurrency_limits(
    spark, measured_bytes, max_tasks
):
    rng = random.Random(16)
    work_items = [
        (job, cap, n, rng.choice([1, 1, 20, 1000]))
        for job, (cap, num_rows) in JOBS.items()
        for n in range(num_rows)
    ]
    waves = schedule_waves(
        SizedDataFrame(
            frame(spark, WORK_ITEM_SCHEMA, work_items), len(work_items), measured_bytes
        ),
        ["number"],
        3000,
        max_tasks,
    )
    rows = sorted(
        collect_records(waves.rows), key=lambda row: (row["job_id"], row["number"])
    )
    assert [
        (row["job_id"], row["concurrency"], row["number"], row["cost"]) for row in rows
    ] == work_items

    task_costs = Counter()
    for row in rows:
        task_costs[row["wave"], row["task"]] += row["cost"]
    assert max(task_costs.values()) <= 3000 and all(
        task < waves.tasks[wave] for wave, task in task_costs
    )
    assert max_tasks is None or max(waves.tasks.values()) <= max_tasks
    lane_counts = Counter(
        key[:2]
        for key in {
            (row["job_id"], row["wave"], row["task"], row["lane"]) for row in rows
        }
    )
    assert all(
        count <= (JOBS[job][0] or count) for (job, _), count in lane_counts.items()
    )
    if max_tasks is None:
        hot_job_waves, uncapped_job_waves = (
            [row["wave"] for row in rows if row["job_id"] == job] for job in (0, 2)
        )
        assert (
            hot_job_waves == sorted(hot_job_waves)
            and len(set(hot_job_waves)) > 50
            and len(set(uncapped_job_waves)) == 1
        )
        assert max(count for (job, _), count in lane_counts.items() if job == 0) == 3


def test_job_at_concurrency_limit_does_not_block_other_jobs_in_task():
    others_done = threading.Event()

    def process_lane(lane):
        for row in lane:
            assert row["job_id"] == "other" or others_done.wait(20)
            yield row
        others_done.set()

    rows = [
        {"job_id": job, "lane": 0, "place": -position}
        for job in ("full", "other")
        for position in range(50)
    ]
    results = [
        (row["job_id"], row["place"]) for row in run_lanes(rows, 2, process_lane)
    ]
    assert [position for job, position in results if job == "full"] == list(
        range(-49, 1)
    ) and len(results) == 100


def test_run_lanes_adds_threads_only_when_lanes_would_block_each_other():
    def process_lane(lane):
        return ({**row, "thread": threading.get_ident()} for row in lane)

    single_lane_rows = [
        {"job_id": 0, "lane": 0, "place": position} for position in range(500)
    ]
    assert {row["thread"] for row in run_lanes(single_lane_rows, 32, process_lane)} == {
        threading.get_ident()
    }
    multi_lane_rows = [
        {"job_id": job, "lane": 0, "place": position}
        for job in range(32)
        for position in range(500)
    ]
    results = list(run_lanes(multi_lane_rows, 32, process_lane))
    assert (
        len(results) == len(multi_lane_rows)
        and len({row["thread"] for row in results}) <= 8
    )


def test_extra_threads_pause_when_calls_are_fast_and_resume_on_next_stall(monkeypatch):
    barrier = threading.Barrier(8)
    active_lanes = set()
    completed_rows = []
    # Derive CPU time from completed calls so the CPU looks busy whenever calls finish, regardless of machine load.
    monkeypatch.setattr(
        scheduling,
        "time",
        Mock(monotonic=time.monotonic, process_time=completed_rows.__len__),
    )

    def process_lane(lane):
        for row in lane:
            active_lanes.add(row["lane"])
            if row["place"] in (0, 299):
                barrier.wait(20)
            time.sleep(0.002)
            concurrency = len(active_lanes)
            completed_rows.append(row)
            active_lanes.remove(row["lane"])
            yield {**row, "at_once": concurrency}

    rows = [
        {"job_id": 0, "lane": lane, "place": position}
        for lane in range(8)
        for position in range(300)
    ]
    results = list(run_lanes(rows, 32, process_lane))
    assert all(
        [row["place"] for row in results if row["lane"] == lane] == list(range(300))
        for lane in range(8)
    )
    assert sum(row["at_once"] <= 2 for row in results) > len(rows) / 4


def test_unthrottled_store_limits_requests_per_task_for_small_files(spark, tmp_path):
    options = SyncOptions("root", "lake", is_recursive=False, keep_existing=False)
    source = make_table_source(spark, {f"f{n}": b"x" for n in range(1500)})
    store = ClientStore(TaskIdStore, throttled=False, task_bytes=100 * REQUEST_BYTES)
    rows = collect_records(
        run_sync(options, source, store, Workspace(spark, str(tmp_path))).results
    )
    assert [row["status"] for row in rows] == ["uploaded"] * 1500
    assert max(Counter(row["etag"] for row in rows).values()) <= 100


def test_stop_on_error_skips_remaining_waves_in_single_pass(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scheduling, "map_records", Mock(wraps=scheduling.map_records))
    options = SyncOptions(
        "root",
        "lake",
        is_recursive=False,
        keep_existing=False,
        stop_on_error=True,
        concurrency=1,
    )
    source = make_table_source(
        spark, {"a": b"x", "b": None, **{f"f{n}": b"x" for n in range(30)}}
    )
    store = ClientStore(TaskIdStore, task_bytes=12 * REQUEST_BYTES)
    with pytest.raises(SyncFailed) as exc_info:
        run_sync(options, source, store, Workspace(spark, str(tmp_path)))
    counts = exc_info.value.report.counts
    assert [counts[name] for name in ("uploaded", "failures", "not_attempted")] == [
        1,
        1,
        30,
    ]
    assert scheduling.map_records.call_count == 2
