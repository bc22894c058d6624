"""Tests that receipts survive a crash, including on filesystems where a file is visible only after it is closed."""

from __future__ import annotations

import io
import json
import time
import tracemalloc
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyarrow import fs

from tests.support import collect_sorted_tuples, utc
from treeferry.sinks.receipts import TaskReceipts, read_receipts

NUM_LANES = 4


class AtomicWriteFileSystem:
    """Fake object store on local files. Writes commit atomically on close and fail after ``lifetime`` successes."""

    type_name = "objects"

    def __init__(self, lifetime: int):
        self.lifetime, self.writes = lifetime, 0

    def __getattr__(self, name):
        assert name != "open_append_stream"
        return getattr(fs.LocalFileSystem(), name)

    @contextmanager
    def open_output_stream(self, path: str):
        yield (buffer := io.BytesIO())
        time.sleep(0.002)
        if self.writes == self.lifetime:
            raise ConnectionError
        self.writes += 1
        Path(path).write_bytes(buffer.getvalue())


def uploaded(file_no: int) -> dict:
    record = {
        "job_id": 1,
        "file_id": str(file_no),
        "path": "p\n" * 300,
        "dest_key": "k",
        "status": "uploaded",
    }
    return record | dict.fromkeys(("started_at", "finished_at"), utc(2025, 3, 1))


def copy_files_concurrently(writer: TaskReceipts, num_files: int) -> list[int]:
    """Simulate lanes that copy each file, then write its receipt. Return the files copied until they finish or fail."""
    copied = []

    def run_lane(lane_no: int) -> None:
        for file_no in range(lane_no, num_files, NUM_LANES):
            copied.append(file_no)
            writer.write(uploaded(file_no))

    with ThreadPoolExecutor(NUM_LANES) as pool:
        for lane_no in range(NUM_LANES):
            pool.submit(run_lane, lane_no)
    return copied


@pytest.mark.parametrize("lifetime", [1, 7, 200])
def test_crash_loses_only_receipts_of_in_flight_copies(spark, tmp_path, lifetime):
    copied = copy_files_concurrently(
        TaskReceipts(AtomicWriteFileSystem(lifetime), str(tmp_path / "task")), 5000
    )
    logged = {
        int(file_id)
        for (file_id,) in collect_sorted_tuples(
            read_receipts(spark, str(tmp_path)), "file_id"
        )
    }
    assert logged <= set(copied) and 0 < len(copied) - len(logged) <= NUM_LANES
    retry_writer = TaskReceipts(AtomicWriteFileSystem(0), str(tmp_path / "task"))
    assert {
        file_no for file_no in copied if retry_writer.earlier(uploaded(file_no))
    } == logged


def test_concurrent_writes_are_batched_into_few_files(tmp_path):
    store = AtomicWriteFileSystem(lifetime=10_000)
    copy_files_concurrently(TaskReceipts(store, str(tmp_path)), 600)
    file_ids = [
        json.loads(line)["file_id"]
        for file in tmp_path.iterdir()
        for line in file.read_text().splitlines()
    ]
    assert (
        sorted(map(int, file_ids)) == list(range(600))
        and store.writes < 450
        and len(list(tmp_path.iterdir())) <= 4
    )


def test_append_does_not_copy_previous_receipts(tmp_path):
    writer = TaskReceipts(fs.LocalFileSystem(), str(tmp_path))
    peak_bytes = []
    for file_no in range(200):
        tracemalloc.start()
        writer.write(uploaded(file_no))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    (segment,) = tmp_path.iterdir()
    assert (
        len(segment.read_text().splitlines()) == 200
        and sorted(peak_bytes)[100] < 20_000
    )


def test_line_truncated_by_crash_is_ignored(spark, tmp_path):
    writer = TaskReceipts(fs.LocalFileSystem(), str(tmp_path / "task"))
    for file_no in range(3):
        writer.write(uploaded(file_no))
    (segment,) = (tmp_path / "task").iterdir()
    segment.write_bytes(segment.read_bytes()[:-40])
    assert collect_sorted_tuples(read_receipts(spark, str(tmp_path)), "file_id") == [
        ("0",),
        ("1",),
    ]
    assert (
        TaskReceipts(fs.LocalFileSystem(), str(tmp_path / "task")).earlier(uploaded(2))
        is None
    )
