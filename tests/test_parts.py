"""Test that multipart uploads split large files across tasks and commit atomically."""

from __future__ import annotations

import os
import random
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext, cloudpickle
from tests.support import make_table_source, collect_sorted_tuples
from treeferry import SyncOptions, Workspace, run_sync
from treeferry.sinks.folder import FolderStore

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPTIONS = SyncOptions(
    "root", "lake", is_recursive=False, part_size_bytes=1000, chunk_size_bytes=300
)
BODY = random.Random(18).randbytes(40_001)


class FaultInjectingClient:
    """Client wrapper that logs each uploaded part with its partition ID and injects the given fault at part 15."""

    def __init__(self, connect, base_dir: Path, fault: str):
        self.client = connect()
        self.folder = base_dir
        self.fault = fault

    def __getattr__(self, name):
        return getattr(self.client, name)

    def put_part(self, request, upload_id, part_number, *args):
        task_context = TaskContext.get()
        if part_number == 15:
            if (
                self.fault == "dies"
                or self.fault == "dies once"
                and not task_context.attemptNumber()
            ):
                raise SystemExit(1)
            if self.fault == "refuses":
                raise ConnectionError("made up")
            if self.fault == "edits":
                os.utime(self.folder / "source" / "large", (0, 0))
        etag = self.client.put_part(request, upload_id, part_number, *args)
        with open(self.folder / "parts.log", "a") as log_file:
            log_file.write(f"{part_number} {task_context.partitionId()}\n")
        return etag


def read_part_log(base_dir: Path) -> list[tuple[int, ...]]:
    return [
        tuple(map(int, line.split()))
        for line in (base_dir / "parts.log").read_text().splitlines()
    ]


def list_incomplete_uploads(base_dir: Path) -> list[Path]:
    return list((base_dir / "out").glob(".treeferry/uploads/*"))


def test_table_source_splits_file_content_into_parts_on_read(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path / "out"), throttled=False)
    source = make_table_source(spark, {"a": BODY, "b": None})
    results_df = run_sync(
        OPTIONS, source, store, Workspace(spark, str(tmp_path / "workspace"))
    ).results
    assert collect_sorted_tuples(results_df, "status", "parts") == [
        ("failed", None),
        ("uploaded", 41),
    ]
    assert (tmp_path / "out" / "lake" / "a").read_bytes() == BODY
