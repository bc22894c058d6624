"""Tests that small files have low overhead: few calls, little memory and no handoff between threads."""

from __future__ import annotations

import os
import tracemalloc
from pathlib import Path
from unittest.mock import Mock

from tests.support import make_arrow_table, utc
from treeferry.operators.tasks import batch_records
from treeferry.sinks.client import Write
from treeferry.sinks.folder import FolderClient


def test_acquiring_write_lock_does_not_modify_lock_file(tmp_path):
    client = FolderClient(tmp_path.as_uri(), plain_paths=False)
    client.put(Write("lake", "a"), [b"old"])
    lock_path = Path(client.paths("lake", "a")[1]).with_name("lock")
    os.utime(lock_path, (0, 0))
    stored = client.put(Write("lake", "a"), [b"new", b"", b"er"])
    assert lock_path.stat().st_mtime == 0 and stored == client.head("lake", "a")
    assert Path(client.paths("lake", "a")[0]).read_bytes() == b"newer"


def test_only_large_or_overwritten_metadata_uses_a_temporary_file(tmp_path):
    client = FolderClient(tmp_path.as_uri(), plain_paths=False)
    client.filesystem = Mock(wraps=client.filesystem)
    assert client.put(
        Write("lake", "a", {"k": "v"}, if_absent=True), [b"x"]
    ) == client.head("lake", "a")
    assert client.filesystem.move.call_count == 0
    assert client.put(
        Write("lake", "b", {"k": "v" * 5000}, if_absent=True), [b"x"]
    ) == client.head("lake", "b")
    assert client.filesystem.move.call_count == 1


def test_empty_metadata_file_left_by_crash_is_treated_as_missing_object(tmp_path):
    client = FolderClient(tmp_path.as_uri(), plain_paths=False)
    metadata_path = Path(client.paths("lake", "a")[1])
    metadata_path.parent.mkdir(parents=True)
    metadata_path.touch()
    assert (
        client.head("lake", "a") is None
        and client.read_object(str(metadata_path)) is None
    )
    assert client.put(
        Write("lake", "a", {"k": "v"}, if_absent=True), [b"x"]
    ) == client.head("lake", "a")


def test_columnar_conversion_preserves_values_and_types(spark):
    schema = "n BIGINT, s STRING, b BINARY, flag BOOLEAN, m MAP<STRING, STRING>, t TIMESTAMP, x DOUBLE, a ARRAY<INT>"
    rows = [
        (
            2**63 - 1,
            "é\0",
            b"\0a\0",
            True,
            [("k", None), ("l", "v")],
            utc(2025, 3, 1),
            0.5,
            [1, None],
        ),
        (None,) * 8,
        (0, "", b"", False, [], utc(1969, 1, 1), 0.0, []),
        (-1, "z", b"z", True, [("m", "w")], None, None, None),
    ]
    (batch,) = make_arrow_table(schema, rows).to_batches()
    for start in range(4):
        for stop in range(start, 5):
            assert repr(list(batch_records(batch[start:stop]))) == repr(
                batch[start:stop].to_pylist()
            )
