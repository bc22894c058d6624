"""Tests for per-object transfers: concurrency, crash recovery and retries."""

from __future__ import annotations

import hashlib
import sys
import time
from dataclasses import replace
from functools import partial

import pytest
from pyspark import cloudpickle
from tests.support import (
    frame,
    collect_records,
    make_table_source,
    collect_sorted_tuples,
)
from treeferry import InvalidOptions, SyncFailed, SyncOptions, Workspace, run_sync
from treeferry.config import parse_config
from treeferry.operators.transfer import transfer_files
from treeferry.plans.sync import plan_job
from treeferry.sinks.client import ObjectInfo, Write
from treeferry.sinks.client_store import ClientStore
from treeferry.sinks.folder import FolderClient

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPTIONS = SyncOptions("root", "lake", is_recursive=False, keep_existing=False)


class SlowStore:
    """Fake store that delays each upload and raises ``SystemExit`` for the key ``fatal``."""

    def __init__(self, seconds: float):
        self.seconds = seconds

    def put(self, request, chunks) -> ObjectInfo:
        if request.key == "fatal":
            raise SystemExit(1)
        size = len(b"".join(chunks))
        time.sleep(self.seconds)
        return ObjectInfo("tag", size, {})


class FailingSource:
    """Fake source that fails partway through reading ``broken`` and reports the page size as ``modifiedTime``."""

    def list_pages(self, folder_id, page_size):
        yield [
            {"id": name, "name": name, "modifiedTime": str(page_size)}
            for name in ("large", "small", "broken")
        ]

    def read(self, file_id, chunk_size):
        yield b"0123456789" if file_id != "small" else b"0"
        if file_id == "broken":
            raise ConnectionError


def test_resumed_run_stops_all_tasks_on_failure_and_keeps_earlier_uploads(
    spark, tmp_path
):
    options = replace(OPTIONS, stop_on_error=True)
    store = ClientStore(partial(SlowStore, 0.2))
    source = make_table_source(
        spark, {"a": None, **{f"f{n:03}": b"x" for n in range(200)}}
    )
    workspace = Workspace(spark, str(tmp_path))
    plan = workspace.journal.plans.once(
        "nightly", lambda: plan_job(options, source, store, workspace)
    )
    collect_records(
        transfer_files(
            plan.where("file_id = 'f199'"),
            source,
            store,
            workspace.journal.transfer("nightly"),
        )
    )
    with pytest.raises(SyncFailed) as exc_info:
        run_sync(options, source, store, workspace, run="nightly")
    rows_by_id = {
        row["file_id"]: row for row in collect_records(exc_info.value.report.results)
    }
    last_start = max(
        row["started_at"] for row in rows_by_id.values() if row["started_at"]
    )
    assert (
        rows_by_id["f199"]["status"] == "uploaded"
        and exc_info.value.report.counts["not_attempted"] > 100
    )
    assert (last_start - rows_by_id["a"]["finished_at"]).total_seconds() < 1


def test_crash_during_transfer_preserves_audit_events_and_timestamps(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    store = ClientStore(partial(SlowStore, 0.05), max_tasks=1)
    source = make_table_source(spark, dict.fromkeys(["a", "b", "fatal", "z"], b"x"))
    with pytest.raises(Exception, match="SystemExit"):
        run_sync(
            replace(OPTIONS, stop_on_error=True),
            source,
            store,
            workspace,
            run="nightly",
        )
    events = collect_records(workspace.audit_events().orderBy("event_time"))
    assert [
        (event["event"], event["file_id"], event["file_count"]) for event in events
    ] == [
        ("discovered_files", None, 4),
        ("file_result", "a", None),
        ("file_result", "b", None),
    ]
    assert len({event["event_time"] for event in events}) == 3
    progress = dict(
        collect_sorted_tuples(workspace.progress("nightly"), "path", "logged_status")
    )
    assert progress == {"a": "uploaded", "b": "uploaded", "fatal": None, "z": None}


@pytest.mark.parametrize("plain_paths", [True, False])
def test_crash_between_metadata_and_body_writes_commits_neither(tmp_path, plain_paths):
    client = FolderClient(tmp_path.as_uri(), plain_paths)
    original_info = client.put(Write("lake", "old", {"version": "1"}), [b"old bytes"])
    real_filesystem = client.filesystem

    class CrashingFileSystem:
        def __getattr__(self, name):
            return getattr(real_filesystem, name)

        def move(self, source, target):
            if not target.endswith(".json"):
                raise SystemExit(1)
            real_filesystem.move(source, target)

    client.filesystem = CrashingFileSystem()
    for key in ("old", "old", "new"):
        with pytest.raises(SystemExit):
            client.put(Write("lake", key, {"version": "2"}, "aws:kms"), [b"new"])
    assert (
        client.head("lake", "old") == original_info
        and client.head("lake", "new") is None
    )
    client.filesystem = real_filesystem
    assert client.put(Write("lake", "old", {"version": "2"}), [b"new"]) == client.head(
        "lake", "old"
    )


def test_rejects_auth_mode_without_required_credentials_file():
    config = {"drive": {"folder_id": "root"}, "s3": {"bucket": "lake"}}
    with pytest.raises(InvalidOptions, match="oauth_token_file"):
        parse_config({**config, "google_auth": {"mode": "oauth"}}).require_credentials()
    parse_config(
        {**config, "google_auth": {"mode": "application_default"}}
    ).require_credentials()
