"""End-to-end tests for sync runs: uploaded objects, persisted state and error handling."""

from __future__ import annotations

import gzip
import hashlib
import json
import os
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import frame, item, collect_records, collect_sorted_tuples
from treeferry import SyncFailed, SyncOptions, Workspace, run_sync
from treeferry.cli import main
from treeferry.operators.manifest import limit_files
from treeferry.operators.state import open_state_table
from treeferry.operators.transfer import transfer_files
from treeferry.plans.sync import plan_job
from treeferry.sinks.client import Write
from treeferry.sinks.folder import FolderClient, FolderStore
from treeferry.sinks.table_store import TableStore
from treeferry.sources.table_source import TableSource

OPTIONS = SyncOptions("root", "lake", "in", is_recursive=False)

FILES = {
    "empty": b"",
    "_under.txt": b"u",
    ".dot/s p%20.txt": b"\xef\xbb\xbfa,b\r\n1",
    ".dot/packed.gz": gzip.compress(b"stays packed"),
    "large.bin": bytes(range(256)) * 300,
}


def _write_tree(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def _read_tree(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def _make_table_source(
    spark, contents: dict[str, bytes | None], time: str = "t1"
) -> TableSource:
    catalog = [item(name, name, "root", modified_time=time) for name in contents]
    bodies = [
        (name, content) for name, content in contents.items() if content is not None
    ]
    return TableSource(
        frame(spark, "source_catalog", catalog), frame(spark, "file_bodies", bodies)
    )


def _get_statuses_by_path(report) -> dict[str, str]:
    return dict(collect_sorted_tuples(report.results, "path", "status"))


def test_cli_sync_copies_directory_byte_for_byte(spark, tmp_path, capsys):
    source = _write_tree(tmp_path / "source dir", {**FILES, "known": b"k"})
    (tmp_path / "source dir" / "loop").symlink_to(source)
    os.utime(f"{source}/known", (0, 0))
    state_entry = {
        "modified_time": "1970-01-01T00:00:00.000000Z",
        "size": 1,
        "s3_key": "in/known",
    }
    (tmp_path / "state.json").write_text(
        json.dumps({"files": {"root/known": state_entry}})
    )
    config = {
        "drive": {"folder_id": "root"},
        "s3": {"bucket": "lake", "prefix": "in"},
        "behavior": {
            "chunk_size_bytes": 1000,
            "state_store_path": str(tmp_path / "state.json"),
        },
    }
    (tmp_path / "sync.json").write_text(json.dumps(config))
    path_args = {
        "--config": "sync.json",
        "--workspace": "workspace",
        "--source-dir": "source dir",
        "--dest-dir": "out",
    }

    assert (
        main(
            ["sync", *(f"{flag}={tmp_path / name}" for flag, name in path_args.items())]
        )
        == 0
    )
    counts = json.loads(capsys.readouterr().out)
    assert [
        counts[name]
        for name in ("discovered", "uploaded", "skipped_unchanged", "failures")
    ] == [7, 5, 1, 1]
    assert _read_tree(tmp_path / "out" / "lake" / "in") == FILES


def test_cli_query_writes_builtin_query_result(spark, datasets, tmp_path):
    assert (
        main(
            [
                "query",
                "validate_configs",
                "--data",
                datasets["awkward"],
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 70


def test_modified_files_require_overwrite_and_failed_files_are_retried(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    first_report = run_sync(
        OPTIONS, _make_table_source(spark, {"a": b"old", "b": None}), store, workspace
    )
    assert _get_statuses_by_path(first_report) == {"a": "uploaded", "b": "failed"}

    modified_source = _make_table_source(spark, {"a": b"new", "b": b"b"}, time="t2")
    assert _get_statuses_by_path(
        run_sync(OPTIONS, modified_source, store, workspace)
    ) == {"a": "skipped_exists", "b": "uploaded"}
    overwrite_report = run_sync(
        replace(OPTIONS, keep_existing=False), modified_source, store, workspace
    )
    assert _get_statuses_by_path(overwrite_report) == {
        "a": "uploaded",
        "b": "skipped_unchanged",
    }

    assert collect_sorted_tuples(store.objects("content"), "dest_key", "content") == [
        ("in/a", b"new"),
        ("in/b", b"b"),
    ]
    new_etag = f'"{hashlib.md5(b"new").hexdigest()}"'
    assert collect_sorted_tuples(
        workspace.state.read().where("file_id = 'a'"), "modified_time", "etag"
    ) == [("t2", new_etag)]
    assert (
        collect_sorted_tuples(
            workspace.audit_events().groupBy("run", "job_id").count(), "job_id", "count"
        )
        == [(0, 4)] * 3
    )
    first_events = {
        row["event"]: row
        for row in collect_records(workspace.audit_events(first_report.run))
    }
    assert first_events["file_result"]["etag"] and first_events["file_failed"]["error"]
    assert (
        first_events["discovered_files"]["event_time"]
        <= first_events["run_complete"]["event_time"]
    )


def test_dry_run_reads_no_body_and_writes_nothing(spark, tmp_path):
    source = TableSource(frame(spark, "source_catalog", [item("a", "a", "root")]))
    store = TableStore(spark, str(tmp_path / "store"))
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    report = run_sync(replace(OPTIONS, dry_run=True), source, store, workspace)
    assert _get_statuses_by_path(report) == {"a": "dry_run"} and (
        report.discovered,
        report.failures,
    ) == (1, 0)
    assert list(tmp_path.iterdir()) == []


def test_stop_on_error_persists_completed_uploads_before_raising(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path / "out"))
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    store.max_tasks = 1
    source = _make_table_source(spark, {"a": b"a", "b": None, "c": b"c"})
    with pytest.raises(SyncFailed) as exc_info:
        run_sync(replace(OPTIONS, stop_on_error=True), source, store, workspace)
    assert _get_statuses_by_path(exc_info.value.report) == {
        "a": "uploaded",
        "b": "failed",
        "c": "not_attempted",
    }
    assert collect_sorted_tuples(
        workspace.results(exc_info.value.report.run)
    ) == collect_sorted_tuples(exc_info.value.report.results)
    assert _read_tree(tmp_path / "out" / "lake") == {"in/a": b"a"}
    assert collect_sorted_tuples(workspace.state.read(), "file_id") == [("a",)]


def test_resumed_run_reuses_uploads_from_first_attempt(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path / "out"))
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    source = _make_table_source(spark, {"a": b"a", "b": b"b"})
    plan = workspace.journal.plans.once(
        "nightly", lambda: plan_job(OPTIONS, source, store, workspace)
    )
    collect_records(
        transfer_files(
            plan.where("file_id = 'a'"),
            source,
            store,
            workspace.journal.transfer("nightly"),
        )
    )
    original_inode = (tmp_path / "out/lake/in/a").stat().st_ino

    report = run_sync(OPTIONS, source, store, workspace, run="nightly")
    assert _get_statuses_by_path(report) == {"a": "uploaded", "b": "uploaded"}
    assert (tmp_path / "out/lake/in/a").stat().st_ino == original_inode
    assert collect_sorted_tuples(workspace.state.read(), "file_id") == [("a",), ("b",)]

    files_before_rerun = _read_tree(tmp_path)
    run_sync(OPTIONS, source, store, workspace, run="nightly")
    assert _read_tree(tmp_path) == files_before_rerun


def test_folder_store_writes_atomically_and_rejects_unsafe_paths(tmp_path):
    def failing_download():
        yield b"half"
        raise ConnectionError

    client = FolderClient((tmp_path / "out").as_uri(), plain_paths=True)
    with pytest.raises(ConnectionError):
        client.put(Write("lake", "a"), failing_download())
    for bucket, key in [
        ("lake", "../../a"),
        ("lake", "a//b"),
        ("lake", "a/"),
        ("..", "a"),
    ]:
        with pytest.raises(ValueError, match="safe"):
            client.put(Write(bucket, key), [b"x"])
    assert client.head("lake", "a") is None and _read_tree(tmp_path) == {}


@pytest.mark.parametrize(
    ("max_files", "kept"),
    [(None, 12000), (0, 12000), (2, 2), (11000, 11000), (2**40, 12000)],
)
def test_limit_files_keeps_shallowest_files(spark, max_files, kept):
    files_df = spark.range(12000).selectExpr(
        "int(id) AS depth", "string(-id) AS path", "string(id) AS file_id"
    )
    assert collect_sorted_tuples(
        limit_files(files_df, max_files).selectExpr("count(*)", "max(depth)")
    ) == [(kept, kept - 1)]
