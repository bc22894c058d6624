"""Test that a large sync avoids redundant sorting, materialization and parsing of file rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    frame,
    get_query_plan,
    collect_records,
    make_table_source,
    collect_sorted_tuples,
)
from treeferry import SyncOptions, Workspace, run_sync
from treeferry.operators.waves import schedule_waves
from treeferry.sinks.client import Write
from treeferry.sinks.folder import FolderStore
from treeferry.sinks.receipts import TaskReceipts
from treeferry.sources.filesystem import open_filesystem
from treeferry.storage import SizedDataFrame


@pytest.fixture
def saved_columns(monkeypatch) -> list[list[str]]:
    """Record the columns of each DataFrame written to Parquet during a test."""
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_columns.append(writer._df.columns)
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_columns


def test_schedule_waves_materializes_large_input_once(spark, saved_columns):
    work_df = spark.range(1200).selectExpr(
        "id", "0L AS job_id", "4 AS concurrency", "1L AS cost", "string(id) AS payload"
    )
    waves = schedule_waves(SizedDataFrame(work_df, 1200, 1 << 40), ["id"], 300)
    assert sum("payload" in columns for columns in saved_columns) == 1
    rows = sorted(
        collect_sorted_tuples(waves.rows, "id", "payload", "place", "wave", "lane")
    )
    assert rows == [(n, str(n), n, n // 400 << 32, n // 100 % 4) for n in range(1200)]
    assert sorted(waves.tasks) == [wave_index << 32 for wave_index in range(3)]


def test_probe_distributes_only_keys_and_returns_one_result_per_row(
    spark, tmp_path, saved_columns
):
    store = FolderStore(spark, str(tmp_path))
    store.connect().put(Write("lake", "there"), [b"abc"])
    rows = [
        ("lake", key, "note")
        for key in ("there", "there", "absent", "absent", "../unsafe")
    ]
    results_df = store.probe(
        frame(spark, "bucket STRING, dest_key STRING, payload STRING", rows)
    )
    assert sum("payload" in columns for columns in saved_columns) == 1
    assert collect_sorted_tuples(
        results_df, "dest_key", "payload", "head_status", "object_size"
    ) == [
        ("../unsafe", "note", 0, None),
        *[("absent", "note", None, None)] * 2,
        *[("there", "note", 200, 3)] * 2,
    ]


def test_writes_provenance_metadata_without_materializing_it(
    spark, tmp_path, saved_columns
):
    store = FolderStore(spark, str(tmp_path / "objects"))
    options = SyncOptions("root", "lake", part_size_bytes=4)
    source = make_table_source(spark, {"small": b"a", "large": b"0123456789"})
    run_sync(options, source, store, Workspace(spark, str(tmp_path / "workspace")))
    assert not any("metadata" in columns for columns in saved_columns)
    for name in ("small", "large"):
        assert store.connect().head("lake", name).metadata == {
            f"{options.metadata_prefix}file_id": name
        }


def test_stage_attaches_file_content_with_single_join(spark, no_broadcasts):
    files_df = frame(spark, "file_id STRING", [("a",), ("a",), ("gone",), (None,)])
    staged_df = make_table_source(spark, {"a": b"x", "unwanted": b"y"}).stage(files_df)
    assert (
        len(re.findall(r"^\(\d+\) \w+Join", get_query_plan(staged_df), re.MULTILINE))
        == 1
    )
    assert collect_sorted_tuples(staged_df) == [
        ("a", b"x"),
        ("a", b"x"),
        ("gone", None),
        (None, None),
    ]


def test_incomplete_run_parses_receipts_once_and_skips_them_for_file_count(
    spark, tmp_path
):
    class FailingStore(FolderStore):
        def store(self, attempts, source, transfer):
            receipt = collect_records(attempts.orderBy("path"))[0] | {
                "status": "uploaded",
                "finished_at": "2025-03-01T00:00:00Z",
            }
            TaskReceipts(*open_filesystem(f"{transfer.receipts}/task")).write(receipt)
            raise ConnectionError

    workspace = Workspace(spark, str(tmp_path / "workspace"))
    store = FailingStore(spark, str(tmp_path / "objects"))
    with pytest.raises(ConnectionError):
        run_sync(
            SyncOptions("root", "lake"),
            make_table_source(spark, {"a": b"x", "b": b"y"}),
            store,
            workspace,
            "nightly",
        )
    progress_df = workspace.progress("nightly")
    assert "get_json_object" not in get_query_plan(progress_df)
    assert collect_sorted_tuples(progress_df, "path", "logged_status") == [
        ("a", "uploaded"),
        ("b", None),
    ]
    events_df = workspace.audit_events("nightly", ["file_count"], ["discovered_files"])
    assert collect_sorted_tuples(events_df, "run", "job_id", "event", "file_count") == [
        ("nightly", 0, "discovered_files", 2)
    ]
    assert not any("/receipts/" in path for path in events_df.inputFiles())
