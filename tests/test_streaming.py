"""Test that streaming jobs produce the same result regardless of batch boundaries, restarts and replays."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    frame,
    get_query_plan,
    run_sql,
    session_settings,
    collect_sorted_tuples,
    utc,
)
from treeferry.queries import streams_sql
from treeferry.queries.dataset import Dataset
from treeferry.queries.streams import WATCH_SYNC
from treeferry.sinks.table_store import TableStore
from treeferry.sources.table_source import TableSource
from treeferry.sources.tables import stream_table
from treeferry.streaming.ingest import EditBursts, ListingIngest, StateUpsert
from treeferry.streaming.monitors import FailureAlerts, RunMonitor, StatusCounts
from treeferry.streaming.sync import StreamingSync


def _make_streaming_sync(data: Dataset, path: str) -> StreamingSync:
    store = TableStore(data.spark, f"{path}/objects")
    return StreamingSync(
        data.spark, path, WATCH_SYNC, data.source(), store, data["sync_state"]
    )


JOBS = {
    "STREAMING_SYNC": ("listing_scans", _make_streaming_sync),
    "STREAMING_STATE_UPSERT": (
        "upload_receipts",
        lambda data, path: StateUpsert(data.spark, path, data["sync_state"]),
    ),
    "STREAMING_LISTING_INGEST": (
        "listing_pages",
        lambda data, path: ListingIngest(data.spark, path),
    ),
    "STREAMING_EDIT_BURSTS": (
        "listing_scans",
        lambda data, path: EditBursts(data.spark, path),
    ),
    "STREAMING_STATUS_COUNTS": (
        "run_logs",
        lambda data, path: StatusCounts(data.spark, path),
    ),
    "STREAMING_FAILURE_ALERTS": (
        "run_logs",
        lambda data, path: FailureAlerts(data.spark, path),
    ),
    "STREAMING_RUN_MONITOR": (
        "run_logs",
        lambda data, path: RunMonitor(data.spark, path),
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def _delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").iterdir()
        if path.name.isdigit()
    )
    for path in (checkpoint / "commits").iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_out_of_order_batches_restart_and_replay(
    spark, datasets, tmp_path, name
):
    table_name, make_job = JOBS[name]
    data = Dataset(spark, datasets["awkward"])
    path = tmp_path / "job"
    rows = pq.read_table(f"{datasets['awkward']}/{table_name}.parquet")
    indices = random.Random(1).sample(range(rows.num_rows), rows.num_rows)
    input_dir = tmp_path / f"{table_name}.parquet"
    input_dir.mkdir()

    def run_job():
        return make_job(data, str(path)).catch_up(
            stream_table(spark, str(tmp_path), table_name, files_per_batch=1)
        )

    pq.write_table(rows.take(indices[0::3]), input_dir / "0.parquet")
    run_job()
    _delete_last_commit(path / "checkpoint")
    pq.write_table(rows.take(indices[1::3] + indices[:20]), input_dir / "1.parquet")
    pq.write_table(rows.take(indices[2::3]), input_dir / "2.parquet")
    assert_same_rows(
        run_job().toArrow(), run_sql(getattr(streams_sql, name), datasets["awkward"])
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, datasets, tmp_path
):
    RunMonitor(spark, str(tmp_path)).catch_up(
        Dataset(spark, datasets["awkward"]).stream("run_logs")
    )
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_sync_handles_late_scans_and_crash_before_results_are_written(
    spark, datasets, tmp_path, monkeypatch
):
    data = Dataset(spark, datasets["awkward"])
    job = _make_streaming_sync(data, str(tmp_path))
    job.history.bucket_bytes = 2000
    df = job.transform(data["listing_scans"]).selectExpr(
        "*", "day(scanned_at) AS day", "hash(*) % 4 = 0 AS late"
    )
    df = df.selectExpr(
        "*",
        "CASE WHEN day > 25 THEN 0 WHEN day < 4 THEN int(late) + 1 ELSE 2 - int(late) END part",
    )
    batches = [
        df.where(f"part = {part}").drop("day", "late", "part") for part in range(3)
    ]

    def crash(*_, **__):
        raise ConnectionError

    job.publish(batches[0], "batch-0")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(job.history, "append", crash)
        job.publish(batches[1], "batch-1")
    for batch_id in (1, 2):
        job.publish(batches[batch_id], f"batch-{batch_id}")
    assert_same_rows(
        job.result().toArrow(), run_sql(streams_sql.STREAMING_SYNC, datasets["awkward"])
    )
    assert any(batch.facts.get("buckets") for batch in job.history.batches())


def test_late_row_revises_results_without_reading_other_history_buckets(
    spark, tmp_path
):
    source = TableSource(
        None, frame(spark, "file_bodies", [(f"f{n}", b"body") for n in range(200)])
    )
    job = StreamingSync(
        spark,
        str(tmp_path),
        WATCH_SYNC,
        source,
        TableStore(spark, str(tmp_path / "objects")),
    )
    job.history.bucket_bytes = 4000

    def make_scan(day: int, num_files: int):
        rows = [
            dict(
                file_id=f"f{n}",
                folder_id="d",
                name=f"n{n}",
                scanned_at=utc(2025, 3, day),
            )
            for n in range(num_files)
        ]
        return job.transform(frame(spark, "listing_scans", rows))

    job.publish(make_scan(2, 200), "batch-0")
    contents = {
        file: file.read_bytes() for file in (tmp_path / "results").rglob("*.parquet")
    }
    other_files = [
        file
        for file in contents
        if "f0" not in pq.ParquetFile(file).read()["file_id"].to_pylist()
    ]
    assert len(other_files) == len(contents) - 1 >= 7
    # Corrupt the other buckets so that the late batch fails if it reads them.
    for file in other_files:
        file.write_bytes(b"not Parquet")
    job.publish(make_scan(1, 1), "batch-1")
    for file in other_files:
        file.write_bytes(contents[file])
    revised_df = (
        job.result().where("file_id = 'f0'").selectExpr("day(scanned_at)", "status")
    )
    assert (
        collect_sorted_tuples(revised_df) == [(1, "uploaded"), (2, "skipped_unchanged")]
        and job.result().count() == 201
    )


def test_late_listing_keeps_latest_version_in_store_and_state(spark, tmp_path):
    source = TableSource(
        frame(spark, "source_catalog", []),
        frame(spark, "file_bodies", [("f", b"body")]),
    )
    store = TableStore(spark, str(tmp_path / "objects"))
    job = StreamingSync(spark, str(tmp_path / "job"), WATCH_SYNC, source, store)
    for label, day in (("batch-0", 2), ("batch-1", 1)):
        row = dict(
            file_id="f",
            folder_id="d",
            name="n",
            scanned_at=utc(2025, 3, day),
            modified_time=f"t{day}",
        )
        job.publish(job.transform(frame(spark, "listing_scans", [row])), label)

    assert collect_sorted_tuples(job.result(), "status") == [("uploaded",)] * 2
    assert collect_sorted_tuples(job.state.read(), "modified_time", "dest_key") == [
        ("t2", "raw/watch/d/n")
    ]
    objects_df = store.objects("content", "metadata['drive_modified_time'] AS time")
    assert collect_sorted_tuples(objects_df, "content", "time") == [(b"body", "t2")]


def test_sync_batch_reads_only_matching_state_bucket_and_no_older_history(
    spark, tmp_path
):
    source = TableSource(None, frame(spark, "file_bodies", [("f1", b"body")]))
    job = StreamingSync(
        spark,
        str(tmp_path),
        WATCH_SYNC,
        source,
        TableStore(spark, str(tmp_path / "objects")),
    )
    job.state.bucket_bytes = 100_000
    state_exprs = [
        "concat('f', id) file_id",
        "'t1' modified_time",
        "1L size",
        "md5(string(id)) dest_key",
        "'e' etag",
    ]
    job.state.replace(spark.range(10_000).selectExpr(*state_exprs, "now() uploaded_at"))
    (required_file,) = job.state.rows_for(
        frame(spark, "file_id STRING", [("f1",)])
    ).inputFiles()
    assert len(job.state.layout()) >= 8

    def corrupt_other_files(folder: str) -> None:
        """Corrupt the Parquet files in ``folder`` that a batch must not read."""
        for file in (tmp_path / folder).rglob("*.parquet"):
            if not required_file.endswith(str(file)):
                file.write_bytes(b"not Parquet")

    corrupt_other_files("state")
    for day, status in ((1, "skipped_unchanged"), (2, "uploaded")):
        corrupt_other_files("results")
        row = dict(
            file_id="f1", folder_id="d", name="n", scanned_at=utc(2025, 3, day), size=1
        )
        job.publish(
            job.transform(
                frame(spark, "listing_scans", [{**row, "modified_time": f"t{day}"}])
            ),
            f"day-{day}",
        )
        assert collect_sorted_tuples(
            job.history.read([job.history.find(f"day-{day}")]), "status"
        ) == [(status,)]


@pytest.mark.parametrize("monitor", [StatusCounts, FailureAlerts])
def test_counts_each_line_once_after_crash_between_totals_and_bitmap_writes(
    spark, tmp_path, monkeypatch, monitor
):
    line = '{"event": "file_failed", "timestamp": "2025-03-01T10:00:00Z"}'
    job = monitor(spark, str(tmp_path))

    def make_batch(*line_nos: int):
        logs = [
            {"job_id": 1, "run_id": 1, "line_no": line_no, "line": line}
            for line_no in line_nos
        ]
        return job.transform(frame(spark, "run_logs", logs))

    first_batch = make_batch(-1, 0, 63, 63, 64, 2**31 - 1)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(job.seen, "upsert", None)
        job.publish(first_batch, "batch-0")
    job.publish(first_batch, "batch-0")
    job.publish(make_batch(-1, 63, 127, 2**31 - 1), "batch-1")
    assert set(collect_sorted_tuples(job.result(), job.table.columns[2])) == {
        (6,)
    } and "Pandas" not in get_query_plan(first_batch)
