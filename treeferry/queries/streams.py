"""Streaming jobs, each of which runs until all available rows in its source table are processed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from treeferry.queries.dataset import MAIN_SYNC, Dataset
from treeferry.streaming.ingest import EditBursts, ListingIngest, StateUpsert
from treeferry.streaming.monitors import FailureAlerts, RunMonitor, StatusCounts
from treeferry.streaming.sync import StreamingSync

WATCH_SYNC = replace(MAIN_SYNC, prefix="raw/watch/", keep_existing=False)


def streaming_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the watched files from the listing scan stream, and return the status of each listed row."""
    dataset = Dataset(spark, data_dir)
    job = StreamingSync(
        spark,
        dataset.output,
        WATCH_SYNC,
        dataset.source(),
        dataset.table_store(empty=True),
        dataset["sync_state"],
    )
    return job.catch_up(dataset.stream("listing_scans"))


def streaming_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the upload receipt stream into the main sync's state, and return the updated state."""
    dataset = Dataset(spark, data_dir)
    return StateUpsert(spark, dataset.output, dataset["sync_state"]).catch_up(
        dataset.stream("upload_receipts")
    )


def streaming_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of folder contents from the stream of listing responses."""
    dataset = Dataset(spark, data_dir)
    return ListingIngest(spark, dataset.output).catch_up(
        dataset.stream("listing_pages")
    )


def streaming_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each watched file's edits from the listing scan stream."""
    dataset = Dataset(spark, data_dir)
    return EditBursts(spark, dataset.output).catch_up(dataset.stream("listing_scans"))


def streaming_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count file outcomes per hour from the log stream."""
    dataset = Dataset(spark, data_dir)
    return StatusCounts(spark, dataset.output).catch_up(dataset.stream("run_logs"))


def streaming_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-job failure spikes in the log stream using one-hour sliding windows."""
    dataset = Dataset(spark, data_dir)
    return FailureAlerts(spark, dataset.output).catch_up(dataset.stream("run_logs"))


def streaming_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run in the log stream as on time, slow, unfinished or missing its start event."""
    dataset = Dataset(spark, data_dir)
    return RunMonitor(spark, dataset.output).catch_up(dataset.stream("run_logs"))
