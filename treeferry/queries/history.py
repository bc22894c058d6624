"""Historical reports and forecasts built from run logs and daily listing snapshots."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from treeferry.operators.events import load_events
from treeferry.queries.dataset import Dataset
from treeferry.reports import forecasts, jobs, runs, scans

logger = logging.getLogger(__name__)

TRAIN_BEFORE = datetime(2025, 2, 15, tzinfo=timezone.utc)


def parse_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into a table of typed events, partitioned by UTC day. Unparseable lines are quarantined."""
    data = Dataset(spark, data_dir)
    events, _ = load_events(data["run_logs"], f"{data.output}/logs")
    return events.drop("event_day")


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each logged run and check that its event counts reconcile."""
    return runs.run_history(Dataset(spark, data_dir)["run_logs"])


def persistent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that fail repeatedly across runs."""
    return runs.find_persistent_failures(Dataset(spark, data_dir)["run_logs"])


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by day and cause."""
    return runs.summarise_failure_causes(Dataset(spark, data_dir)["run_logs"])


def run_pileups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which runs of the same job overlapped, and the run whose state write took effect."""
    return runs.find_run_overlap_periods(Dataset(spark, data_dir)["run_logs"])


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of the same job that were active concurrently."""
    return runs.find_overlapping_runs(Dataset(spark, data_dir)["run_logs"])


def overwritten_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where one file's object was overwritten by a different file."""
    data = Dataset(spark, data_dir)
    return runs.find_overwritten_keys(data["run_logs"], data["sync_configs"])


def distinct_files_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct files processed per day and per trailing week."""
    return runs.estimate_daily_distinct_files(Dataset(spark, data_dir)["run_logs"])


def job_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each job last completed and flag stale jobs."""
    data = Dataset(spark, data_dir)
    return jobs.compute_job_freshness(data["sync_configs"], data["run_logs"])


def scan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily listing snapshots into a change feed of added, removed, edited, renamed and moved items."""
    return scans.compute_scan_changes(Dataset(spark, data_dir)["listing_scans"])


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tracked file's version history with validity intervals, and save it as a table."""
    data = Dataset(spark, data_dir)
    return data.publish("file_versions", scans.file_versions(data["listing_scans"]))


def _publish_forecast(data: Dataset, forecast: forecasts.Forecast) -> DataFrame:
    logger.info(
        "held-out errors: %s", data.publish("errors", forecast.errors).first().asDict()
    )
    return forecast.predictions


def change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each tracked file changes by the last scan. Save and log the held-out error."""
    data = Dataset(spark, data_dir)
    return _publish_forecast(data, forecasts.forecast_changes(data["listing_scans"]))


def run_duration_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the duration of each run after the training cutoff, as of its start. Save and log the held-out error."""
    data = Dataset(spark, data_dir)
    return _publish_forecast(
        data,
        forecasts.forecast_durations(
            data["run_logs"], data["sync_configs"], train_before
        ),
    )


def unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs that deviate from their job's baseline, such as mass re-uploads and unexpectedly empty listings."""
    data = Dataset(spark, data_dir)
    return forecasts.detect_anomalous_runs(data["run_logs"], data["sync_configs"])
