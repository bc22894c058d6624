"""Health checks for the source tree, the destination and the job table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeferry.operators.tree import list_files, select_live_files, create_starts_table
from treeferry.options import LIMITS
from treeferry.queries.dataset import MAIN_SYNC, Dataset
from treeferry.reports import capacity, drift, folders, jobs, keys, objects


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file and byte counts per folder, to size a sync before configuring it."""
    return folders.compute_folder_sizes(Dataset(spark, data_dir)["source_catalog"])


def unreachable_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that a sync from the root cannot reach, with the reason for each."""
    return folders.find_unreachable_items(Dataset(spark, data_dir)["source_catalog"])


def folder_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders that are part of a cycle in the folder graph."""
    return folders.find_folder_cycles(Dataset(spark, data_dir)["source_catalog"])


def duplicate_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders with identical contents."""
    return folders.find_duplicate_folders(Dataset(spark, data_dir)["source_catalog"])


def crowded_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter folders, whose child counts will dominate listing time."""
    return folders.find_heavy_hitter_folders(Dataset(spark, data_dir)["source_catalog"])


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the main sync's destination key collisions, for both the preserved and flattened path layouts."""
    return keys.find_key_collisions(
        list_files(Dataset(spark, data_dir).links(), create_starts_table(spark), ()),
        MAIN_SYNC.prefix,
    )


def unsafe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the main sync's keys that are invalid or ambiguous in an object store or file system."""
    return keys.find_unsafe_keys(Dataset(spark, data_dir).manifest())


def reconcile_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state row against both the source and the destination."""
    data = Dataset(spark, data_dir)
    return drift.reconcile(
        data["source_catalog"], data["sync_state"], data.table_store(), MAIN_SYNC
    )


def stale_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the main sync's objects that are out of date with their source files."""
    data = Dataset(spark, data_dir)
    return drift.find_stale_objects(
        data["source_catalog"], data["dest_objects"], MAIN_SYNC
    )


def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects under the main sync's prefix that no current file maps to."""
    data = Dataset(spark, data_dir)
    return drift.find_orphan_objects(
        data["source_catalog"], data["dest_objects"], MAIN_SYNC
    )


def plan_moved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how to transfer renamed and moved files to their new keys."""
    data = Dataset(spark, data_dir)
    return drift.plan_moved_files(
        data["source_catalog"], data["sync_state"], data.table_store(), MAIN_SYNC
    )


def request_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the API requests for the main sync's next run, to check against quotas."""
    data = Dataset(spark, data_dir)
    return capacity.estimate_requests(
        data.links(), data["sync_state"], data.table_store(), MAIN_SYNC
    )


def sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sync progress and pending bytes per top-level folder."""
    data = Dataset(spark, data_dir)
    return capacity.compute_sync_backlog(data.manifest(), data["sync_state"])


def balanced_transfer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pending files to balanced batches, one per worker at the maximum allowed concurrency."""
    data = Dataset(spark, data_dir)
    return capacity.assign_transfer_batches(
        data.manifest(), data["sync_state"], batches=LIMITS["concurrency"][1]
    )


def size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size percentiles per file type, for tuning chunk size and parallelism."""
    return capacity.compute_size_quantiles(
        select_live_files(Dataset(spark, data_dir)["source_catalog"])
    )


def destination_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute object counts and total bytes per bucket and prefix."""
    return objects.compute_prefix_usage(Dataset(spark, data_dir)["dest_objects"])


def encryption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the objects under each job's prefix against that job's encryption settings."""
    data = Dataset(spark, data_dir)
    return objects.audit_encryption(data.jobs(), data["dest_objects"])


def sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between source modification and upload, by bucket and month."""
    return objects.compute_sync_lag(Dataset(spark, data_dir)["dest_objects"])


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of each bucket's objects."""
    return objects.sample_objects(Dataset(spark, data_dir)["dest_objects"])


def config_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of jobs that could overwrite each other's objects or state."""
    return jobs.find_config_conflicts(Dataset(spark, data_dir).jobs())


def contested_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prefixes and state files that multiple jobs write to, reporting conflicts per location, not per pair."""
    return jobs.find_conflicting_locations(Dataset(spark, data_dir).jobs())


def nested_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose folder is already covered by another job."""
    data = Dataset(spark, data_dir)
    return jobs.nested_jobs(data.jobs(), data.links())


def job_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other jobs that cover each job's folder, and identify the nearest one."""
    data = Dataset(spark, data_dir)
    return jobs.compute_job_coverage(data.jobs(), data.links())
