"""End-to-end sync jobs over the dataset tables, each returning a different view of the run's results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.functions.items import LISTING_ORDER, get_provenance_value
from treeferry.operators import transfer
from treeferry.operators.planning import plan_copies, with_key_claims
from treeferry.operators.skew import with_row_numbers
from treeferry.operators.state import label_changes
from treeferry.operators.tree import select_live_files
from treeferry.options import SyncOptions
from treeferry.plans import repairs, upkeep
from treeferry.plans.fleet import rehearse_fleet, run_fleet
from treeferry.plans.sync import (
    SyncFailed,
    SyncReport,
    Workspace,
    new_run_name,
    plan_job,
    run_sync,
)
from treeferry.queries.dataset import MAIN_SYNC, Dataset
from treeferry.reports.requests import summarise_load
from treeferry.sinks.base import Destination, Transfer
from treeferry.sources.table_source import TableSource
from treeferry.storage import save

ENCRYPTED_SYNC = replace(MAIN_SYNC, sse_mode="aws:kms", kms_key_id="alias/ingest")
FLAT_SYNC = replace(
    MAIN_SYNC,
    include_globs=("*.csv", "*.txt"),
    exclude_globs=("_*",),
    prefix="/raw/flat/",
    preserve_path=False,
)
TRIAL_SYNC = replace(MAIN_SYNC, include_globs=("*.csv",), max_files=250)
SECURED_SYNC = replace(ENCRYPTED_SYNC, bucket="lake-secure", prefix="landing/")
STRICT_SYNC = replace(MAIN_SYNC, stop_on_error=True)

_FILE = ("file_id", "path", "dest_key")
_OUTCOME = ("status", "bytes_copied", "etag", "error")
_COUNTS = (
    "discovered",
    "failures",
    "uploaded",
    "skipped_unchanged",
    "skipped_exists",
    "skipped_collision",
)


def _run_table_sync(data: Dataset, options: SyncOptions = MAIN_SYNC) -> SyncReport:
    return run_sync(options, data.source(), data.table_store(), data.workspace())


def _run_dry_sync(data: Dataset) -> SyncReport:
    metadata_only_source = TableSource(data["source_catalog"])
    return run_sync(
        replace(MAIN_SYNC, dry_run=True),
        metadata_only_source,
        data.table_store(),
        data.workspace(),
    )


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main sync: copy new files, record them in the sync state, and return each file's result."""
    return _run_table_sync(Dataset(spark, data_dir)).results.select(*_FILE, *_OUTCOME)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main sync and return its summary counts."""
    return _run_table_sync(Dataset(spark, data_dir)).jobs.select(*_COUNTS)


def first_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial full load into an empty, encrypted bucket and return the objects read back from it."""
    data = Dataset(spark, data_dir)
    store = data.table_store(empty=True)
    run_sync(ENCRYPTED_SYNC, data.source(), store, data.workspace(empty=True))
    provenance_cols = [
        get_provenance_value(
            F.col("metadata"), ENCRYPTED_SYNC.metadata_prefix, name
        ).alias(f"meta_{name}")
        for name in ("file_id", "modified_time", "size")
    ]
    return store.read_back().select(
        "dest_key", "stored_bytes", "sha256", *provenance_cols, "sse_mode", "kms_key_id"
    )


def refresh_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main sync with overwrites enabled to refresh modified files, and return the updated sync state."""
    data = Dataset(spark, data_dir)
    workspace = data.workspace()
    run_sync(
        replace(MAIN_SYNC, keep_existing=False),
        data.source(),
        data.table_store(empty=True),
        workspace,
    )
    return label_changes(workspace.state.read(), data["sync_state"])


def flat_filtered_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync CSV and text files to a single flat prefix and report which file owns each destination key."""
    data = Dataset(spark, data_dir)
    report = run_sync(
        FLAT_SYNC,
        data.source(),
        data.table_store(empty=True),
        data.workspace(empty=True),
    )
    return with_key_claims(report.results).selectExpr(
        *_FILE, "first_file_id AS owner_id", "status", "bytes_copied"
    )


def capped_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial sync limited to the first ``max_files`` CSV files in listing order."""
    results = _run_table_sync(Dataset(spark, data_dir), TRIAL_SYNC).results.select(
        *_FILE, "depth", "status"
    )
    return with_row_numbers(results, LISTING_ORDER).selectExpr(
        "int(position) AS position", *_FILE, "status"
    )


def dry_run_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main sync's planned action for each file, without reading file contents or storing anything."""
    return _run_dry_sync(Dataset(spark, data_dir)).results.select(
        *_FILE, "size", "status"
    )


def dry_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and total reported bytes per status for a dry run of the main sync."""
    results = _run_dry_sync(Dataset(spark, data_dir)).results
    return results.groupBy("status").agg(
        F.expr("count(*) AS files"), F.expr("coalesce(sum(size), 0) AS total_bytes")
    )


def _run_fail_fast_sync(data: Dataset, destination: Destination) -> DataFrame:
    try:
        report, failed = (
            run_sync(STRICT_SYNC, data.source(), destination, data.workspace()),
            False,
        )
    except SyncFailed as exc:
        report, failed = exc.report, True
    return report.results.select(
        *_FILE, "action", "status", F.lit(failed).alias("run_failed")
    )


def fail_fast_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main sync with per-object writes, stop at the first failure, and return the persisted results."""
    data = Dataset(spark, data_dir)
    return _run_fail_fast_sync(data, data.folder_store())


def fail_fast_bulk_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main sync into a table store, copying only the files before the first failure in listing order."""
    data = Dataset(spark, data_dir)
    return _run_fail_fast_sync(data, data.table_store())


def repeat_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main sync twice and return both runs' counts. The sync is idempotent, so the rerun copies nothing."""
    data = Dataset(spark, data_dir)
    first, second = (
        _run_table_sync(data).jobs.select(F.lit(run_no).alias("run_no"), *_COUNTS)
        for run_no in (1, 2)
    )
    return first.union(second)


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main sync and return its events from the audit log."""
    data = Dataset(spark, data_dir)
    events = data.workspace().audit_events(_run_table_sync(data).run)
    return events.select("event", "level", *_FILE, "status", "file_count", "failures")


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main sync and count its audit events, ETags and errors by event type, level and status."""
    data = Dataset(spark, data_dir)
    return (
        data.workspace()
        .audit_events(_run_table_sync(data).run)
        .groupBy("event", "level", "status")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count(etag) AS etags"),
            F.expr("count(error) AS errors"),
        )
    )


def transfer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the main sync's pending files individually, within its concurrency limit, and return each result."""
    data = Dataset(spark, data_dir)
    source, store = data.source(), data.folder_store()
    plan = save(
        plan_job(MAIN_SYNC, source, store, data.workspace()).where("action = 'copy'")
    )
    results = data.publish(
        "results",
        transfer.transfer_files(plan, source, store, Transfer(new_run_name())),
    )
    return results.select(*_FILE, "status", "bytes_copied", "etag")


def write_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up each non-trashed file as an object keyed by file ID, and return the objects read back from the store."""
    data = Dataset(spark, data_dir)
    store = data.folder_store(empty=True, throttled=False)
    files = select_live_files(data["source_catalog"]).withColumn(
        "dest_key", F.concat(F.lit("by-id/"), "file_id")
    )
    write_results = store.store(
        plan_copies(files, ENCRYPTED_SYNC), data.source(), Transfer(new_run_name())
    )
    data.publish("receipts", write_results)
    return store.read_back().select(
        "bucket", "dest_key", "etag", "stored_bytes", "sse_mode", "kms_key_id"
    )


def fleet_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured jobs as a single batch and return one result per job and file."""
    data = Dataset(spark, data_dir)
    report = run_fleet(
        data["sync_configs"],
        data.source(),
        data.table_store(),
        f"{data.output}/workspace",
        data["state_files"],
    )
    data.publish("job_summaries", report.jobs)
    return report.results.select(
        "job_id", "file_id", "path", "bucket", "dest_key", "status"
    )


def request_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each job's initial load with per-object writes and return its list and copy requests with timings."""
    data = Dataset(spark, data_dir)
    store = data.folder_store(empty=True)
    return rehearse_fleet(
        data["sync_configs"], data.source(), store, f"{data.output}/workspace"
    )


def request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each job's initial load and return its request counts and concurrency."""
    return summarise_load(request_trace(spark, data_dir))


def restore_missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-copy the main sync's missing objects and return each one's status, stored size and checksum."""
    data = Dataset(spark, data_dir)
    store = data.table_store()
    report = repairs.restore_missing_objects(
        MAIN_SYNC, data["source_catalog"], data.source(), store, data.workspace()
    )
    return report.results.join(
        store.read_back(), ["bucket", "dest_key"], "left"
    ).selectExpr(
        "dest_key",
        "file_id",
        "if(status = 'uploaded', 'restored', status) AS status",
        "stored_bytes",
        "sha256",
    )


def refresh_stale_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the stale objects written by the main sync, and return each with its updated provenance."""
    data = Dataset(spark, data_dir)
    store = data.table_store()
    report = repairs.refresh_stale_objects(
        MAIN_SYNC,
        data["source_catalog"],
        data["dest_objects"],
        data.source(),
        store,
        data.workspace(),
    )
    stored_time = get_provenance_value(
        F.col("metadata"), MAIN_SYNC.metadata_prefix, "modified_time"
    )
    refreshed = store.read_back().select(
        "dest_key", "sha256", stored_time.alias("stored_time")
    )
    return report.results.select("dest_key", "file_id", "status").join(
        refreshed, "dest_key", "left"
    )


def copy_moved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the main sync's moved files to their new keys, and return each file's key in the updated sync state."""
    data = Dataset(spark, data_dir)
    workspace = data.workspace()
    report = repairs.copy_moved_files(
        MAIN_SYNC, data["source_catalog"], data.source(), data.table_store(), workspace
    )
    state_keys = workspace.state.read().selectExpr("file_id", "dest_key AS state_key")
    return report.results.selectExpr("file_id", "dest_key AS new_key", "status").join(
        state_keys, "file_id"
    )


def retry_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the files whose latest logged attempt failed, without listing any folders."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, f"{data.output}/workspace", shared=True)
    report = repairs.retry_failed_files(
        data["run_logs"],
        data.jobs(),
        data["source_catalog"],
        data.source(),
        data.table_store(),
        workspace,
    )
    return report.results.select("job_id", "file_id", "dest_key", "status")


def scrub_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the main sync's objects, repair them from the source where possible, and return their checksums."""
    data = Dataset(spark, data_dir)
    store = data.table_store()
    scrub_results = upkeep.scrub_objects(
        MAIN_SYNC,
        data["dest_objects"],
        data["object_bodies"],
        data.source(),
        store,
        data.workspace(),
    )
    return scrub_results.join(store.read_back(), "dest_key", "left").selectExpr(
        "dest_key",
        "verdict",
        "found_sha256",
        "coalesce(sha256, found_sha256) AS final_sha256",
    )


def migrate_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the main sync's objects and state to an encrypted bucket, and return the new objects' metadata."""
    data = Dataset(spark, data_dir)
    store = data.table_store(empty=True)
    old_tables = (
        data[name] for name in ("sync_state", "dest_objects", "object_bodies")
    )
    results = upkeep.migrate_destination(
        MAIN_SYNC, SECURED_SYNC, *old_tables, store, data.workspace(empty=True)
    )
    stored_time = get_provenance_value(
        F.col("metadata"), MAIN_SYNC.metadata_prefix, "modified_time"
    )
    object_cols = [
        "stored_bytes",
        "sha256",
        stored_time.alias("meta_modified_time"),
        "sse_mode",
        "kms_key_id",
    ]
    return results.join(store.read_back(), F.expr("new_key = dest_key"), "left").select(
        *results.columns, *object_cols
    )


def mirror_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate source deletions to the objects and state rows the main sync owns, and report which remain."""
    data = Dataset(spark, data_dir)
    store = data.table_store()
    workspace = data.workspace()
    results = upkeep.mirror_deletions(
        MAIN_SYNC, data.source(), data["dest_objects"], store, workspace
    )
    remaining_state = workspace.state.rows_for(results).selectExpr(
        "file_id", "true AS known"
    )
    return (
        store.probe(results.withColumn("bucket", F.lit(MAIN_SYNC.bucket)))
        .join(remaining_state, "file_id", "left")
        .withColumns(
            {
                "object_left": F.isnotnull("head_status"),
                "state_left": F.isnotnull("known"),
            }
        )
        .select("file_id", "dest_key", "status", "object_left", "state_left")
    )
