"""Jobs that read, update and recover the sync state, and plan syncs against it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.operators import changes, planning, state, state_documents
from treeferry.operators.key_filter import build_key_filter, mark_maybe_exists
from treeferry.operators.tree import select_live_files
from treeferry.plans.sync import build_compared_manifest
from treeferry.queries.dataset import MAIN_SYNC, Dataset
from treeferry.reports.drift import probe_keys
from treeferry.sinks.client import Write
from treeferry.sinks.folder import FolderStore

_STATE_COLUMNS = ("file_id", *state.STATE_VALUE_COLUMNS)


def import_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the jobs' JSON state documents into one state table, quarantining malformed documents."""
    dataset = Dataset(spark, data_dir)
    decoded_df = state_documents.decode_documents(dataset["state_files"])
    dataset.publish(
        "quarantined_documents", state_documents.unreadable_documents(decoded_df)
    )
    state_table = state.open_state_table(spark, f"{dataset.output}/state", shared=True)
    state_table.replace(
        state_documents.document_entries(decoded_df).withColumn(
            "uploaded_at", F.lit(None).cast("timestamp")
        )
    )
    return state_table.read().select("state_path", *_STATE_COLUMNS)


def read_job_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid job's initial state. Jobs without a state document start with empty state."""
    dataset = Dataset(spark, data_dir)
    entries_df = state_documents.document_entries(
        state_documents.decode_documents(dataset["state_files"])
    )
    return (
        dataset.jobs()
        .select("job_id", "state_path")
        .join(entries_df, "state_path")
        .select("job_id", *_STATE_COLUMNS)
    )


def export_state_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main sync's state as one JSON document, then read back its entries with their offsets."""
    dataset = Dataset(spark, data_dir)
    store = FolderStore(spark, dataset.output)
    write_request = Write("export", "state.json")
    write_result = state_documents.export_state(
        dataset.workspace().state.read(), store, write_request
    )
    entries_df = state_documents.read_state_document(
        spark, f"{dataset.output}/export/state.json", with_offsets=True
    )
    return entries_df.withColumn(
        "document_bytes", F.lit(write_result.size).cast("long")
    )


def publish_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``sync_state`` as a workspace's initial state, and read it back as a later run would."""
    dataset = Dataset(spark, data_dir)
    state_table = dataset.workspace().state
    state_table.replace(state_table.read())
    return dataset.workspace(empty=True).state.read().select(*_STATE_COLUMNS)


def upsert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the upload receipts into the state table, and return the published rows with their change type."""
    dataset = Dataset(spark, data_dir)
    state_table = dataset.workspace().state
    state.merge_receipts(state_table, dataset["upload_receipts"])
    return state.label_changes(state_table.read(), dataset["sync_state"])


def state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diff between the published state versions before and after merging the upload receipts."""
    dataset = Dataset(spark, data_dir)
    state_table = dataset.workspace().state
    state_table.replace(state_table.read())
    state.merge_receipts(state_table, dataset["upload_receipts"], "receipts")
    value_exprs = (
        f"{side}.{column} AS {side}_{column}"
        for side in ("old", "new")
        for column in state.STATE_VALUE_COLUMNS
    )
    return state_table.changes_since("receipts").selectExpr(
        "file_id", "old IS NULL AS is_new", *value_exprs
    )


def rebuild_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the main sync's state from its objects' provenance metadata, and publish it for the next run."""
    dataset = Dataset(spark, data_dir)
    recovered_df = dataset.publish(
        "recovered", state.rebuild_state(dataset["dest_objects"], MAIN_SYNC)
    )
    dataset.workspace(empty=True).state.replace(recovered_df)
    return recovered_df.select(*_STATE_COLUMNS, "objects")


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each non-trashed file as new, unchanged, or changed in modification time, size or both."""
    dataset = Dataset(spark, data_dir)
    changes_df = changes.detect_changes(
        select_live_files(dataset["source_catalog"]), dataset["sync_state"]
    )
    return changes_df.select(
        "file_id", "change", "modified_time", "size", "old_modified_time", "old_size"
    )


def probe_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each key recorded by the main sync exists, distinguishing missing objects from errors."""
    dataset = Dataset(spark, data_dir)
    keys_df = (
        dataset["sync_state"]
        .select("dest_key")
        .union(dataset["upload_receipts"].select("dest_key"))
    )
    return probe_keys(keys_df, dataset.table_store(), MAIN_SYNC.bucket)


def existence_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the main sync's keys may exist, using a persisted probabilistic filter of the bucket's keys."""
    dataset = Dataset(spark, data_dir)
    objects_df = dataset["dest_objects"].where(F.col("bucket") == MAIN_SYNC.bucket)
    key_filter_df = dataset.publish("key_filter", build_key_filter(objects_df))
    return mark_maybe_exists(
        dataset.manifest().select("dest_key").distinct(), key_filter_df
    )


def skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed files whose destination key does not exist yet."""
    dataset = Dataset(spark, data_dir)
    manifest = build_compared_manifest(dataset.links(), MAIN_SYNC, None)
    return planning.skip_existing(manifest, dataset.table_store()).select(
        "file_id", "path", "dest_key"
    )


def resolve_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed file's flattened key and whether the file takes precedence with and without overwriting."""
    manifest = build_compared_manifest(
        Dataset(spark, data_dir).links(), replace(MAIN_SYNC, preserve_path=False), None
    )
    return planning.with_key_claims(manifest).selectExpr(
        "file_id",
        "path",
        "dest_key",
        "is_first AS owns_when_keeping",
        "is_last AS owns_when_overwriting",
    )


def plan_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the main sync's action per file for all four combinations of ``skip_if_unchanged`` and ``keep_existing``."""
    dataset = Dataset(spark, data_dir)
    manifest = build_compared_manifest(
        dataset.links(), MAIN_SYNC, dataset["sync_state"]
    )
    return planning.compare_skip_settings(manifest, dataset.table_store()).select(
        "skip_if_unchanged", "keep_existing", "file_id", "path", "dest_key", "action"
    )
