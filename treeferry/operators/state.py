"""The sync state table, with one row per file ever copied. Uploads upsert rows, and a sync never deletes them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.functions.items import LISTING_ORDER, get_provenance_value
from treeferry.functions.keys import normal_prefix
from treeferry.functions.text import digits_to_long
from treeferry.options import SyncOptions
from treeferry.sinks.keyed import KeyedTable

STATE_VALUE_COLUMNS = ("modified_time", "size", "dest_key", "etag")
STATE_SCHEMA = "file_id STRING, modified_time STRING, size BIGINT, dest_key STRING, etag STRING, uploaded_at TIMESTAMP"


def open_state_table(
    spark: SparkSession,
    path: str,
    initial_state: DataFrame | None = None,
    shared: bool = False,
) -> KeyedTable:
    """Open the state table at ``path``. It reads as ``initial_state`` (or empty) until its first version is published.

    A ``shared`` table holds the state of multiple jobs, with ``state_path`` as an additional key column.
    """
    if initial_state is not None and "uploaded_at" not in initial_state.columns:
        initial_state = initial_state.withColumn(
            "uploaded_at", F.lit(None).cast("timestamp")
        )
    if shared:
        return KeyedTable(
            spark,
            path,
            f"state_path STRING, {STATE_SCHEMA}",
            ["state_path", "file_id"],
            initial_state,
        )
    return KeyedTable(spark, path, STATE_SCHEMA, ["file_id"], initial_state)


def build_state_updates(
    results: DataFrame, key_cols: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Build state rows from a run's uploads. For a file copied to several keys, keep the first in listing order."""
    first_upload = F.min(
        F.struct("job_id", *LISTING_ORDER, *STATE_VALUE_COLUMNS)
    ).alias("first")
    return (
        results.where("status = 'uploaded'")
        .dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(first_upload)
        .selectExpr(
            *key_cols,
            *(f"first.{name}" for name in STATE_VALUE_COLUMNS),
            "current_timestamp() AS uploaded_at",
        )
    )


def get_latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return each file's latest upload receipt, breaking ties by the smallest (dest_key, modified_time, size, etag)."""
    latest_expr = "min(struct(-unix_micros(uploaded_at), dest_key, modified_time, size, etag, uploaded_at)) AS newest"
    return (
        receipts.groupBy("file_id")
        .agg(F.expr(latest_expr))
        .select(
            "file_id",
            *(f"newest.{name}" for name in (*STATE_VALUE_COLUMNS, "uploaded_at")),
        )
    )


def merge_receipts(
    state: KeyedTable, receipts: DataFrame, label: str | None = None
) -> None:
    """Upsert receipts into the state table, keeping existing rows that have a newer receipt."""
    existing_receipts = state.rows_for(receipts).where("uploaded_at IS NOT NULL")
    state.upsert(get_latest_receipts(receipts.unionByName(existing_receipts)), label)


def label_changes(state: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Label each row ``kept``, ``replaced`` or ``inserted`` relative to a previous state that has no upload times."""
    return state.join(
        previous_state.selectExpr("file_id", "true AS known"), "file_id", "left"
    ).selectExpr(
        "file_id",
        *STATE_VALUE_COLUMNS,
        "CASE WHEN uploaded_at IS NULL THEN 'kept' WHEN known THEN 'replaced' ELSE 'inserted' END AS change",
    )


def select_job_objects(objects: DataFrame, options: SyncOptions) -> DataFrame:
    """Return objects under a job's prefix, with their provenance as ``file_id``, ``stored_time`` and ``stored_size``."""
    metadata_keys = {
        "file_id": "file_id",
        "stored_time": "modified_time",
        "stored_size": "size",
    }
    return objects.where(
        (F.col("bucket") == options.bucket)
        & F.col("dest_key").startswith(normal_prefix(F.lit(options.prefix)))
    ).withColumns(
        {
            name: get_provenance_value(F.col("metadata"), options.metadata_prefix, key)
            for name, key in metadata_keys.items()
        }
    )


def rebuild_state(objects: DataFrame, options: SyncOptions) -> DataFrame:
    """Rebuild a job's state from the provenance metadata of each file's latest readable object."""
    latest_expr = "min(struct(-unix_micros(last_modified), dest_key, stored_time, stored_size, etag, last_modified))"
    return (
        select_job_objects(objects, options)
        .where("head_status = 200 AND file_id <> ''")
        .groupBy("file_id")
        .agg(F.expr(f"{latest_expr} AS newest"), F.expr("count(*) AS objects"))
        .select(
            "file_id",
            F.col("newest.stored_time").alias("modified_time"),
            digits_to_long(F.col("newest.stored_size")).alias("size"),
            "newest.dest_key",
            "newest.etag",
            F.col("newest.last_modified").alias("uploaded_at"),
            "objects",
        )
    )
