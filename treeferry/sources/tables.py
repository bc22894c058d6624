"""Schemas and readers for the Parquet tables that describe a source, a destination and past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "source_catalog": (
        "file_id STRING, name STRING, mime_type STRING, modified_time STRING, size BIGINT, "
        "parents ARRAY<STRING>, trashed BOOLEAN, md5_checksum STRING"
    ),
    "file_bodies": "file_id STRING, content BINARY",
    "listing_pages": (
        "request_id BIGINT, folder_id STRING, page_token STRING, http_status INT, body STRING, fetched_at TIMESTAMP"
    ),
    "listing_scans": (
        "file_id STRING, scanned_at TIMESTAMP, folder_id STRING, name STRING, mime_type STRING, "
        "modified_time STRING, size BIGINT, received_at TIMESTAMP"
    ),
    "sync_state": "file_id STRING, modified_time STRING, size BIGINT, dest_key STRING, etag STRING",
    "upload_receipts": (
        "file_id STRING, modified_time STRING, size BIGINT, dest_key STRING, etag STRING, uploaded_at TIMESTAMP"
    ),
    "dest_objects": (
        "bucket STRING, dest_key STRING, size BIGINT, etag STRING, last_modified TIMESTAMP, "
        "metadata MAP<STRING, STRING>, sse_mode STRING, kms_key_id STRING, head_status INT"
    ),
    "object_bodies": "bucket STRING, dest_key STRING, content BINARY",
    "sync_configs": (
        "job_id BIGINT, folder_id STRING, include_globs ARRAY<STRING>, exclude_globs ARRAY<STRING>, "
        "is_recursive BOOLEAN, preserve_path BOOLEAN, page_size INT, bucket STRING, prefix STRING, "
        "keep_existing BOOLEAN, sse_mode STRING, kms_key_id STRING, concurrency INT, chunk_size_bytes BIGINT, "
        "state_path STRING, max_files BIGINT, dry_run BOOLEAN, stop_on_error BOOLEAN, skip_if_unchanged BOOLEAN, "
        "metadata_prefix STRING"
    ),
    "state_files": "state_path STRING, saved_at TIMESTAMP, body STRING",
    "run_logs": "job_id BIGINT, run_id BIGINT, line_no INT, line STRING, received_at TIMESTAMP",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``data_dir/table_name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``data_dir/table_name.parquet`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob. This glob matches the table whether it is a file or a folder.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
