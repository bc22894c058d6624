"""Capacity planning for the next sync: file counts, data volume and API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.items import IS_FOLDER
from treeferry.operators.changes import detect_changes, mark_unchanged
from treeferry.operators.manifest import (
    MANIFEST_COLUMNS,
    filter_names,
    limit_files,
    with_dest_key,
)
from treeferry.operators.planning import plan_actions
from treeferry.operators.tasks import balance_batches
from treeferry.operators.tree import drop_folders, list_items, create_starts_table
from treeferry.options import SyncOptions
from treeferry.sinks.base import Destination
from treeferry.storage import save

# A KLL sketch is exact up to this many files; beyond that, its rank error is about 0.1 percent.
# Unlike percentile_approx, it keeps sizes as integers.
_SKETCH_SIZE = 4096


def compute_sync_backlog(manifest: DataFrame, state: DataFrame) -> DataFrame:
    """Return the counts of synced, edited and never-copied files and the pending bytes per top-level folder."""
    return (
        detect_changes(manifest, state)
        .groupBy(
            F.expr(
                "if(contains(path, '/'), substring_index(path, '/', 1), '') AS top_folder"
            )
        )
        .agg(
            F.expr("count(*) AS files"),
            F.expr("count_if(change = 'unchanged') AS synced"),
            F.expr("count_if(change NOT IN ('unchanged', 'new')) AS edited"),
            F.expr("count_if(change = 'new') AS never_copied"),
            F.expr("coalesce(sum(size), 0) AS total_bytes"),
            F.expr(
                "coalesce(sum(if(change = 'unchanged', 0, size)), 0) AS waiting_bytes"
            ),
        )
        .selectExpr("*", "synced / files AS synced_share")
    )


def assign_transfer_batches(
    manifest: DataFrame, state: DataFrame, batches: int
) -> DataFrame:
    """Deduplicate new and modified files and assign them to batches balanced by total bytes and file count."""
    pending_files = (
        mark_unchanged(manifest, state)
        .where("NOT unchanged")
        .select("file_id", "size")
        .distinct()
    )
    return balance_batches(pending_files, batches).select(
        "file_id", "cost_bytes", "batch_no"
    )


def estimate_requests(
    links: DataFrame, state: DataFrame, destination: Destination, options: SyncOptions
) -> DataFrame:
    """Estimate the API ``calls`` of each type for a run with these options, assuming every download succeeds."""

    def request_count_sql(total_col: str, units_per_request: int) -> str:
        return f"greatest(({total_col} - 1) DIV {units_per_request}L + 1, 1)"

    root = create_starts_table(links.sparkSession, options.folder_id)
    items = save(list_items(links, root))
    if options.is_recursive:
        folders = root.union(items.where(IS_FOLDER).select("file_id"))
    else:
        folders, items = root, items.where("depth = 1")
    child_counts = links.groupBy(F.col("parent_id").alias("start_id")).agg(
        F.expr("count(*) AS children")
    )
    list_calls = folders.join(child_counts, "start_id", "left").agg(
        F.expr(f"sum({request_count_sql('children', options.page_size)}) AS list")
    )

    matching_files = filter_names(
        drop_folders(items), options.include_globs, options.exclude_globs
    )
    files = limit_files(matching_files, options.max_files)
    keyed_files = with_dest_key(files, options.prefix, options.preserve_path).select(
        *MANIFEST_COLUMNS
    )
    manifest = save(mark_unchanged(keyed_files, state))
    chunk_count_sql = request_count_sql("size", options.chunk_size_bytes)
    transfer_calls = plan_actions(
        manifest.withColumns(options.columns()), destination
    ).agg(
        F.expr("count_if(keep_existing AND action <> 'skipped_unchanged') AS probe"),
        F.expr("count_if(action = 'copy') AS upload"),
        F.expr(
            f"coalesce(sum(if(action = 'copy', {chunk_count_sql}, 0)), 0) AS chunks"
        ),
    )
    unpivot_sql = "stack(4, 'probe', probe, 'upload', upload, 'download_chunk', chunks, 'confirm', upload)"
    return list_calls.selectExpr("'list' AS call_kind", "list AS calls").union(
        transfer_calls.selectExpr(unpivot_sql)
    )


def compute_size_quantiles(files: DataFrame) -> DataFrame:
    """Return the exact count, maximum size and approximate (non-interpolated) size percentiles per file type."""
    return (
        files.where("size IS NOT NULL")
        .groupBy(F.expr("coalesce(mime_type, 'unknown') AS file_type"))
        .agg(
            F.expr("count(*) AS files"),
            F.expr("max(size) AS max_size"),
            F.expr(f"kll_sketch_agg_bigint(size, {_SKETCH_SIZE}) AS sketch"),
        )
        .withColumn(
            "sizes",
            F.expr("kll_sketch_get_quantile_bigint(sketch, array(0.5D, 0.9D, 0.99D))"),
        )
        .selectExpr(
            "file_type",
            "files",
            "max_size",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )
