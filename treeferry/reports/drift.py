"""Read-only reports that detect drift between the source, the sync state and the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.times import parse_timestamp, seconds_between
from treeferry.operators.manifest import build_job_manifest
from treeferry.operators.planning import with_key_claims
from treeferry.operators.skew import with_group_aggregates
from treeferry.operators.state import select_job_objects
from treeferry.operators.tree import catalog_links
from treeferry.options import SyncOptions
from treeferry.plans.sync import build_compared_manifest
from treeferry.sinks.base import Destination
from treeferry.storage import save


def probe_keys(keys: DataFrame, destination: Destination, bucket: str) -> DataFrame:
    """Probe each distinct ``dest_key`` and classify the response as ``present``, ``absent`` or ``error``."""
    return destination.probe(
        keys.select("dest_key").distinct().withColumn("bucket", F.lit(bucket))
    ).selectExpr(
        "dest_key",
        "CASE WHEN head_status IS NULL THEN 'absent' WHEN head_status = 200 THEN 'present' ELSE 'error' END AS answer",
        "object_etag AS etag",
        "object_size AS size",
        "nullif(head_status, 200) AS error_status",
    )


def reconcile(
    catalog: DataFrame, state: DataFrame, destination: Destination, options: SyncOptions
) -> DataFrame:
    """Compare each state row with the source and destination to derive ``source_status`` and ``object_status``."""
    listed_files = (
        build_job_manifest(catalog_links(catalog), options)
        .join(state.selectExpr("file_id", "dest_key AS remembered_key"), "file_id")
        .groupBy("file_id")
        .agg(F.expr("bool_or(dest_key = remembered_key) AS in_place"))
    )
    source_metadata = catalog.selectExpr(
        "file_id", "modified_time AS time_now", "size AS size_now", "true AS in_catalog"
    )
    probed_state = destination.probe(state.withColumns(options.columns()))
    return (
        probed_state.join(source_metadata, "file_id", "left")
        .join(listed_files, "file_id", "left")
        .selectExpr(
            "file_id",
            "dest_key",
            """CASE WHEN in_catalog IS NULL THEN 'deleted'
                    WHEN in_place IS NULL THEN 'unlisted'
                    WHEN NOT (modified_time <=> time_now AND size <=> size_now) THEN 'edited'
                    WHEN NOT in_place THEN 'moved'
                    ELSE 'current' END AS source_status""",
            """CASE WHEN head_status IS NULL THEN 'missing'
                    WHEN head_status <> 200 THEN 'unreadable'
                    WHEN etag IS NULL OR object_etag IS NULL THEN 'unknown'
                    WHEN etag <> object_etag THEN 'replaced'
                    ELSE 'intact' END AS object_status""",
        )
    )


def find_outdated_copies(
    catalog: DataFrame, objects: DataFrame, options: SyncOptions
) -> DataFrame:
    """Return readable objects that match a listed file on key and file ID but have outdated provenance metadata.

    ``modified_time`` and ``size`` come from the source file; ``stored_time`` and ``stored_size`` from the object.
    """
    readable_objects = select_job_objects(objects, options).where("head_status = 200")
    return (
        readable_objects.select("dest_key", "file_id", "stored_time", "stored_size")
        .join(
            build_job_manifest(catalog_links(catalog), options), ["dest_key", "file_id"]
        )
        .where(
            "NOT (stored_time <=> nullif(modified_time, '') AND stored_size <=> CAST(size AS STRING))"
        )
        .drop("path", "depth")
        .distinct()
    )


def find_stale_objects(
    catalog: DataFrame, objects: DataFrame, options: SyncOptions
) -> DataFrame:
    """Return the objects from :func:`find_outdated_copies` with their lag behind the source in seconds.

    A sync with ``keep_existing`` enabled never refreshes these objects.
    """
    return find_outdated_copies(catalog, objects, options).select(
        "dest_key",
        "file_id",
        "stored_time",
        F.expr("nullif(modified_time, '') AS source_time"),
        "stored_size",
        F.col("size").alias("source_size"),
        seconds_between(
            parse_timestamp(F.col("stored_time")),
            parse_timestamp(F.col("modified_time")),
        ).alias("behind_seconds"),
    )


def find_orphan_objects(
    catalog: DataFrame, objects: DataFrame, options: SyncOptions
) -> DataFrame:
    """Return the objects under a job's prefix that no listed file maps to, each with a ``reason``."""
    manifest = save(
        build_job_manifest(catalog_links(catalog), options).select(
            "file_id", "dest_key"
        )
    )
    orphans = save(
        select_job_objects(objects, options)
        .select("dest_key", "file_id", "size", "last_modified")
        .join(manifest.select("dest_key").distinct(), "dest_key", "left_anti")
    )

    def with_reason(file_ids: DataFrame) -> DataFrame:
        return (
            file_ids.join(
                catalog.selectExpr("file_id", "true AS in_catalog"), "file_id", "left"
            )
            .join(
                manifest.selectExpr("file_id", "true AS listed").distinct(),
                "file_id",
                "left",
            )
            .selectExpr(
                *file_ids.columns,
                "CASE WHEN in_catalog IS NULL THEN 'deleted' WHEN listed THEN 'moved' ELSE 'unlisted' END AS reason",
            )
        )

    managed = with_group_aggregates(
        orphans.where("file_id IS NOT NULL"),
        ["file_id"],
        [],
        ["dest_key"],
        refine=with_reason,
    )
    unmanaged = orphans.where("file_id IS NULL").withColumn("reason", F.lit("foreign"))
    return managed.unionByName(unmanaged).select(
        "dest_key", "file_id", "reason", "size", "last_modified"
    )


def plan_moved_files(
    catalog: DataFrame, state: DataFrame, destination: Destination, options: SyncOptions
) -> DataFrame:
    """Plan copies for unchanged files whose destination key has changed, which a regular sync skips.

    The ``action`` is ``blocked`` if the new key is already in use, ``copy_object`` if the old object is intact
    and can be copied server-side, and ``download`` otherwise.
    """
    manifest = build_compared_manifest(catalog_links(catalog), options, state)
    state_keys = state.selectExpr("file_id", "dest_key AS old_key", "etag")
    moved_ids = save(
        manifest.where("unchanged")
        .join(state_keys, "file_id")
        .groupBy("file_id", "old_key", "etag")
        .agg(
            F.expr("min(struct(depth, path)).path AS path"),
            F.expr("bool_or(dest_key = old_key) AS in_place"),
        )
        .where("NOT in_place")
    )
    manifest_with_moves = save(manifest.join(moved_ids, ["file_id", "path"], "left"))
    moved_files = with_key_claims(
        manifest_with_moves, destination, keep="old_key IS NOT NULL"
    ).selectExpr(
        "file_id",
        "bucket",
        "concurrency",
        "etag",
        "old_key AS dest_key",
        "dest_key AS new_key",
        "head_status IS NOT NULL OR NOT is_first AS blocked",
    )
    return destination.probe(moved_files).selectExpr(
        "file_id",
        "dest_key AS old_key",
        "new_key",
        "CASE WHEN blocked THEN 'blocked' WHEN etag = object_etag THEN 'copy_object' ELSE 'download' END AS action",
    )
