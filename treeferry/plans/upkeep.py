"""Maintenance of stored objects: integrity checks, migration, and propagation of source deletions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.keys import normal_prefix
from treeferry.operators.planning import plan_copies
from treeferry.operators.state import select_job_objects
from treeferry.operators.transfer import transfer_once
from treeferry.operators.tree import (
    drop_folders,
    find_descendant_folders,
    create_starts_table,
)
from treeferry.options import SyncOptions
from treeferry.plans.sync import Workspace, new_run_name
from treeferry.sinks.base import Destination
from treeferry.sinks.table_store import TableStore
from treeferry.sinks.versioned import BatchLog
from treeferry.sources.base import Source
from treeferry.sources.table_source import TableSource
from treeferry.storage import save


def _compute_digests(bodies: DataFrame, *key_columns: str, name: str) -> DataFrame:
    """Compute MD5 and SHA-256 digests at scan time, so that joins carry digests instead of raw content."""
    return bodies.selectExpr(
        *key_columns,
        f"md5(content) AS {name}_md5",
        f"sha2(content, 256) AS {name}_sha256",
    )


def _checksum_matches(name: str) -> str:
    return f"if(md5_checksum IS NULL, {name}_sha256 = body_sha256, {name}_md5 = lower(md5_checksum))"


def verify_objects(
    options: SyncOptions,
    objects: DataFrame,
    stored_bytes: DataFrame,
    catalog: DataFrame,
    bodies: DataFrame,
) -> DataFrame:
    """Return an integrity ``verdict`` and the digest ``found_sha256`` for each object under a job's prefix.

    Content is valid if it matches the catalog checksum or, when there is none, the source file's body. ETags are
    not proof of integrity. A corrupt object is ``repairable`` if the source body is valid, and ``damaged`` otherwise.
    Objects that can't be verified are ``unreadable``, ``foreign``, ``source_gone``, ``outdated`` or ``unverifiable``.
    """
    files = catalog.where("NOT trashed").selectExpr(
        "file_id", "modified_time", "size", "md5_checksum", "true AS live"
    )
    files = files.join(
        _compute_digests(bodies, "file_id", name="body"), "file_id", "left"
    )
    digests = _compute_digests(
        stored_bytes.where(F.col("bucket") == options.bucket), "dest_key", name="found"
    )
    verdict = f"""
        CASE WHEN head_status <> 200 OR found_sha256 IS NULL THEN 'unreadable'
             WHEN file_id IS NULL THEN 'foreign'
             WHEN live IS NULL THEN 'source_gone'
             WHEN NOT (nullif(stored_time, '') <=> nullif(modified_time, '') AND stored_size <=> CAST(size AS STRING))
                  THEN 'outdated'
             WHEN md5_checksum IS NULL AND body_sha256 IS NULL THEN 'unverifiable'
             WHEN {_checksum_matches("found")} THEN 'intact'
             WHEN {_checksum_matches("body")} THEN 'repairable'
             ELSE 'damaged' END"""
    return (
        select_job_objects(objects, options)
        .select(
            "dest_key",
            "file_id",
            "stored_time",
            "stored_size",
            "head_status",
            "sse_mode",
            "kms_key_id",
        )
        .join(digests, "dest_key", "left")
        .join(files, "file_id", "left")
        .selectExpr(
            "dest_key",
            "file_id",
            "modified_time",
            "size",
            "struct(sse_mode, kms_key_id) AS encryption",
            f"{verdict} AS verdict",
            "if(head_status = 200, found_sha256, NULL) AS found_sha256",
        )
    )


def scrub_objects(
    options: SyncOptions,
    objects: DataFrame,
    stored_bytes: DataFrame,
    source: TableSource,
    destination: Destination,
    workspace: Workspace,
) -> DataFrame:
    """Check a job's objects with :func:`verify_objects` and re-upload the repairable ones.

    Re-uploaded objects keep their encryption settings and are marked ``repaired``, or ``damaged`` if the copy fails.
    Damaged objects are left in place and recorded under ``quarantine`` in the workspace.
    """
    run = new_run_name()
    checked = save(
        verify_objects(options, objects, stored_bytes, source.catalog, source.contents)
    )

    def build_plan() -> DataFrame:
        repairable = checked.where("verdict = 'repairable'")
        plan = plan_copies(repairable, replace(options, keep_existing=False)).drop(
            "sse_mode", "kms_key_id"
        )
        return plan.join(repairable.select("dest_key", "encryption.*"), "dest_key")

    _, outcomes = transfer_once(build_plan, source, destination, workspace.journal, run)
    verdict = "CASE WHEN status = 'uploaded' THEN 'repaired' WHEN status = 'failed' THEN 'damaged' ELSE verdict END"
    verdicts = checked.join(
        outcomes.select("dest_key", "status", "error"), "dest_key", "left"
    ).selectExpr(
        "dest_key", "file_id", f"{verdict} AS verdict", "found_sha256", "error"
    )
    BatchLog(workspace.spark, f"{workspace.path}/quarantine").append(
        verdicts.where("verdict = 'damaged'"), run
    )
    return verdicts


def migrate_destination(
    old_options: SyncOptions,
    new_options: SyncOptions,
    state: DataFrame,
    objects: DataFrame,
    stored_bytes: DataFrame,
    destination: Destination,
    workspace: Workspace,
) -> DataFrame:
    """Copy a job's objects to the bucket, prefix and encryption of ``new_options``, without reading the source.

    Changing those options alone would copy nothing, because every file counts as unchanged. Returns ``old_key``,
    ``status`` and ``new_key`` for each state row. An object is ``copied`` only if its provenance metadata matches
    the row's file ID. Otherwise it is ``outside`` the old prefix, ``missing``, ``unreadable``, ``not_ours`` or
    ``failed``, which includes a new key that already exists and must not be overwritten. The state of the new
    ``workspace`` is replaced with the copied files; the old objects and state are not modified.
    """
    run = new_run_name()
    old_prefix = normal_prefix(F.lit(old_options.prefix))
    bodies = stored_bytes.where(F.col("bucket") == old_options.bucket).selectExpr(
        "dest_key AS file_id", "content"
    )
    old_objects = (
        select_job_objects(objects, old_options)
        .selectExpr(
            "dest_key",
            "file_id AS owner",
            "size AS object_size",
            "metadata",
            "head_status",
        )
        .join(
            bodies.selectExpr("file_id AS dest_key", "true AS has_bytes"),
            "dest_key",
            "left",
        )
    )
    skip_reason = (
        F.when(~F.col("dest_key").startswith(old_prefix), "outside")
        .when(F.col("head_status").isNull(), "missing")
        .when(F.expr("head_status <> 200 OR has_bytes IS NULL"), "unreadable")
        .when(F.expr("NOT owner <=> file_id"), "not_ours")
    )
    new_key = F.concat(
        normal_prefix(F.lit(new_options.prefix)),
        F.substr("dest_key", F.length(old_prefix) + 1),
    )
    candidates = save(
        state.select("file_id", "modified_time", "size", "dest_key")
        .join(old_objects, "dest_key", "left")
        .withColumns({"refusal": skip_reason, "new_key": new_key})
        .withColumnRenamed("dest_key", "old_key")
    )

    def build_plan() -> DataFrame:
        # The old bucket is the source of this transfer, so its object keys serve as file IDs.
        eligible = candidates.where("refusal IS NULL")
        files = eligible.selectExpr(
            "old_key AS file_id",
            "new_key AS dest_key",
            "modified_time",
            "object_size AS size",
        )
        metadata = eligible.selectExpr("old_key AS file_id", "metadata")
        return plan_copies(files, replace(new_options, dry_run=False)).join(
            metadata, "file_id"
        )

    _, outcomes = transfer_once(
        build_plan, TableSource(None, bodies), destination, workspace.journal, run
    )
    uploads = outcomes.where("status = 'uploaded'").selectExpr(
        "file_id AS copied_key", "etag", "finished_at"
    )
    results = save(
        candidates.join(
            uploads, F.expr("refusal IS NULL AND old_key = copied_key"), "left"
        )
    )
    copied = results.where("copied_key IS NOT NULL")
    workspace.state.replace(
        copied.selectExpr("*", "new_key AS dest_key", "finished_at AS uploaded_at"), run
    )
    return results.selectExpr(
        "file_id",
        "old_key",
        "coalesce(refusal, if(copied_key IS NULL, 'failed', 'copied')) AS status",
        "if(copied_key IS NULL, NULL, new_key) AS new_key",
    )


def plan_deletions(
    options: SyncOptions, source: Source, state: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return a ``status`` for each (file_id, dest_key) of a removed file, taken from the state or object provenance.

    A file counts as removed if it is unreachable from the job's folder; globs and limits are ignored. Its object is
    marked ``deleted`` only if the provenance metadata matches the file ID. Otherwise it is ``outside`` the prefix,
    ``missing``, ``unreadable`` or ``not_ours``. ``forgets`` is true if the file's state row should be removed.
    """
    start = create_starts_table(state.sparkSession, options.folder_id)
    links = source.links(
        start.withColumns(
            {"descend": F.lit(True), "concurrency": F.lit(options.concurrency)}
        )
    )
    folders = (
        find_descendant_folders(links, start)
        .select("folder_id AS parent_id")
        .lookup_side()
    )
    listed = (
        drop_folders(links)
        .join(folders, "parent_id", "left_semi")
        .where(F.col("file_id") != options.folder_id)
    )
    job_objects = select_job_objects(objects, options)
    provenance = job_objects.where(
        "head_status = 200 AND file_id IS NOT NULL"
    ).selectExpr("file_id", "dest_key", "false")
    status = (
        F.when(
            ~F.col("dest_key").startswith(normal_prefix(F.lit(options.prefix))),
            "outside",
        )
        .when(F.col("head_status").isNull(), "missing")
        .when(F.col("head_status") != 200, "unreadable")
        .when(F.expr("NOT owner <=> file_id"), "not_ours")
        .otherwise("deleted")
    )
    remove_from_state = (
        "remembered AND status IN ('missing', 'not_ours', 'deleted') AS forgets"
    )
    return (
        state.selectExpr("file_id", "dest_key", "true AS remembered")
        .union(provenance)
        .join(listed, "file_id", "left_anti")
        .groupBy("file_id", "dest_key")
        .agg(F.bool_or("remembered").alias("remembered"))
        .join(
            job_objects.selectExpr("dest_key", "head_status", "file_id AS owner"),
            "dest_key",
            "left",
        )
        .withColumn("status", status)
        .selectExpr("file_id", "dest_key", "status", remove_from_state)
    )


def mirror_deletions(
    options: SyncOptions,
    source: Source,
    objects: DataFrame,
    store: TableStore,
    workspace: Workspace,
    run: str | None = None,
) -> DataFrame:
    """Execute the plan from :func:`plan_deletions` against the ``objects`` inventory, and return it.

    The plan is saved first, so an interrupted ``run`` can be resumed. Objects are deleted before their state rows,
    and both are soft-deleted with tombstones. A dry run changes nothing.
    """

    def build_plan() -> DataFrame:
        return plan_deletions(options, source, workspace.state.read(), objects)

    if options.dry_run:
        return build_plan()
    run = run or new_run_name()
    plan = BatchLog(workspace.spark, f"{workspace.path}/deletions").once(
        run, build_plan
    )
    store.delete(
        plan.where("status = 'deleted'").withColumn("bucket", F.lit(options.bucket)),
        run,
    )
    workspace.state.remove(plan.where("forgets"), run)
    return plan
