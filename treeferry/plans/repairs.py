"""Repair runs that re-copy files a regular sync would skip or failed to copy."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.keys import dest_key, slash_count
from treeferry.operators.changes import mark_unchanged
from treeferry.operators.events import EVENT_ORDER, FILE_EVENTS, extract_log_events
from treeferry.operators.planning import choose_actions, plan_copies, with_key_claims
from treeferry.options import ROW_OPTIONS, SyncOptions
from treeferry.plans.sync import SyncReport, Workspace, run_plan, create_job_ids_table
from treeferry.reports.drift import find_outdated_copies, plan_moved_files
from treeferry.sinks.base import Destination
from treeferry.sources.base import Source
from treeferry.storage import save


def _run_repair(
    make_plan: Callable[[], DataFrame],
    options: SyncOptions,
    source: Source,
    destination: Destination,
    workspace: Workspace,
) -> SyncReport:
    job_ids = create_job_ids_table(workspace.spark, options)
    return run_plan(
        make_plan,
        job_ids,
        source,
        destination,
        workspace,
        stop_on_error=options.stop_on_error,
    )


def restore_missing_objects(
    options: SyncOptions,
    catalog: DataFrame,
    source: Source,
    destination: Destination,
    workspace: Workspace,
) -> SyncReport:
    """Re-copy objects that are recorded in the state table but missing from the destination.

    A regular sync would keep skipping these files as unchanged. Each key is restored from its lowest file id
    that is still in ``catalog`` with the recorded fingerprint; if there is none, its status is ``source_changed``.
    Existing objects are never modified, even if they are unreadable.
    """

    def make_plan() -> DataFrame:
        compared_state = mark_unchanged(
            workspace.state.read(), catalog.where("NOT trashed")
        )
        restore_candidates = compared_state.groupBy("dest_key").agg(
            F.expr(
                "min(if(unchanged, struct(file_id, modified_time, size), NULL)) AS file"
            )
        )
        missing = destination.probe(
            restore_candidates.withColumns(options.columns())
        ).where("head_status IS NULL")
        plan = plan_copies(missing.select("dest_key", "file.*"), options)
        return plan.withColumn(
            "action", F.expr("if(file_id IS NULL, 'source_changed', action)")
        )

    return _run_repair(make_plan, options, source, destination, workspace)


def refresh_stale_objects(
    options: SyncOptions,
    catalog: DataFrame,
    objects: DataFrame,
    source: Source,
    destination: Destination,
    workspace: Workspace,
) -> SyncReport:
    """Overwrite this job's copies that are stale according to the ``objects`` inventory.

    Unlike a run with ``keep_existing`` disabled, this never overwrites an object that was copied from
    a different file or created by another writer.
    """

    def make_plan() -> DataFrame:
        return plan_copies(
            find_outdated_copies(catalog, objects, options),
            replace(options, keep_existing=False),
        )

    return _run_repair(make_plan, options, source, destination, workspace)


def copy_moved_files(
    options: SyncOptions,
    catalog: DataFrame,
    source: Source,
    destination: Destination,
    workspace: Workspace,
) -> SyncReport:
    """Copy renamed and moved files from the source to their new keys, and record those keys in the state table.

    A file whose new key is already in use is marked ``blocked``. Old objects are kept and later reported as orphans.
    """

    def make_plan() -> DataFrame:
        state = workspace.state.read()
        moves = save(plan_moved_files(catalog, state, destination, options))
        files = moves.selectExpr(
            "file_id", "new_key AS dest_key", "action = 'blocked' AS blocked"
        ).join(state.select("file_id", "modified_time", "size"), "file_id")
        blocked = plan_copies(files.where("blocked"), options).withColumn(
            "action", F.lit("blocked")
        )
        return plan_copies(files.where("NOT blocked"), options).union(blocked)

    return _run_repair(make_plan, options, source, destination, workspace)


def get_latest_failures(logs: DataFrame) -> DataFrame:
    """Return (job_id, file_id, path) for files whose latest file event is a failure with a non-null path."""
    return (
        extract_log_events(logs, ["file_id", "path"], FILE_EVENTS)
        .where("file_id IS NOT NULL")
        .groupBy("job_id", "file_id")
        .agg(
            F.expr(
                f"max_by(if(event = 'file_failed', path, NULL), struct({EVENT_ORDER})) AS path"
            )
        )
        .where("path IS NOT NULL")
    )


def retry_failed_files(
    logs: DataFrame,
    jobs: DataFrame,
    catalog: DataFrame,
    source: Source,
    destination: Destination,
    workspace: Workspace,
) -> SyncReport:
    """For each valid job, retry the files whose latest logged attempt failed, without listing any folders.

    Files that have since been deleted or trashed are marked ``gone``. The logs don't record listing order,
    so key collisions are resolved by lowest file id. ``workspace`` must be created with ``shared=True``.
    """

    def make_plan() -> DataFrame:
        live_items = catalog.where("NOT trashed").selectExpr(
            "file_id", "modified_time", "size", "true AS present"
        )
        manifest = save(
            get_latest_failures(logs)
            .join(jobs, "job_id")
            .join(live_items, "file_id", "left")
            .select(
                *ROW_OPTIONS,
                "state_path",
                "file_id",
                "path",
                "modified_time",
                "size",
                "present",
                (slash_count(F.col("path")) + 1).alias("depth"),
                dest_key(F.col("prefix"), F.col("path"), F.col("preserve_path")).alias(
                    "dest_key"
                ),
                F.lit(False).alias("unchanged"),
            )
        )
        key_claims = with_key_claims(
            manifest, destination, probe_if="keep_existing", order=["file_id"]
        )
        return choose_actions(
            key_claims.withColumn("is_last", F.col("is_first"))
        ).selectExpr(
            *manifest.columns,
            "if(present, action, 'gone') AS action",
            "if(present, error, NULL) AS error",
        )

    return run_plan(make_plan, jobs.select("job_id"), source, destination, workspace)
