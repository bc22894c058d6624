"""Continuous sync driven by a stream of listings."""

from __future__ import annotations

from dataclasses import replace
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeferry.functions.globs import matches_glob_filters
from treeferry.functions.keys import normal_prefix
from treeferry.operators.planning import plan_copies
from treeferry.operators.state import open_state_table
from treeferry.operators.transfer import Journal, transfer_once
from treeferry.operators.tree import drop_folders
from treeferry.options import InvalidOptions, SyncOptions
from treeferry.reports.scans import file_scan_window
from treeferry.sinks.base import Destination
from treeferry.sinks.bucketed import BucketedLog
from treeferry.sinks.versioned import Batch
from treeferry.sources.base import Source
from treeferry.storage import checkpoint_with_size, checkpoint_subsets, save
from treeferry.streaming.base import StreamJob

_LISTING_COLUMNS = ("file_id", "scanned_at", "dest_key", "modified_time", "size")
_RESULT_COLUMNS = ("status", "etag", "copy_failed", "prior")

# ``prior`` is the file's effective fingerprint before this row, or null if it had none.
_HISTORY_SCHEMA = (
    "file_id STRING, scanned_at TIMESTAMP, dest_key STRING, modified_time STRING, size BIGINT, "
    "status STRING, etag STRING, copy_failed BOOLEAN, prior STRUCT<modified_time STRING, size BIGINT>"
)

# True if the row is new in this batch or a late-arriving row changed its status.
_IS_REVISED = "(NOT status <=> published.status)"


class StreamingSync(StreamJob):
    """Copies each new version of a listed file to ``prefix/folder_id/name``, overwriting any existing object.

    A file's rows are applied in scan order, no matter how late they arrive. Each batch replays its files'
    history from the batch's earliest scan time. Every history batch records the maximum scan time so far,
    so older batches are never read or rewritten. Reads of the remaining history and of the state table
    are pruned to the buckets containing the batch's files.
    Only the bucket, prefix, glob, metadata prefix, encryption, concurrency and size settings in ``options`` apply.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: SyncOptions,
        source: Source,
        destination: Destination,
        initial_state: DataFrame | None = None,
    ):
        if options.dry_run:
            raise InvalidOptions(["dry_run"])
        super().__init__(spark, path)
        self.options = replace(options, keep_existing=False)
        self.source = source
        self.destination = destination
        self.state = open_state_table(spark, f"{path}/state", initial_state)
        self.history = BucketedLog(spark, f"{path}/results", _HISTORY_SCHEMA, "file_id")
        self.journal = Journal(spark, path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dest_key = F.concat(
            normal_prefix(F.lit(self.options.prefix)), "folder_id", F.lit("/"), "name"
        )
        is_selected = matches_glob_filters(
            F.col("name"), self.options.include_globs, self.options.exclude_globs
        )
        return (
            drop_folders(stream_df)
            .where(is_selected)
            .withColumn("dest_key", dest_key)
            .select(*_LISTING_COLUMNS)
        )

    def publish(self, batch_df: DataFrame, label: str) -> None:
        # History is written last, so a batch that appears there has already completed.
        if self.history.find(label):
            return
        scan_micros = F.unix_micros("scanned_at")
        since, until = batch_df.agg(F.min(scan_micros), F.max(scan_micros)).first()
        if since is None:
            return
        affected_batches = list(
            takewhile(
                lambda batch: batch.facts["until"] >= since, self.history.newest_first()
            )
        )
        timeline_df = save(
            _assign_status(self._timeline(batch_df, affected_batches, since, label))
        )

        def build_plan() -> DataFrame:
            return plan_copies(
                _get_latest_uploads(timeline_df, "file_id", "dest_key"), self.options
            )

        _, copies_df = transfer_once(
            build_plan, self.source, self.destination, self.journal, label
        )
        is_revised = f"{_IS_REVISED} OR NOT prior <=> published.prior"
        results_df = _assign_status(_apply_copy_outcomes(timeline_df, copies_df))
        all_results, revised = checkpoint_subsets(
            results_df, as_table=True, settled="true", revised=is_revised
        ).values()
        uploads_df = _get_latest_uploads(all_results.frame, "file_id")
        self.state.upsert(
            uploads_df.withColumn("uploaded_at", F.current_timestamp()), label
        )
        until = max([until, *(batch.facts["until"] for batch in affected_batches)])
        self.history.append(
            revised.frame.select(*_LISTING_COLUMNS, *_RESULT_COLUMNS),
            label,
            revised.size_bytes,
            until=until,
        )

    def result(self) -> DataFrame:
        batches = self.history.batches()
        published_df = _get_latest_revisions(
            self.history.read(batches, numbered=True), batches
        )
        return published_df.select("scanned_at", "file_id", "dest_key", "status")

    def _timeline(
        self,
        batch_df: DataFrame,
        affected_batches: list[Batch],
        since_micros: int,
        label: str,
    ) -> DataFrame:
        """Union new rows with the history they may affect, adding each file's initial fingerprint as ``opening``."""
        file_ids_df = checkpoint_with_size(
            batch_df.select("file_id").distinct()
        ).lookup_side()
        published_df = self.history.rows_for(file_ids_df, affected_batches).where(
            f"scanned_at >= timestamp_micros({since_micros})"
        )
        existing_df = _get_latest_revisions(published_df, affected_batches).selectExpr(
            *_LISTING_COLUMNS,
            "etag",
            "copy_failed",
            "struct(status, prior) AS published",
        )
        new_df = batch_df.distinct().join(
            existing_df, ["file_id", "scanned_at"], "left_anti"
        )
        state_df = self.state.rows_for(file_ids_df, before=label).selectExpr(
            "file_id", "struct(modified_time, size) AS latest"
        )
        full_window = file_scan_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        first_published = F.first("published", ignorenulls=True).over(full_window)
        return (
            existing_df.unionByName(
                new_df.withColumn("copy_failed", F.lit(False)), allowMissingColumns=True
            )
            .join(state_df, "file_id", "left")
            .withColumn("opening", first_published)
            .withColumn("opening", F.expr("if(opening IS NULL, latest, opening.prior)"))
            .drop("latest")
        )


def _get_latest_revisions(history_df: DataFrame, batches: list[Batch]) -> DataFrame:
    """Deduplicate rows read from the given history batches, keeping the latest revision per file and scan."""
    if len(batches) <= 1:
        return history_df
    max_batch_no = F.max("batch_no").over(Window.partitionBy("file_id", "scanned_at"))
    return history_df.withColumn("newest", max_batch_no).where("batch_no = newest")


def _assign_status(timeline_df: DataFrame) -> DataFrame:
    """Set each row's ``prior`` fingerprint and ``status``. Failed copies do not update the effective fingerprint."""
    fingerprint = F.struct("modified_time", "size")
    preceding_window = file_scan_window().rowsBetween(Window.unboundedPreceding, -1)
    last_effective = F.last(
        F.when(~F.col("copy_failed"), fingerprint), ignorenulls=True
    ).over(preceding_window)
    status = F.when(fingerprint == F.col("prior"), "skipped_unchanged").when(
        F.col("copy_failed"), "failed"
    )
    return timeline_df.withColumn(
        "prior", F.coalesce(last_effective, "opening")
    ).withColumn("status", status.otherwise("uploaded"))


def _get_latest_uploads(timeline_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest uploaded row for each group that has a new or revised upload in this batch."""
    upload_struct = F.struct(
        "scanned_at", "file_id", "dest_key", "modified_time", "size", "etag"
    )
    return (
        timeline_df.where("status = 'uploaded'")
        .groupBy(*group_cols)
        .agg(
            F.max(upload_struct).alias("newest"),
            F.expr(f"bool_or({_IS_REVISED}) AS revised"),
        )
        .where("revised")
        .select("newest.*")
    )


def _apply_copy_outcomes(timeline_df: DataFrame, copies_df: DataFrame) -> DataFrame:
    """Update etags from the copy results. If any copy of a file failed, set ``copy_failed`` on all its revised rows."""
    failed_files_df = (
        copies_df.where("status = 'failed'")
        .selectExpr("file_id", "true AS file_failed")
        .distinct()
    )
    etags_df = copies_df.selectExpr("file_id", "dest_key", "etag AS new_etag")
    return (
        timeline_df.join(etags_df, ["file_id", "dest_key"], "left")
        .join(failed_files_df, "file_id", "left")
        .withColumns(
            {
                "copy_failed": F.expr(
                    f"copy_failed OR (file_failed IS NOT NULL AND {_IS_REVISED})"
                ),
                "etag": F.coalesce("new_etag", "etag"),
            }
        )
        .select(*timeline_df.columns)
    )
