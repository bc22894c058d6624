"""Change detection between successive full listings. A file has one row per scan, so window partitions are small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from treeferry.operators.tree import drop_folders
from treeferry.storage import checkpoint_with_size


def file_scan_window() -> WindowSpec:
    """Return a window partitioned by file and ordered by scan time, regardless of arrival order."""
    return Window.partitionBy("file_id").orderBy("scanned_at")


def build_scan_calendar(scans: DataFrame) -> DataFrame:
    """Return one row per scan, with the timestamps of the previous and next scans."""
    # An unpartitioned window is safe here: it has one row per scan, however many items each scan lists.
    scan_order = Window.orderBy("scanned_at")
    calendar = (
        scans.select("scanned_at")
        .distinct()
        .select(
            "scanned_at",
            F.lag("scanned_at").over(scan_order).alias("previous_scan"),
            F.lead("scanned_at").over(scan_order).alias("next_scan"),
        )
    )
    return checkpoint_with_size(calendar).lookup_side()


def compute_scan_changes(scans: DataFrame) -> DataFrame:
    """Return a change feed of the items ``added``, ``removed`` or ``updated`` between consecutive scans."""
    snapshot = F.struct("scanned_at", "modified_time", "size", "name", "folder_id")
    changes = (
        scans.select(
            "file_id", "scanned_at", "modified_time", "size", "name", "folder_id"
        )
        .distinct()
        .withColumns(
            {
                "before": F.lag(snapshot).over(file_scan_window()),
                "seen_next": F.lead("scanned_at").over(file_scan_window()),
            }
        )
        .join(build_scan_calendar(scans), "scanned_at")
        .selectExpr(
            "file_id",
            """inline(array(
                 struct(scanned_at,
                        CASE WHEN previous_scan IS NULL THEN NULL
                             WHEN before.scanned_at <=> previous_scan THEN 'updated' ELSE 'added' END AS change,
                        NOT (modified_time <=> before.modified_time AND size <=> before.size) AS edited,
                        NOT name <=> before.name AS renamed,
                        NOT folder_id <=> before.folder_id AS moved),
                 struct(next_scan AS scanned_at, if(seen_next <=> next_scan, NULL, 'removed') AS change,
                        false AS edited, false AS renamed, false AS moved)))""",
        )
    )
    flags = [
        f"change = 'updated' AND {flag} AS {flag}"
        for flag in ("edited", "renamed", "moved")
    ]
    return changes.where(
        "change <> 'updated' OR (change = 'updated' AND (edited OR renamed OR moved))"
    ).selectExpr("scanned_at", "file_id", "change", *flags)


def build_fingerprint_timeline(scans: DataFrame) -> DataFrame:
    """Deduplicate each file's scan rows and flag whether the fingerprint ``differs`` from the previous row, if any."""
    fingerprint = F.struct("modified_time", "size")
    return (
        drop_folders(scans)
        .select("file_id", "scanned_at", "modified_time", "size")
        .distinct()
        .withColumn(
            "differs", fingerprint != F.lag(fingerprint).over(file_scan_window())
        )
    )


def file_versions(scans: DataFrame) -> DataFrame:
    """Return each file's SCD Type 2 history, merging consecutive scans with the same fingerprint into one version."""
    version_no = (1 + F.count_if("differs").over(file_scan_window())).cast("int")
    return (
        build_fingerprint_timeline(scans)
        .withColumn("version_no", version_no)
        .groupBy("file_id", "version_no", "modified_time", "size")
        .agg(
            F.expr("min(scanned_at) AS valid_from"),
            F.expr("max(scanned_at) AS last_seen"),
            F.expr("count(*) AS scans"),
        )
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy("file_id").orderBy("version_no")
            ),
        )
        .select(
            "file_id",
            "version_no",
            "modified_time",
            "size",
            "valid_from",
            "valid_to",
            "last_seen",
            "scans",
        )
    )
