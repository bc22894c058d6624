"""Change detection against the state saved by the previous sync.

A file's fingerprint is (modified_time, size). Comparisons are null-safe and timestamps are compared as strings.
A file without a state row never matches. The stored key and etag are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def detect_changes(
    files: DataFrame, state: DataFrame, on: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Add ``old_modified_time`` and ``old_size`` from the state table, and the change type as ``change``."""
    previous_state = state.selectExpr(
        *on,
        "modified_time AS old_modified_time",
        "size AS old_size",
        "true AS remembered",
    )
    return files.join(previous_state, list(on), "left").selectExpr(
        *files.columns,
        "old_modified_time",
        "old_size",
        """CASE WHEN remembered IS NULL THEN 'new'
                WHEN modified_time <=> old_modified_time THEN if(size <=> old_size, 'unchanged', 'size_changed')
                ELSE if(size <=> old_size, 'time_changed', 'both_changed') END AS change""",
    )


def mark_unchanged(
    files: DataFrame, state: DataFrame | None, on: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Add an ``unchanged`` flag for files whose fingerprint matches their state row. Always false if ``state`` is None."""
    if state is None:
        return files.withColumn("unchanged", F.lit(False))
    return detect_changes(files, state, on).selectExpr(
        *files.columns, "change = 'unchanged' AS unchanged"
    )
