"""The interface and schemas that a sync destination must implement."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from treeferry.sources.base import Source

# Columns added by a probe. All are null if the object doesn't exist; a status other than 200 is an error.
PROBE_SCHEMA = (
    "head_status INT, head_error STRING, object_etag STRING, object_size BIGINT"
)
PROBE_COLUMNS = tuple(column.split()[0] for column in PROBE_SCHEMA.split(","))

# Columns added by a transfer, alongside the plan's ``error``. ``parts`` is the file's total part count, and
# ``parts_sent`` is the number copied by the attempt that completed the transfer.
OUTCOME_SCHEMA = (
    "status STRING, bytes_copied BIGINT, etag STRING, parts BIGINT, parts_sent BIGINT, "
    "started_at TIMESTAMP, finished_at TIMESTAMP"
)
OUTCOME_COLUMNS = tuple(column.split()[0] for column in OUTCOME_SCHEMA.split(","))


@dataclass(frozen=True)
class Transfer:
    """Transfer settings for one run. ``receipts`` is a directory where its attempts may record completed uploads."""

    run: str
    stop_on_error: bool = False
    receipts: str | None = None


class Destination(Protocol):
    def probe(self, keys: DataFrame, needed: str = "true") -> DataFrame:
        """Add the columns of ``PROBE_SCHEMA`` to rows that have ``bucket`` and ``dest_key``.

        No request is made for rows that don't match the SQL predicate ``needed``; ignore their probe columns.
        Requests are limited by the ``concurrency`` of each ``job_id``, or by the default if the rows have none.
        """

    def store(
        self, attempts: DataFrame, source: Source, transfer: Transfer
    ) -> DataFrame:
        """Copy the plan rows whose action is ``copy``, add the ``OUTCOME_SCHEMA`` columns and populate ``error``.

        Rows whose action is ``failed`` stay failed, and count as failures under ``stop_on_error``.
        A row with ``keep_existing`` becomes ``skipped_exists`` if an object was created at its key after planning.
        ``attempts`` is evaluated multiple times.
        """


def probe_inventory(keys: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the ``PROBE_SCHEMA`` columns by joining to an inventory table with one row per (bucket, dest_key)."""
    probe_results = inventory.selectExpr(
        "bucket",
        "dest_key",
        "head_status",
        "CAST(NULL AS STRING) AS head_error",
        "if(head_status = 200, etag, NULL) AS object_etag",
        "if(head_status = 200, size, NULL) AS object_size",
    )
    return keys.join(probe_results, ["bucket", "dest_key"], "left").select(
        *keys.columns, *probe_results.columns[2:]
    )
