"""A sink that stores objects as Parquet rows, optimized for large numbers of small files.

Any string is a valid key. A run's objects are committed atomically, and with a table source no content passes
through Python. A large object has one row per ``part``, and only the last holds its size and etag.
The table is append-only: a newer version or a delete marker supersedes the older rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.functions.items import LISTING_ORDER
from treeferry.operators.manifest import with_provenance
from treeferry.operators.tasks import Record, extend_schema, map_records
from treeferry.sinks.base import OUTCOME_COLUMNS, Transfer, probe_inventory
from treeferry.sinks.versioned import Batch, BatchLog
from treeferry.sources.base import NO_CONTENT_ERROR, Source
from treeferry.storage import measure, save

_SCHEMA = (
    "bucket STRING, dest_key STRING, job_id BIGINT, file_id STRING, size BIGINT, etag STRING, last_modified TIMESTAMP, "
    "metadata MAP<STRING, STRING>, sse_mode STRING, kms_key_id STRING, part INT, content BINARY, deleted BOOLEAN"
)
_METADATA_COLUMNS = ("etag", "last_modified", "metadata", "sse_mode", "kms_key_id")
_KEY_COLUMNS = ["bucket", "dest_key"]


class TableStore:
    """An object store at ``path``, overlaid on an optional ``inventory`` of pre-existing objects.

    The inventory has one row per (bucket, dest_key) with ``size``, ``etag`` and ``head_status``.
    Encryption settings are recorded with each object, but encryption itself is left to the file system.
    """

    def __init__(
        self, spark: SparkSession, path: str, inventory: DataFrame | None = None
    ):
        self.log = BatchLog(spark, path, _SCHEMA)
        self.inventory = inventory

    def objects(self, *expressions: str) -> DataFrame:
        """Return the key and the given SQL expressions for the latest version of each written object.

        Expressions apply to the object's last part, which for a small object is its entire ``content``. They are
        evaluated during the scan, so computing a checksum doesn't shuffle the content.
        """
        return (
            self._newest(expressions)
            .where("object IS NOT NULL")
            .select(*_KEY_COLUMNS, "object.*")
        )

    def _newest(
        self, expressions: Sequence[str], before_batch: int | None = None
    ) -> DataFrame:
        """Return every key ever written or deleted with its latest ``object``, which is null if deleted."""
        versions = self._parts().where("etag IS NOT NULL OR deleted")
        if before_batch is not None:
            versions = versions.where(F.col("batch_no") < before_batch)
        projected = versions.selectExpr(
            *_KEY_COLUMNS,
            "version",
            f"if(deleted, NULL, struct({', '.join(expressions)})) object",
        )
        return projected.groupBy(*_KEY_COLUMNS).agg(
            F.expr("max_by(object, version) AS object")
        )

    def _parts(self) -> DataFrame:
        return self.log.read(numbered=True).selectExpr(
            "*", "struct(batch_no, job_id, file_id) AS version"
        )

    def read_back(self) -> DataFrame:
        """Return each written object's metadata, with ``stored_bytes`` and ``sha256`` computed from its content."""
        stored_bytes_expr = "CAST(octet_length(content) AS BIGINT) AS stored_bytes"
        objects = self.objects(
            "version",
            stored_bytes_expr,
            "sha2(content, 256) AS sha256",
            *_METADATA_COLUMNS,
        )
        parts = (
            self._parts()
            .where("part > 0 OR part = 0 AND etag IS NULL")
            .select(*_KEY_COLUMNS, "version", "part", "content")
        )
        if parts.select("part").isEmpty():
            return objects.drop("version")
        sorted_parts = parts.repartition(*_KEY_COLUMNS).sortWithinPartitions(
            *_KEY_COLUMNS, "version", "part"
        )
        schema = extend_schema(
            parts.select(*_KEY_COLUMNS, "version").schema,
            "whole STRUCT<stored_bytes BIGINT, sha256 STRING>",
        )
        return objects.join(
            map_records(sorted_parts, _hash_parts, schema),
            [*_KEY_COLUMNS, "version"],
            "left",
        ).selectExpr(
            *_KEY_COLUMNS,
            *(
                f"coalesce(whole.{name}, {name}) AS {name}"
                for name in ("stored_bytes", "sha256")
            ),
            *_METADATA_COLUMNS,
        )

    def probe(self, keys: DataFrame, needed: str = "true") -> DataFrame:
        latest = self._newest(["200 AS head_status", "etag", "size"])
        existing = latest.where("object IS NOT NULL").select(*_KEY_COLUMNS, "object.*")
        if self.inventory is not None:
            unchanged = self.inventory.select(*existing.columns).join(
                latest.select(*_KEY_COLUMNS), _KEY_COLUMNS, "left_anti"
            )
            existing = unchanged.unionByName(existing)
        return probe_inventory(keys, existing)

    def delete(self, keys: DataFrame, label: str) -> None:
        """Atomically write a delete marker for each (bucket, dest_key). Idempotent for a given label."""
        delete_markers = keys.select(
            *_KEY_COLUMNS,
            F.current_timestamp().alias("last_modified"),
            F.lit(True).alias("deleted"),
        )
        self.log.append(delete_markers, label)

    def _mark_taken(self, attempts: DataFrame, batch: Batch) -> DataFrame:
        """Add ``taken``, which is true for a ``keep_existing`` copy whose key holds an object from an earlier batch."""
        if (
            batch.number == 1
            or attempts.where("action = 'copy' AND keep_existing").isEmpty()
        ):
            return attempts.withColumn("taken", F.lit(False))
        existing = self._newest(["size"], batch.number)
        return save(
            attempts.join(existing, _KEY_COLUMNS, "left").selectExpr(
                *attempts.columns,
                "action = 'copy' AND keep_existing AND object IS NOT NULL AS taken",
            )
        )

    def store(
        self, attempts: DataFrame, source: Source, transfer: Transfer
    ) -> DataFrame:
        """Write the planned copies as one batch and return the outcome of each attempt.

        Raises ``ConcurrentWrite`` if another writer commits first; resuming the run then rechecks for existing objects.
        """
        committed_batch = self.log.find(transfer.run)
        batch = committed_batch or self.log.begin(transfer.run)
        input_columns = attempts.columns
        attempts = self._mark_taken(attempts, batch)
        copies = measure(attempts.where("action = 'copy' AND NOT taken"))
        bodies = source.bodies(copies)
        fetched = bodies.where("fetch_error IS NULL")
        to_copy = copies.build_side()
        is_after_failure = F.lit(False)
        if transfer.stop_on_error:
            is_after_failure = _after_first_failure(
                attempts.where("NOT taken"), fetched
            )
            to_copy = to_copy.where(~is_after_failure)

        objects = with_provenance(to_copy.join(fetched, "file_id")).selectExpr(
            *_KEY_COLUMNS,
            "job_id",
            "file_id",
            "body_bytes AS size",
            "if(body_bytes IS NULL, NULL, concat('\"', coalesce(body_md5, md5(content)), '\"')) AS etag",
            "current_timestamp() AS last_modified",
            "metadata",
            "sse_mode",
            "kms_key_id",
            "part",
            "content",
        )
        if committed_batch is None:
            objects.write.parquet(batch.path)
            self.log.commit(batch)
        stored = self.log.read([batch])

        join_keys = ["job_id", "dest_key", "file_id"]
        receipts = stored.where("etag IS NOT NULL").selectExpr(
            *join_keys,
            "'copy' AS action",
            "size AS bytes_copied",
            "etag",
            "part + 1L AS parts",
            "part + 1L AS parts_sent",
            "last_modified AS started_at",
        )
        fetch_errors = bodies.where("fetch_error IS NOT NULL").select(
            "file_id", "fetch_error"
        )
        status = (
            F.when(F.col("bytes_copied").isNotNull(), "uploaded")
            .when(F.col("taken"), "skipped_exists")
            .when((F.col("action") == "copy") & is_after_failure, "not_attempted")
            .otherwise("failed")
        )
        error = F.when(
            F.col("status") == "failed",
            F.coalesce("error", "fetch_error", F.lit(NO_CONTENT_ERROR)),
        )
        return (
            attempts.join(receipts, [*join_keys, "action"], "left")
            .join(fetch_errors, "file_id", "left")
            .withColumn("status", status)
            .withColumn("error", error)
            # The batch was just committed atomically, so all objects share one finish time.
            .withColumn("finished_at", F.current_timestamp())
            .select(*input_columns, *OUTCOME_COLUMNS)
        )


def _hash_parts(parts: Iterator[Record]) -> Iterator[Record]:
    for (bucket, dest_key, version), object_parts in groupby(
        parts, itemgetter(*_KEY_COLUMNS, "version")
    ):
        size, digest = 0, hashlib.sha256()
        for part in object_parts:
            digest.update(part["content"])
            size += len(part["content"])
        object_stats = {"stored_bytes": size, "sha256": digest.hexdigest()}
        yield {
            "bucket": bucket,
            "dest_key": dest_key,
            "version": version,
            "whole": object_stats,
        }


def _after_first_failure(attempts: DataFrame, fetched: DataFrame) -> Column:
    """Return a predicate matching the rows after the first failure in listing order."""
    position = F.struct(*LISTING_ORDER)
    failures = attempts.join(fetched.select("file_id"), "file_id", "left_anti").select(
        position.alias("position")
    )
    failures = failures.union(attempts.where("action = 'failed'").select(position))
    first_failure = failures.agg(F.min("position")).first()[0]
    if first_failure is None:
        return F.lit(False)
    return position > F.struct(
        *(F.lit(first_failure[name]).alias(name) for name in LISTING_ORDER)
    )
