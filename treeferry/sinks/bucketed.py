"""An append-only table, bucketed by key so that the history of a few keys can be read without a full scan.

A large batch is partitioned by the low bits of the key hash, with a bucket count that scales with the batch size.
The commit records the bucket layout, so readers can prune buckets without listing directories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeferry.sinks.keyed import BUCKET_BYTES
from treeferry.sinks.versioned import Batch, BatchLog
from treeferry.storage import glob_paths, save

_MAX_BUCKETS = 1 << 16


class BucketedLog(BatchLog):
    """A batch log bucketed by the ``key`` column. Batches over ``bucket_bytes`` are split into buckets under that size."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.bucket_bytes = bucket_bytes

    def _bucket_of(self, num_buckets: int) -> Column:
        typed_key = F.col(self.key).cast(
            StructType.fromDDL(self.schema)[self.key].dataType
        )
        return F.pmod(F.xxhash64(typed_key), F.lit(num_buckets))

    def append(
        self, rows: DataFrame, label: str | None = None, size_bytes: int = 0, **facts
    ) -> Batch:
        """Append ``rows`` unless ``label`` is already committed. ``size_bytes`` determines the bucket count."""
        num_buckets = min(
            1 << (size_bytes // self.bucket_bytes).bit_length(), _MAX_BUCKETS
        )
        if num_buckets == 1 or (label and self.find(label)):
            return super().append(rows, label, **facts)
        batch = self.begin(label)
        save(
            rows.withColumn("_bucket", self._bucket_of(num_buckets)),
            batch.path,
            ["_bucket"],
        )
        non_empty = {
            int(folder.rpartition("=")[2])
            for folder in glob_paths(self.spark, f"{batch.path}/_bucket=*")
        }
        return self.commit(
            batch,
            buckets=num_buckets,
            empty=sorted(set(range(num_buckets)) - non_empty),
            **facts,
        )

    def rows_for(self, keys: DataFrame, batches: Sequence[Batch]) -> DataFrame:
        """Return the rows of ``batches`` that match ``keys``, with their ``batch_no``. Only matching buckets are read."""
        max_buckets = max(
            (batch.facts.get("buckets", 1) for batch in batches), default=1
        )
        folders = []
        key_buckets = (
            [
                row[0]
                for row in keys.select(self._bucket_of(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else []
        )
        for batch in batches:
            if num_buckets := batch.facts.get("buckets"):
                buckets_to_read = {
                    bucket % num_buckets for bucket in key_buckets
                } - set(batch.facts["empty"])
                folders += [
                    f"{batch.path}/_bucket={bucket}"
                    for bucket in sorted(buckets_to_read)
                ]
            else:
                folders.append(batch.path)
        return self._read_folders(folders, numbered=True).join(
            keys, self.key, "left_semi"
        )
