"""A versioned merge-on-read table in which a small batch reads and rewrites only the affected buckets.

Keys are hashed into buckets. A bucket is a short list of Parquet folders called layers: a base layer from its last
compaction, followed by delta layers. Each commit lists the layers of every bucket and so defines a table version.
Bucket ``2**n + v`` holds the keys whose hash has ``v`` in its low ``n`` bits, so one bucket can be split without
touching the others (extendible hashing). A small table consists of bucket 1 only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeferry.sinks.versioned import BatchLog, create_empty_df
from treeferry.storage import get_file_sizes

BUCKET_BYTES = 32 << 20

_ROOT_BUCKET = 1

# Maps each bucket to its layers, oldest first, as (folder relative to the table, size in bytes).
Layout = dict[int, list[tuple[str, int]]]


def _hash_bits(bucket: int) -> int:
    return bucket.bit_length() - 1


def _split_bucket(bucket: int, bits: int) -> range:
    """Return the buckets that together cover this bucket's keys using at least ``bits`` hash bits."""
    stride = 1 << _hash_bits(bucket)
    level_start = 1 << max(bits, _hash_bits(bucket))
    return range(level_start + bucket - stride, 2 * level_start, stride)


class KeyedTable:
    """A table at ``path`` with upserts and deletes by a non-null ``key``. Supports one writer at a time.

    Before the first write, reads return ``initial`` or an empty table. A write adds a layer to each bucket that
    contains one of its keys. Those buckets are then compacted if they exceed ``max_layers``, or split if they
    exceed ``bucket_bytes``. Earlier versions remain readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        initial: DataFrame | None = None,
        max_layers: int = 8,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self.log = BatchLog(spark, path)
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.initial = initial
        self.max_layers = max_layers
        self.bucket_bytes = bucket_bytes
        self._stored_schema = f"{schema}, _version BIGINT, _removed BOOLEAN"

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest version, or the version preceding the write labeled ``before`` if that write exists."""
        layout = self.layout(before)
        return self._rows(layout, layout)

    def rows_for(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows of :meth:`read` whose key is in ``keys``, scanning only the buckets of those keys."""
        layout = self.layout(before)
        key_filter = keys.select(*self.key).distinct()
        buckets = list(layout)
        if len(buckets) > 1:
            buckets = [
                row[0]
                for row in keys.select(self._bucket_of(buckets)).distinct().collect()
            ]
        return self._rows(layout, buckets, key_filter)

    def changes_since(self, label: str) -> DataFrame:
        """Return each key changed by the write with this label or a later one, with its ``old`` and ``new`` row.

        ``old`` is null for an insert and ``new`` is null for a delete. Unchanged buckets are not scanned.
        """
        layouts = {"old": self.layout(label), "new": self.layout()}
        unchanged_buckets = {
            bucket
            for bucket, layers in layouts["new"].items()
            if layouts["old"].get(bucket) == layers
        }
        old_df, new_df = (
            self._rows(layout, layout.keys() - unchanged_buckets).select(
                *self.key, F.struct(*self.columns).alias(name)
            )
            for name, layout in layouts.items()
        )
        return old_df.join(new_df, self.key, "full").where("NOT old <=> new")

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.log.find(label) is not None

    def layout(self, before: str | None = None) -> Layout:
        """Return each bucket's layers in the version that :meth:`read` would use. Empty before the first write."""
        labeled_batch = self.log.find(before) if before else None
        batch = self.log.batch(
            labeled_batch.number - 1 if labeled_batch else self.log.newest_number()
        )
        return (
            {}
            if batch is None
            else {
                int(bucket): layers for bucket, layers in batch.facts["buckets"].items()
            }
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(
            rows.select(*self.columns, F.lit(False).alias("_removed")),
            label,
            from_nothing=True,
        )

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert ``rows``, replacing all existing rows with the same keys."""
        self._publish(rows.select(*self.columns, F.lit(False).alias("_removed")), label)

    def remove(self, keys: DataFrame, label: str | None = None) -> None:
        """Delete the rows whose key is in ``keys``."""
        empty_df = create_empty_df(self.spark, self._stored_schema).drop("_version")
        tombstones = keys.select(*self.key, F.lit(True).alias("_removed"))
        self._publish(empty_df.unionByName(tombstones, allowMissingColumns=True), label)

    def _publish(
        self, changes: DataFrame, label: str | None, from_nothing: bool = False
    ) -> None:
        if label and self.has(label):
            return
        batch = self.log.begin(label)
        layout = {} if from_nothing else self.layout()
        if not layout and not from_nothing and self.initial is not None:
            unchanged_df = self.initial.join(
                changes.select(*self.key), self.key, "left_anti"
            )
            changes = changes.union(unchanged_df.select(*self.columns, F.lit(False)))
        layout = layout or {_ROOT_BUCKET: []}
        new_layers = self._write(
            changes, layout, f"{batch.folder}/changes", batch.number
        )
        layout |= {
            bucket: layout[bucket] + layers for bucket, layers in new_layers.items()
        }
        if rewrite_plan := self._due_for_rewrite(layout, new_layers):
            rows = self._rows(layout, rewrite_plan).withColumn("_removed", F.lit(False))
            target_buckets = {
                target: [] for bucket in rewrite_plan for target in rewrite_plan[bucket]
            }
            layout = {
                bucket: layers
                for bucket, layers in layout.items()
                if bucket not in rewrite_plan
            } | target_buckets
            layout |= self._write(
                rows, target_buckets, f"{batch.folder}/rewritten", batch.number
            )
        self.log.commit(batch, buckets=layout)

    def _due_for_rewrite(
        self, layout: Layout, modified_buckets: Iterable[int]
    ) -> dict[int, Sequence[int]]:
        """Map each modified bucket that needs compacting or splitting to the buckets that replace it.

        The split depth is derived from the total table size, so that one skewed key can't cause endless splits.
        """
        sizes = {
            bucket: sum(size for _, size in layers) for bucket, layers in layout.items()
        }
        target_bits = (2 * sum(sizes.values()) // self.bucket_bytes).bit_length()
        rewrite_plan = {}
        for bucket in modified_buckets:
            if sizes[bucket] > self.bucket_bytes and _hash_bits(bucket) < target_bits:
                rewrite_plan[bucket] = _split_bucket(bucket, target_bits)
            elif len(layout[bucket]) > self.max_layers:
                rewrite_plan[bucket] = [bucket]
        return rewrite_plan

    def _bucket_of(self, buckets: Collection[int]) -> Column:
        """Return an expression that maps a row's key to one of ``buckets``."""
        bits = _hash_bits(max(buckets))
        directory = [0] * (1 << bits)
        for bucket in buckets:
            for child_bucket in _split_bucket(bucket, bits):
                directory[child_bucket - len(directory)] = bucket
        stored_schema = StructType.fromDDL(self._stored_schema)
        key_hash = F.xxhash64(
            *(F.col(name).cast(stored_schema[name].dataType) for name in self.key)
        )
        slot = F.pmod(key_hash, F.lit(len(directory))).cast("int")
        return F.get(
            F.split(F.lit(",".join(map(str, directory))), ",").cast("array<int>"), slot
        )

    def _write(
        self, rows: DataFrame, buckets: Collection[int], folder: str, version: int
    ) -> Layout:
        """Write one layer for each bucket that has rows, and return the new layers."""
        path = f"{self.log.path}/{folder}"
        rows = rows.withColumn("_version", F.lit(version).cast("long"))
        if _ROOT_BUCKET in buckets:
            rows.write.parquet(f"{path}/_bucket={_ROOT_BUCKET}")
        else:
            bucketed_df = rows.withColumn("_bucket", self._bucket_of(buckets)).hint(
                "rebalance", "_bucket"
            )
            bucketed_df.write.partitionBy("_bucket").parquet(path)
        sizes = Counter()
        for file_path, size in get_file_sizes(
            self.spark, f"{path}/_bucket=*/*.parquet"
        ).items():
            sizes[int(file_path.split("/")[-2].partition("=")[2])] += size
        return {
            bucket: [(f"{folder}/_bucket={bucket}", size)]
            for bucket, size in sizes.items()
        }

    def _load(
        self, layers: Iterable[tuple[str, int]], key_filter: DataFrame | None
    ) -> DataFrame:
        paths = [f"{self.log.path}/{folder}" for folder, _ in layers]
        reader = self.spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", "true"
        )
        return self._only(
            (
                reader.parquet(*paths)
                if paths
                else create_empty_df(self.spark, self._stored_schema)
            ),
            key_filter,
        )

    def _only(self, rows: DataFrame, key_filter: DataFrame | None) -> DataFrame:
        return (
            rows if key_filter is None else rows.join(key_filter, self.key, "left_semi")
        )

    def _rows(
        self,
        layout: Layout,
        buckets: Collection[int],
        key_filter: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows of ``buckets``. Only delta layers are sorted; base layers are just filtered."""
        if not layout and self.initial is not None:
            return self._only(self.initial, key_filter).select(*self.columns)
        rows = self._load(
            (layer for bucket in buckets for layer in layout[bucket][:1]), key_filter
        )
        if delta_layers := [
            layer for bucket in buckets for layer in layout[bucket][1:]
        ]:
            changes = self._load(delta_layers, key_filter)
            with_max_version = changes.withColumn(
                "_newest", F.max("_version").over(Window.partitionBy(*self.key))
            )
            unchanged_df = rows.join(changes.select(*self.key), self.key, "left_anti")
            rows = unchanged_df.unionByName(
                with_max_version.where("_version = _newest").drop("_newest")
            )
        return rows.where("NOT _removed").select(*self.columns)
