"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each new batch is reduced to its digests and
sort-merge joined to the index, so neither the text nor the index is shuffled, regardless of index size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.llm.frames import (
    select_document_texts,
    join_documents,
    save_with_metrics,
    text_key,
    exclude_documents,
)
from treeferry.operators.skew import with_salt
from treeferry.storage import glob_paths, save, get_shuffle_partitions

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of ``text`` with ASCII whitespace removed."""
    return F.unhex(F.sha2(F.regexp_replace(text, WHITESPACE_PATTERN, ""), 256))


class DigestIndex:
    """Persistent index mapping the digest of every text seen so far to the id of its retained row.

    ``buckets`` defaults to the session's shuffle partition count and is fixed by the first batch; an existing
    index keeps its bucket count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        existing_paths = glob_paths(spark, f"{path}/buckets-*")
        self.buckets = (
            int(existing_paths[0].rpartition("-")[2])
            if existing_paths
            else buckets or get_shuffle_partitions(spark)
        )
        self.location = f"{path}/buckets-{self.buckets}"

    @contextmanager
    def _catalogued(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark only reads bucketing metadata from the catalog. Dropping an external table keeps its files.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        escaped_location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def entries(self) -> DataFrame:
        """Return the current index entries: ``digest`` and ``keep_id``."""
        with self._catalogued() as table_name:
            return self.spark.table(table_name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``digest`` is not in the index, partitioned to match its buckets."""
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch's new digests to the index and return a deduplication decision for each input row.

        The output has ``doc_id``, ``keep_id``, ``group_size`` (number of equal texts in this batch), ``kept``,
        ``text_sha256`` and ``text_key``. Texts are compared with whitespace removed, so null, empty and blank
        texts are all equal. For a text that is already indexed, the previously retained row wins. Otherwise
        the longest original text wins, then the smallest id, nulls last; exactly one copy of a duplicated
        winning row is kept. The operation is idempotent: re-adding a batch, for example after a crash, gives
        the same decisions. An empty batch returns no rows.
        """
        digests_df = save(
            select_document_texts(docs).select(
                "doc_id",
                text_key(),
                text_digest(F.col("text")).alias("digest"),
                F.length("text").alias("length"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        groups_df = save(
            with_salt(digests_df, ["row"])
            .groupBy("digest")
            .agg(
                F.expr(
                    "min(struct(-length, doc_id IS NULL, doc_id, text_key, row)) AS best"
                ),
                F.expr("count(*) AS group_size"),
                F.expr("collect_set(_salt) AS salts"),
            )
        )
        with self._catalogued() as table_name:
            self.unseen(groups_df.select("digest", "best.doc_id")).write.insertInto(
                table_name
            )
        # Replicate each group's decision for every salt in the group, so a skewed digest is joined across many tasks.
        decisions_df = (
            groups_df.repartition(self.buckets, "digest")
            .join(self.entries().hint("merge"), "digest")
            .selectExpr(
                "digest",
                "explode(salts) AS _salt",
                "keep_id",
                "group_size",
                "best.row AS best_row",
            )
        )
        joined_df = with_salt(digests_df, ["row"]).join(
            decisions_df, ["digest", "_salt"]
        )
        return joined_df.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row = best_row AND doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
            "text_key",
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows of ``docs`` that :meth:`DigestIndex.add` keeps, preserving all columns."""
    duplicate_keys_df = save(
        index.add(docs)
        .groupBy("doc_id", "text_key")
        .agg(F.expr("bool_or(kept) AS one_stays"), F.expr("bool_and(kept) AS all_stay"))
        .where("NOT all_stay")
    )
    retained_df = exclude_documents(docs, duplicate_keys_df)
    keep_one_keys = save_with_metrics(
        duplicate_keys_df.where("one_stays").select("doc_id", "text_key")
    )
    if not keep_one_keys.rows:
        return retained_df
    key_col = f"key_{uuid.uuid4().hex}"
    duplicate_rows_df = join_documents(docs, keep_one_keys, "left_semi").withColumn(
        key_col, text_key()
    )
    return retained_df.union(
        duplicate_rows_df.dropDuplicates(["doc_id", key_col]).drop(key_col)
    )
