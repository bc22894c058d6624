"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.llm.arrays import SLICE_BYTES
from treeferry.storage import (
    SizedDataFrame,
    get_broadcast_threshold,
    checkpoint_subsets,
    save,
)

# Texts are much larger than their keys, so broadcasting keys pays off well above Spark's default threshold.
KEY_BROADCAST_THRESHOLD_BYTES = 64 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at about twice ``SLICE_BYTES``, unless a limit is already set.

    Spark's default is 64 MB, which both the executor and its Python worker hold off-heap for every core.
    """
    if spark.conf.get(_ARROW_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_LIMIT_CONF, SLICE_BYTES * 7 // 4)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_document_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def text_key() -> Column:
    """Return a text hash that, together with ``doc_id``, distinguishes rows with null or duplicate ids."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def save_with_metrics(df: DataFrame) -> SizedDataFrame:
    """Write ``df`` as a table in the shared directory, collecting size metrics in the same pass."""
    return checkpoint_subsets(df, as_table=True, everything="true")["everything"]


def with_join_hint(sized_df: SizedDataFrame) -> DataFrame:
    """Add a hint for a join with texts: broadcast if the measured size is small enough, otherwise sort-merge."""
    threshold = get_broadcast_threshold(sized_df.frame.sparkSession)
    if threshold >= 0 and sized_df.size_bytes <= max(
        threshold, KEY_BROADCAST_THRESHOLD_BYTES
    ):
        return F.broadcast(sized_df.frame)
    return sized_df.frame.hint("merge")


def join_documents(docs: DataFrame, lookup: SizedDataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``lookup`` on ``doc_id`` (null-safe) and ``text_key``.

    Semi and anti joins return the columns of ``docs`` unchanged, regardless of their names.
    """
    left = docs.alias("document")
    right = with_join_hint(lookup).alias("keyed")
    ids_match = F.col("document.doc_id").eqNullSafe(F.col("keyed.doc_id"))
    joined_df = left.join(
        right,
        ids_match
        & (F.xxhash64(text_or_empty("document.text")) == F.col("keyed.text_key")),
        how,
    )
    if how in ("left_semi", "left_anti"):
        return joined_df
    return joined_df.select(
        "document.*",
        *(f"keyed.{name}" for name in lookup.frame.columns if name != "doc_id"),
    )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose (``doc_id``, ``text_key``) is not in ``rejected_df``."""
    return join_documents(
        docs,
        save_with_metrics(rejected_df.select("doc_id", "text_key").distinct()),
        "left_anti",
    )


def join_findings(df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left-join ``findings_df``, which has one row per (``doc_id``, ``text_key``), to a narrow ``df`` on that key."""
    renamed_df = findings_df.withColumnsRenamed(
        {"doc_id": "found_id", "text_key": "found_key"}
    )
    join_condition = F.expr("doc_id <=> found_id AND text_key = found_key")
    return df.join(renamed_df, join_condition, "left").drop("found_id", "found_key")


def sample_texts(
    docs: DataFrame, max_rows: int, eligible_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return the distinct, untruncated texts of a deterministic random sample of at most ``max_rows`` documents.

    Sampling depends only on ids, so it is not biased by text length. If given, ``eligible_ids_df`` restricts
    the sample to its ``doc_id`` values.
    """
    texts_df = select_document_texts(docs)
    ids_df = texts_df.select("doc_id").dropna()
    ids_df = (
        ids_df
        if eligible_ids_df is None
        else ids_df.join(eligible_ids_df.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_ids = save_with_metrics(
        ids_df.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return save(
        texts_df.join(with_join_hint(sampled_ids), "doc_id", "left_semi")
        .select("text")
        .distinct()
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up each job's shuffle files when it finishes. Use only where every job saves its results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
