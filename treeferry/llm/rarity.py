"""Compute exact inverse document frequency (IDF) weights for shingles and distribute them by broadcast or join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm import weighted_minhash as minhash
from treeferry.llm.arrays import slice_text_batches
from treeferry.llm.count_tables import (
    Batches,
    count_keys,
    plan_partition_levels,
    estimate_num_shards,
    unpack_counts,
)
from treeferry.llm.frames import limit_arrow_batch_size, save_with_metrics, text_key
from treeferry.storage import save

# Broadcast the table of common shingles if it has at most this many rows (64 MB).
MAX_BROADCAST_SHINGLES = 4_000_000

_WEIGHT_SCHEMA = "key BIGINT, weight DOUBLE"


def _sorted_weights(keys: pa.Array, weights: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, first_idx = np.unique(
        keys.to_numpy().view(np.uint64), return_index=True
    )
    return unique_keys, weights.to_numpy()[first_idx]


def compute_idf_weights(
    texts: DataFrame, width: int, rare_share: float, max_broadcast: int
) -> tuple[DataFrame, Broadcast]:
    """Compute IDF weights for shingles that occur in more than one text and in more than ``rare_share`` of all texts.

    All other shingles get the same default weight. If there are at most ``max_broadcast`` common shingles, their
    weights are broadcast and the added ``common`` column is null. Otherwise they are joined to the texts' shingles,
    and ``common`` lists the weights for each text. :func:`resolve_idf_weights` handles both cases.
    """
    spark = texts.sparkSession
    limit_arrow_batch_size(spark)
    num_docs, max_words = texts.selectExpr(
        "count(*)", "coalesce(sum((octet_length(text) + 1) DIV 2), 0)"
    ).first()
    min_doc_freq = max(rare_share * num_docs, 1)

    def extract_shingle_keys(batches: Batches) -> Iterator[np.ndarray]:
        return (
            minhash.extract_shingles(batch["text"], width).key
            for batch in slice_text_batches(batches)
        )

    def compute_weights(batches: Batches) -> Batches:
        for keys, counts in map(unpack_counts, batches):
            yield pa.record_batch(
                {"key": keys.view(np.int64), "weight": 1 + np.log(num_docs / counts)}
            )

    def explode_shingles(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            text_idx, keys, _ = minhash.extract_shingles(batch["text"], width)
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"].take(text_idx),
                    "key": keys.view(np.int64),
                }
            )

    partition_levels = plan_partition_levels(estimate_num_shards(spark, max_words / 2))
    doc_freqs = count_keys(
        texts.select("text"),
        extract_shingle_keys,
        partition_levels,
        min_count=math.floor(min_doc_freq) + 1,
    )
    common_weights = save_with_metrics(
        doc_freqs.shards.mapInArrow(compute_weights, _WEIGHT_SCHEMA)
    )
    if common_weights.rows <= max_broadcast:
        broadcast_table = common_weights.frame.toArrow()
        weighted_texts = texts.withColumn(
            "common", F.lit(None).cast(f"ARRAY<STRUCT<{_WEIGHT_SCHEMA}>>")
        )
    else:
        broadcast_table = common_weights.frame.limit(0).toArrow()
        keyed_texts = texts.select("*", text_key())
        matched = keyed_texts.mapInArrow(
            explode_shingles, "text_key BIGINT, key BIGINT"
        ).join(common_weights.frame, "key")
        weights_by_text = save(
            matched.groupBy("text_key").agg(
                F.expr("sort_array(collect_set(struct(key, weight))) AS common")
            )
        )
        weighted_texts = save(
            keyed_texts.join(weights_by_text.hint("merge"), "text_key", "left").drop(
                "text_key"
            )
        )
    rare_weight = 1 + math.log(max(num_docs / min_doc_freq, 1))
    return weighted_texts, spark.sparkContext.broadcast(
        (
            *_sorted_weights(broadcast_table["key"], broadcast_table["weight"]),
            rare_weight,
        )
    )


def resolve_idf_weights(
    idf_broadcast: Broadcast, common: pa.ListArray
) -> minhash.IdfWeights:
    """Return a batch's IDF weights within a task, from its ``common`` column if populated, otherwise from the broadcast."""
    broadcast_weights = minhash.IdfWeights(*idf_broadcast.value)
    joined_weights = common.flatten()
    if not len(joined_weights):
        return broadcast_weights
    return minhash.IdfWeights(
        *_sorted_weights(joined_weights.field("key"), joined_weights.field("weight")),
        broadcast_weights.rare_weight,
    )
