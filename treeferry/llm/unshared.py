"""Compute the weight of the shingles unique to each text, which bounds its similarity to any other text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm import weighted_minhash as minhash
from treeferry.llm.arrays import (
    to_list_array,
    pack,
    pack_sorted,
    slice_text_batches,
    unpack,
    unpack_sorted,
)
from treeferry.llm.count_tables import (
    Batches,
    count_keys,
    read_joined_counts,
    plan_partition_levels,
    join_counts,
    iter_single_row_batches,
    with_counts,
)
from treeferry.llm.rarity import resolve_idf_weights
from treeferry.storage import save

# Weights are quantized to integer multiples of this unit, rounding down so the result is never an overestimate.
_WEIGHT_UNIT = 1 / 64
_TEXT_KEY_COLUMNS = ("doc_id", "text_key")
_BLOCK_SCHEMA = "doc_id ARRAY<BIGINT>, text_key ARRAY<BIGINT>, keys BINARY, holders BINARY, weights BINARY"


def _build_shingle_block(
    batch: pa.RecordBatch, idf_weights: minhash.IdfWeights, shingle_size: int
) -> pa.RecordBatch:
    """Pack a batch's distinct shingles into one row, each with the index of one text that contains it.

    Shingles that occur in more than one text of the batch get zero weight.
    """
    shingles = minhash.extract_shingles(batch["text"], shingle_size)
    keys, first_indices, doc_freqs = np.unique(
        shingles.key, return_index=True, return_counts=True
    )
    weights = (
        (doc_freqs == 1)
        * minhash.term_weight(shingles.times[first_indices])
        * idf_weights.of(keys)
        // _WEIGHT_UNIT
    )
    packed = {
        "keys": [pack_sorted(keys)],
        "holders": [pack(shingles.text[first_indices])],
        "weights": [pack(weights)],
    }
    return pa.record_batch(
        {
            name: to_list_array(batch[name], np.array([0, len(batch)]))
            for name in _TEXT_KEY_COLUMNS
        }
        | packed
    )


def _unpack_keys(block: pa.RecordBatch) -> np.ndarray:
    return unpack_sorted(block["keys"][0].as_py())


def _sum_weights_per_text(batches: Batches) -> Batches:
    for block in iter_single_row_batches(batches):
        key_columns = {name: block[name].flatten() for name in _TEXT_KEY_COLUMNS}
        text_indices, weights = (
            unpack(block[name][0].as_py()) for name in ("holders", "weights")
        )
        sums = np.bincount(
            text_indices.view(np.int64),
            weights * (read_joined_counts(block) == 0),
            len(key_columns["doc_id"]),
        )
        yield pa.record_batch(key_columns | {"unshared": sums * _WEIGHT_UNIT})


def compute_unshared_weights(
    texts: DataFrame, idf_broadcast: Broadcast, shingle_size: int, num_shards: int
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the ``unshared`` weight for each row. Texts must be distinct."""

    def build_blocks(batches: Batches) -> Batches:
        return (
            _build_shingle_block(
                batch, resolve_idf_weights(idf_broadcast, batch["common"]), shingle_size
            )
            for batch in slice_text_batches(batches)
        )

    blocks = save(
        texts.mapInArrow(build_blocks, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    keys = blocks.select("block", "keys")
    shared_counts = count_keys(
        keys,
        lambda batches: map(_unpack_keys, iter_single_row_batches(batches)),
        plan_partition_levels(num_shards),
        min_count=2,
    )
    blocks_with_counts = with_counts(
        blocks.drop("keys"),
        [join_counts(keys, _unpack_keys, shared_counts, num_shards)],
        num_shards,
    )
    return blocks_with_counts.mapInArrow(
        _sum_weights_per_text, "doc_id BIGINT, text_key BIGINT, unshared DOUBLE"
    )
