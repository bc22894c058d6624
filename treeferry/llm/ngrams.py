"""Hash n-grams to 64-bit keys and range-partition the hash space into shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    get_positions_in_run,
    find_run_starts,
)

# Sentinel word hashes that mark the start and end of every document.
BEGIN, END = mix64(np.array([1, 2], np.uint64))


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Pad each document's word hashes with ``BEGIN`` and ``END``, and hash its n-grams of 1 to ``order`` words.

    Returns, for each length, the hash of the n-gram that ends at every position; each position's index within
    its document, which must be at least n - 1 for that n-gram to be valid; and the padded offsets.
    """
    padded_offsets = offsets + 2 * np.arange(len(offsets))
    tokens = np.empty(padded_offsets[-1], np.uint64)
    is_word = np.ones(padded_offsets[-1], bool)
    is_word[padded_offsets[:-1]] = is_word[padded_offsets[1:] - 1] = False
    tokens[is_word], tokens[padded_offsets[:-1]], tokens[padded_offsets[1:] - 1] = (
        word_hashes,
        BEGIN,
        END,
    )
    ngrams = [tokens]
    for _ in range(order - 1):
        ngrams.append(mix64(np.roll(ngrams[-1], 1) * GOLDEN_RATIO_64 + tokens))
    return ngrams, get_positions_in_run(padded_offsets), padded_offsets


def iter_shard_slices(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Yield the id of each non-empty shard and its slice of ``keys``, which must be sorted."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)
    bounds = [*find_run_starts(shard_ids).tolist(), len(keys)]
    for start, stop in zip(bounds, bounds[1:]):
        yield int(shard_ids[start]), slice(start, stop)


def rows_to_record_batch(
    rows: list[tuple], **column_types: pa.DataType
) -> pa.RecordBatch:
    """Convert tuples to a record batch with the given columns. ``rows`` may be empty."""
    columns = zip(*rows, strict=True) if rows else [()] * len(column_types)
    return pa.record_batch(
        [
            pa.array(column, dtype)
            for column, dtype in zip(columns, column_types.values())
        ],
        list(column_types),
    )


def join_shards(
    ngrams: DataFrame,
    table: DataFrame,
    num_lanes: int,
    join_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the blocks' n-grams with ``table`` by ``shard``, and apply ``join_fn`` to each group.

    Blocks are salted with one of ``num_lanes`` values and each shard is replicated per lane, which bounds a task's input.
    """
    salted = ngrams.withColumn(
        "lane", F.pmod(F.xxhash64("block"), F.lit(num_lanes)).cast("int")
    )
    replicated = table.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_lanes - 1)))
    )
    return (
        salted.groupBy("shard", "lane")
        .cogroup(replicated.groupBy("shard", "lane"))
        .applyInArrow(join_fn, schema)
    )
