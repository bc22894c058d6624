"""Stupid Backoff scoring (Brants et al., 2007) using joins against n-gram count tables.

There is one hash-partitioned count table per n-gram length. Documents are exploded into n-grams, which are
joined to the matching shard of each table. The counts are then joined back to their documents, and the
scores are summed per document. No task ever holds more than one shard of the model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm.arrays import (
    to_list_array,
    hash_strings,
    lengths_to_offsets,
    get_parent_indices,
    pack,
    split_words,
    slice_text_batches,
    unpack,
)
from treeferry.llm.count_tables import (
    FAN_OUT,
    Batches,
    CountTable,
    count_keys,
    read_joined_counts,
    plan_partition_levels,
    join_counts,
    estimate_num_shards,
    iter_single_row_batches,
    with_counts,
)
from treeferry.llm.frames import (
    limit_arrow_batch_size,
    select_document_texts,
    shuffles_released,
)
from treeferry.llm.ngrams import ngram_hashes
from treeferry.storage import save

_BLOCK_SCHEMA = "doc_ids ARRAY<BIGINT>, tokens BIGINT, lengths BINARY, vocabulary BINARY, codes BINARY"
_SCORE_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_backoffs BIGINT, log10_score DOUBLE"


@dataclass(frozen=True)
class TokenizedBlocks:
    """Documents tokenized once and materialized, with a few megabytes of text per row.

    ``tokens`` is the number of tokens a model predicts: every word, plus one end-of-document token per document.
    """

    frame: DataFrame
    tokens: int


@dataclass(frozen=True)
class NgramCountTables:
    """One count table per n-gram length, starting with unigrams, and the total token count.

    Tables built with ``for_own_corpus`` can only score their training corpus. Every n-gram in that corpus occurs
    at least once, so counts of 1 are implicit and not stored.
    """

    tables: list[CountTable]
    tokens: int
    for_own_corpus: bool


def tokenize_into_blocks(docs_df: DataFrame) -> TokenizedBlocks:
    """Tokenize documents into lowercase words, dropping punctuation, and materialize them as blocks."""

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(
                        batch["doc_id"], np.array([0, len(batch)])
                    ),
                    "tokens": [len(words.codes) + len(batch)],
                    "lengths": [pack(np.diff(words.offsets))],
                    "vocabulary": [pack(hash_strings(words.vocabulary))],
                    "codes": [pack(words.codes)],
                }
            )

    limit_arrow_batch_size(docs_df.sparkSession)
    blocks_df = save(
        select_document_texts(docs_df)
        .mapInArrow(tokenize_batches, _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
    )
    return TokenizedBlocks(
        blocks_df, blocks_df.selectExpr("coalesce(sum(tokens), 0)").first()[0]
    )


def _hash_block_ngrams(
    block: pa.RecordBatch, order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    lengths, vocabulary, codes = (
        unpack(block[name][0].as_py()) for name in ("lengths", "vocabulary", "codes")
    )
    return ngram_hashes(
        vocabulary[codes], lengths_to_offsets(lengths.astype(np.int64)), order
    )


def _explode_ngrams(length: int, block: pa.RecordBatch) -> np.ndarray:
    """Return the hashes of a block's n-grams of the given length."""
    ngrams, positions, _ = _hash_block_ngrams(block, length)
    return ngrams[-1][positions >= length - 1]


def count_ngrams(
    corpus: TokenizedBlocks,
    order: int = 3,
    for_own_corpus: bool = False,
    fan_out: int = FAN_OUT,
) -> NgramCountTables:
    """Count all n-grams of up to ``order`` words. ``fan_out`` only affects partitioning, not the result."""
    if order < 1:
        raise ValueError("order must be positive")
    spark = corpus.frame.sparkSession
    words_df = corpus.frame.drop("doc_ids")
    partition_levels = plan_partition_levels(
        estimate_num_shards(spark, corpus.tokens), fan_out
    )
    min_count = 2 if for_own_corpus else 1

    def build_table(length: int) -> CountTable:
        return count_keys(
            words_df,
            lambda batches: (
                _explode_ngrams(length, block)
                for block in iter_single_row_batches(batches)
            ),
            partition_levels,
            min_count,
        )

    with shuffles_released(spark):
        return NgramCountTables(
            [build_table(length) for length in range(1, order + 1)],
            corpus.tokens,
            for_own_corpus,
        )


def _get_leave_one_out_counts(
    counts: np.ndarray, ngram_indices: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Subtract each occurrence's in-document n-gram count from its corpus count, in place.

    N-grams with no stored count occur in no other document, so they stay at 0.
    """
    nonzero = np.flatnonzero(counts)
    _, pair_indices, in_doc_counts = np.unique(
        ngram_indices[nonzero] << 32 | doc_indices[nonzero],
        return_inverse=True,
        return_counts=True,
    )
    counts[nonzero] -= in_doc_counts[pair_indices]
    return counts


def score_blocks(
    blocks: TokenizedBlocks, model: NgramCountTables, alpha: float = 0.4
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_backoffs``, ``log10_score`` and ``log10_per_token`` for each document.

    A token's score is the relative frequency of its longest matching n-gram, multiplied by ``alpha`` for each
    backoff step. Out-of-vocabulary words get a count of 1. The end of a document is also a token, so null or
    empty text has a finite score. Duplicate rows and rows with null IDs each produce an output row.
    With a ``for_own_corpus`` model, scoring uses leave-one-out counts so that a row can't inflate its own score.
    """
    order = len(model.tables)
    total_tokens = model.tokens
    leave_one_out = model.for_own_corpus

    def score_block(block: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, positions, offsets = _hash_block_ngrams(block, order)
        doc_indices = get_parent_indices(offsets)
        context_counts = np.maximum(
            total_tokens - leave_one_out * (np.diff(offsets) - 1), 1
        )[doc_indices]
        rel_freqs = 1 / context_counts
        match_lengths = np.ones(len(positions), np.int64)
        for length, hashes in enumerate(ngrams, 1):
            has_ngram = positions >= length - 1
            counts = np.zeros(len(positions))
            ngram_indices = np.unique(hashes[has_ngram], return_inverse=True)[1]
            counts[has_ngram] = read_joined_counts(block, length - 1)[ngram_indices]
            if leave_one_out:
                counts[has_ngram] = _get_leave_one_out_counts(
                    counts[has_ngram], ngram_indices, doc_indices[has_ngram]
                )
            matched = np.flatnonzero(counts)
            rel_freqs[matched], match_lengths[matched] = (
                counts[matched] / context_counts[matched - 1],
                length,
            )
            context_counts = counts
        backoffs = np.minimum(positions + 1, order) - match_lengths
        scores = np.where(
            positions > 0, np.log10(rel_freqs) + backoffs * math.log10(alpha), 0
        )
        return pa.record_batch(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_words": np.diff(offsets) - 2,
                "n_backoffs": np.add.reduceat(backoffs, offsets[:-1]),
                "log10_score": np.add.reduceat(scores, offsets[:-1]),
            }
        )

    spark = blocks.frame.sparkSession
    words_df = blocks.frame.drop("doc_ids")
    num_shards = estimate_num_shards(spark, blocks.tokens)
    with shuffles_released(spark):
        count_dfs = [
            save(
                join_counts(
                    words_df, partial(_explode_ngrams, length), table, num_shards
                )
            )
            for length, table in enumerate(model.tables, 1)
        ]
    return (
        with_counts(blocks.frame, count_dfs, num_shards)
        .mapInArrow(
            lambda batches: map(score_block, iter_single_row_batches(batches)),
            _SCORE_SCHEMA,
        )
        .withColumn("log10_per_token", F.expr("log10_score / (n_words + 1)"))
    )


def score_documents(
    docs_df: DataFrame, train_df: DataFrame | None = None, order: int = 3
) -> DataFrame:
    """Score documents with :func:`score_blocks`, using counts from ``train_df`` or, by default, their own corpus.

    An empty ``docs_df`` returns no rows. If ``train_df`` is empty, every word is out of vocabulary.
    """
    blocks = tokenize_into_blocks(docs_df)
    corpus = blocks if train_df is None else tokenize_into_blocks(train_df)
    return score_blocks(
        blocks, count_ngrams(corpus, order, for_own_corpus=train_df is None)
    )
