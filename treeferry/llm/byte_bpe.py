"""Byte-level BPE that applies merges to the corpus's distinct words instead of to each text.

Spark counts the distinct words in the corpus and applies the merges to that table, one shard per task. Texts are
then encoded by word lookup, so they are never shuffled. The broadcast lookup table is bounded in size. Rare words
that are not in it are encoded with the same merges, once per block of texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from treeferry.llm.arrays import (
    to_list_array,
    get_list_offsets,
    lengths_to_offsets,
    get_parent_indices,
    release_memory,
    slices,
)
from treeferry.llm.frames import (
    limit_arrow_batch_size,
    select_document_texts,
    shuffles_released,
)
from treeferry.llm.merge_replay import MergeTable, apply_bpe_merges
from treeferry.llm.pieces import PieceBlock, iter_piece_blocks
from treeferry.storage import save, temporary_tables

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A word has at most one token id per byte, so the broadcast table can't exceed 64 MB.
MAX_SHARED_WORDS = 500_000
_MAX_SHARED_WORD_BYTES = 24
_HISTOGRAM_BINS_PER_DOUBLING = 8

_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"
_BLOCK_BYTES = 16 << 20
_REPLAY_BYTES = 2 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

Batches = Iterator[pa.RecordBatch]


class ByteVocabulary:
    """A byte-level BPE vocabulary: token ranks, broadcast to the executors, and their split pattern."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._shared = spark.sparkContext.broadcast(tuple(MergeTable.from_ranks(ranks)))

    @property
    def merges(self) -> MergeTable:
        return MergeTable(*self._shared.value)

    def _split(self, pieces: pa.Array) -> Iterator[list[str]]:
        """Split each piece into words.

        Regex engines disagree on whether recently added Unicode characters are letters, so pieces that
        contain them are split with the ``tokenizers`` library's engine.
        """
        splitter = pre_tokenizers.Split(
            Regex(self.pattern.pattern), "removed", invert=True
        )
        for piece, has_unassigned in zip(
            pieces.to_pylist(),
            np.asarray(pc.match_substring_regex(pieces, _UNASSIGNED_CHAR_PATTERN)),
        ):
            yield (
                [word for word, _ in splitter.pre_tokenize_str(piece)]
                if has_unassigned
                else self.pattern.findall(piece)
            )

    def blocks(
        self, batches: Batches
    ) -> Iterator[tuple[PieceBlock, pa.DictionaryArray, np.ndarray]]:
        """Yield each block of texts, the words of its distinct pieces, and each piece's offsets into those words."""
        for block in iter_piece_blocks(
            batches, _BLOCK_BYTES, at_spaces=self.pattern.pattern == SPLIT_PATTERN
        ):
            words = pa.array(
                self._split(block.pieces), pa.list_(pa.string()), size=len(block.pieces)
            )
            yield block, words.flatten().dictionary_encode(), get_list_offsets(words)
        release_memory()

    def replay(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, applying merges in chunks to bound the size of the index."""
        chunks = slices(
            pa.record_batch({"word": words}),
            pc.binary_length(words).to_numpy(),
            _REPLAY_BYTES,
        )
        return pa.concat_arrays(
            [
                pa.array([], _TOKEN_IDS_TYPE),
                *(apply_bpe_merges(chunk["word"], self.merges) for chunk in chunks),
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        token_bytes = self.merges.spelling
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(token_bytes))
        return pc.binary_join(
            to_list_array(
                token_bytes.take(ids[is_valid]),
                lengths_to_offsets(is_valid)[get_list_offsets(id_lists)],
            ),
            b"",
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = (
        line.partition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def count_words(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Return each distinct match of the split pattern across all texts as ``word``, with its count ``n``."""

    def count_partition(batches: Batches) -> Batches:
        for block, words, offsets in vocabulary.blocks(batches):
            counts = np.bincount(
                words.indices.to_numpy(),
                block.occurrences()[get_parent_indices(offsets)],
            )
            yield pa.record_batch(
                {"word": words.dictionary, "n": counts.astype(np.int64)}
            )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = select_document_texts(docs).mapInArrow(
        count_partition, "word STRING, n BIGINT"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def encode_words(words: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Return each non-null ``word`` with its token ``ids``.

    Each task applies the merges once per chunk of as many words as fit in its index.
    """

    def encode_partition(batches: Batches) -> Batches:
        for block in iter_piece_blocks(batches, 2 * _BLOCK_BYTES, at_spaces=False):
            yield pa.record_batch(
                {"word": block.pieces, "ids": vocabulary.replay(block.pieces)}
            )

    partitioned_words = (
        words.select(F.col("word").alias("text")).dropna().repartition("text")
    )
    return partitioned_words.mapInArrow(encode_partition, "word STRING, ids ARRAY<INT>")


def _select_most_frequent_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Select at most ``max_words`` words, using a count threshold from a log-scale histogram of a few hundred bins."""
    count_bin = F.floor(F.log2("n") * _HISTOGRAM_BINS_PER_DOUBLING)
    remaining = max_words
    for bin_index, num_words in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (remaining := remaining - num_words) < 0:
            return counts.where(count_bin > bin_index)
    return counts


def _lookup_or_encode_words(
    words: pa.Array, lookup_table: pa.Table, vocabulary: ByteVocabulary
) -> pa.ListArray:
    """Return the token ids of a block's distinct words, encoding any that are missing from the lookup table."""
    indices = pc.index_in(words, lookup_table["word"]).fill_null(-1).to_numpy().copy()
    is_missing = indices < 0
    indices[is_missing] = len(lookup_table) + np.arange(is_missing.sum())
    return pa.concat_arrays(
        [
            *lookup_table["ids"].cast(_TOKEN_IDS_TYPE).chunks,
            vocabulary.replay(words.filter(is_missing)),
        ]
    ).take(indices)


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    round_trip: bool = False,
    shared_words: int = MAX_SHARED_WORDS,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids``; ``round_trip`` adds the ``decoded`` bytes.

    Each match of the split pattern is encoded independently, regardless of length, and there are no special
    tokens. Ties between pairs are merged leftmost first. A null or empty text has no token ids. Duplicate rows
    and rows with a null ``doc_id`` are preserved, other columns are ignored, and empty input returns no rows.

    ``shared_words`` limits how many of the most frequent words are encoded once for the whole corpus and
    broadcast; it doesn't affect the result. ``docs`` is scanned twice.
    """
    spark = docs.sparkSession
    short_word_counts = count_words(docs, vocabulary).where(
        F.octet_length("word") <= _MAX_SHARED_WORD_BYTES
    )
    with temporary_tables(spark), shuffles_released(spark):
        frequent_words = _select_most_frequent_words(
            save(short_word_counts), shared_words
        )
        broadcast_table = spark.sparkContext.broadcast(
            encode_words(frequent_words, vocabulary).toArrow().combine_chunks()
        )

    def encode_partition(batches: Batches) -> Batches:
        for block, words, offsets in vocabulary.blocks(batches):
            piece_ids = _concat_list_runs(
                _lookup_or_encode_words(
                    words.dictionary, broadcast_table.value, vocabulary
                ).take(words.indices),
                offsets,
            )
            for texts in block.slices:
                ids = _concat_list_runs(piece_ids.take(texts.codes), texts.offsets)
                columns = {
                    "doc_id": texts.rows["doc_id"],
                    "n_tokens": np.diff(get_list_offsets(ids)),
                    "ids": ids,
                }
                yield pa.record_batch(
                    columns
                    | ({"decoded": vocabulary.decode(ids)} if round_trip else {})
                )

    schema = "doc_id BIGINT, n_tokens BIGINT, ids ARRAY<INT>" + (
        ", decoded BINARY" if round_trip else ""
    )
    return select_document_texts(docs).mapInArrow(encode_partition, schema)


def _concat_list_runs(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each run of ``lists``, as delimited by ``offsets``, into a single list."""
    return to_list_array(lists.flatten(), get_list_offsets(lists)[offsets])


def decode_ids(encoded: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    A null list is treated as empty; null and unknown ids are skipped.
    """

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    limit_arrow_batch_size(encoded.sparkSession)
    return encoded.withColumn("decoded", decode("ids"))
