"""N-grams stored as arrays of word ids, serialized into compressed payloads and sharded by their second-to-last word.

An n-gram shares that word with its context and with every suffix of two or more words, so a single shard holds all
the data needed to smooth it. To limit skew, a frequent word is salted across several shards by the preceding word.
Each bigram starting with a salted word is owned by one of those shards, determined by its last word.

The most frequent words use their frequency rank as an id, which fits in a byte or two. All other words use their hash.
Ranks are only a storage optimization: counts do not depend on which words are ranked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm.arrays import (
    GOLDEN_RATIO_64,
    find,
    hash_strings,
    mix64,
    lengths_to_offsets,
    release_memory,
    find_run_starts,
    split_words,
    slice_text_batches,
)
from treeferry.llm.ngrams import rows_to_record_batch
from treeferry.storage import save, get_shuffle_partitions

# Each text is padded with BEGIN and END. NO_WORD fills any n-gram positions that fall before BEGIN.
NO_WORD, BEGIN, END, _FIRST_RANK = 1, 2, 3, 4
PARCEL_SCHEMA = "shard INT, width INT, size INT, grams BINARY"
PARCEL_TYPES = {
    "shard": pa.int32(),
    "width": pa.int32(),
    "size": pa.int32(),
    "grams": pa.binary(),
}

MOST_RANKED_WORDS = 1_000_000
# Every input batch emits a row per shard, so once each task has a shard, increase shard size before shard count.
LEAST_TOKENS_PER_SHARD = 150_000
MOST_TOKENS_PER_SHARD = 1_000_000

_RANK_BITS = 21
_NOT_A_RANK = (1 << _RANK_BITS) - 1

Batches = Iterator[pa.RecordBatch]


class NgramArray(NamedTuple):
    """Columnar n-grams: ``words`` has one row of word ids per position, and ``values`` has one number per n-gram."""

    words: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> NgramArray:
        return NgramArray(self.words.take(indices, axis=1), self.values.take(indices))

    def where(self, mask: np.ndarray) -> NgramArray:
        return self.take(np.flatnonzero(mask))


def hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    keys = mix64(words[0])
    for word_ids in words[1:]:
        keys = mix64(keys * GOLDEN_RATIO_64 + word_ids)
    return keys


def _sort_by_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes in ``keys``, and the sorted hashes.

    The high bits almost always determine the order, so the indices are packed into the low bits. This allows a
    plain sort, which is much faster than an argsort.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        exact_order = np.argsort(keys, kind="stable")
        return order.take(exact_order), keys.take(exact_order)
    return order, keys


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ``keys`` and the inverse indices, like ``np.unique(keys, return_inverse=True)``."""
    order, keys = _sort_by_hash(keys)
    is_first = np.ones(len(keys), bool)
    inverse = np.empty(len(keys), np.int64)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse[order] = np.cumsum(is_first) - 1
    return keys.compress(is_first), inverse


class HashLookup:
    """Lookup table keyed by unique hashes. Hashes are uniform, so their high bits give a key's approximate position."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        (order, keys), bucket_bits = _sort_by_hash(keys), len(keys).bit_length() + 1
        self.keys = np.append(keys, ~np.uint64(0))
        self.values = np.append(values[order], 0)
        self.shift = np.uint64(64 - bucket_bits)
        self.starts = lengths_to_offsets(
            np.bincount(self._tops(self.keys[:-1]), minlength=1 << bucket_bits)
        ).astype(np.int32)

    def _tops(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self.shift).view(np.int64)

    def get(self, wanted: np.ndarray) -> np.ndarray:
        """Return the value for each key in ``wanted``, or 0 if the key is missing."""
        positions = self.starts.take(self._tops(wanted)).astype(np.int64)
        pending = np.flatnonzero(self.keys.take(positions) < wanted)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < wanted[pending]]
        return self.values.take(positions) * (self.keys.take(positions) == wanted)


def sum_by_ngram(grams: NgramArray) -> NgramArray:
    """Group by n-gram and sum the values."""
    unique_keys, inverse = numbered(hash_ngrams(grams.words))
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return NgramArray(
        grams.words.take(unique_indices, axis=1),
        np.bincount(inverse, grams.values, len(unique_keys)).astype(np.int64),
    )


def concat_ngrams(parts: Iterable[NgramArray], width: int) -> NgramArray:
    words, values = zip(
        NgramArray(np.zeros((width, 0), np.uint64), np.zeros(0, np.int64)), *parts
    )
    return NgramArray(np.concatenate(words, axis=1), np.concatenate(values))


def in_order(grams: NgramArray) -> NgramArray:
    """Sort n-grams of two or more words by the ranks of their last three words to improve compression."""
    sort_keys = np.zeros(len(grams.values), np.uint64)
    for word_ids in (*grams.words[-2:-4:-1], grams.words[-1]):
        sort_keys = sort_keys << np.uint64(_RANK_BITS) | np.minimum(
            word_ids, _NOT_A_RANK
        )
    return grams.take(np.argsort(sort_keys))


def serialize_shard_payload(shard: int, grams: NgramArray) -> tuple:
    """Serialize a shard's n-grams into a ``PARCEL_SCHEMA`` row.

    The payload holds the byte width of each array, then each byte plane compressed as a separate block, then the
    hashes of unranked words.
    """
    is_hash = grams.words >= _NOT_A_RANK
    arrays = [
        np.ascontiguousarray(array, "<u8")
        for array in (grams.values, *np.where(is_hash, 0, grams.words))
    ]
    byte_widths = [
        (int(array.max(initial=0)).bit_length() + 7) // 8 for array in arrays
    ]
    planes = [
        array.view(np.uint8)[i::8]
        for array, byte_width in zip(arrays, byte_widths)
        for i in range(byte_width)
    ]
    # Short matches among ranks are coincidental and cost more to encode than they save.
    zstd_params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=10, window_log=17
    )
    compressor = zstandard.ZstdCompressor(compression_params=zstd_params).compressobj()
    chunks = [bytes(byte_widths)]
    for block in (*planes, grams.words[is_hash].astype("<u8")):
        chunks += compressor.compress(block.copy()), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return shard, *grams.words.shape, b"".join([*chunks, compressor.flush()])


def opened(row: dict) -> NgramArray:
    """Deserialize the n-grams in a ``PARCEL_SCHEMA`` row."""
    arrays = np.zeros((row["width"] + 1, row["size"]), "<u8")
    offset = 0
    decompressed = np.frombuffer(
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(row["grams"][len(arrays) :]),
        "u1",
    )
    for array, byte_width in zip(arrays, row["grams"]):
        for i in range(byte_width):
            array.view(np.uint8)[i::8] = decompressed[
                offset : (offset := offset + row["size"])
            ]
    words = arrays[1:]
    words[words == 0] = decompressed[offset:].view("<u8")
    return NgramArray(words, arrays[0].view(np.int64))


@dataclass(frozen=True)
class ShardLayout:
    """Word encoding and partitioning scheme for n-grams of ``width`` words.

    ``ranks`` holds the sorted hashes of the most frequent words, and their ids. ``spreads`` gives, by word id, the
    salt factor: the number of consecutive shards a word is spread across. Its last entry, 1, applies to all higher ids.
    """

    width: int
    shards: int
    ranks: Broadcast
    spreads: np.ndarray

    def words_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token of ``texts``, and each text's token offsets."""
        tokenized, (hashes, ranks) = (
            split_words(texts, with_symbols=True),
            self.ranks.value,
        )
        ids = hash_strings(tokenized.vocabulary)
        is_ranked, positions = find(hashes, ids)
        ids[is_ranked] = ranks[positions]
        offsets = tokenized.offsets + np.arange(len(tokenized.offsets))
        words = np.empty((self.width, offsets[-1]), np.uint64)
        words[-1] = np.insert(ids[tokenized.codes], tokenized.offsets[1:], END)
        for lag in range(1, self.width):
            words[-1 - lag, 1:] = words[-lag, :-1]
            words[-1 - lag, offsets[:-1]] = BEGIN if lag == 1 else NO_WORD
        return words, offsets

    def spread_of(self, ids: np.ndarray) -> np.ndarray:
        return self.spreads[np.minimum(ids, len(self.spreads) - 1)]

    def spread_words(self) -> list[tuple[int, int]]:
        """Return a (word id, shard) pair for every shard of each salted word."""
        ids = np.flatnonzero(self.spreads > 1).astype(np.uint64)
        base_shards = zip(ids.tolist(), (mix64(ids) % self.shards).tolist())
        return [
            (word, (base + salt) % self.shards)
            for word, base in base_shards
            for salt in range(self.spreads[word])
        ]

    def is_pair_elsewhere(self, words: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams whose shard is not determined by their last two words alone."""
        return (self.spread_of(words[-2]) > 1) & (words[-min(self.width, 3)] != NO_WORD)

    def with_pairs(self, grams: NgramArray) -> NgramArray:
        """Insert each n-gram's trailing bigram after it, where that bigram may belong to a different shard."""
        needs_bigram = self.is_pair_elsewhere(grams.words)
        grams = grams.take(np.repeat(np.arange(len(needs_bigram)), 1 + needs_bigram))
        indices = np.flatnonzero(needs_bigram)
        grams.words[:-2, indices + np.arange(1, len(indices) + 1)] = NO_WORD
        return grams

    def shard_of(self, words: np.ndarray) -> np.ndarray:
        """Return the shard of each n-gram, or the owning shard of each bigram."""
        shards = mix64(words[-2]) % self.shards
        salted = np.flatnonzero(words[-2] < len(self.spreads) - 1)
        words = words[-3:].take(salted, axis=1)
        salt_keys = (
            np.where(words[0] == NO_WORD, words[-1], words[0])
            if len(words) > 2
            else words[-1]
        )
        shards[salted] = (
            shards[salted] + mix64(salt_keys) % self.spread_of(words[-2])
        ) % self.shards
        return shards.astype(np.min_scalar_type(self.shards))

    def dealt(self, grams: NgramArray) -> Iterator[tuple[int, NgramArray]]:
        """Partition ``grams`` by shard, yielding each non-empty shard with its n-grams in input order."""
        shards = self.shard_of(grams.words)
        order = np.argsort(shards, kind="stable")
        for start, stop in pairwise(
            [*find_run_starts(shards[order]).tolist(), len(shards)]
        ):
            yield int(shards[order[start]]), grams.take(order[start:stop])


def plan_shard_layout(texts: DataFrame, width: int) -> ShardLayout:
    """Rank the words in ``texts`` by frequency and derive the shard count from the total token count.

    Symbols count as words here, since low-quality text often contains an excess of them.
    """

    def count_repeated_words(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            tokenized = split_words(batch["text"], with_symbols=True)
            counts = np.bincount(tokenized.codes, minlength=len(tokenized.vocabulary))
            word_hashes = hash_strings(tokenized.vocabulary)[counts > 1].view(np.int64)
            counts = counts[counts > 1]
            yield pa.record_batch({"word": word_hashes, "count": counts})
            yield rows_to_record_batch(
                [(None, len(tokenized.codes) + len(batch) - counts.sum())],
                word=pa.int64(),
                count=pa.int64(),
            )

    spark = texts.sparkSession
    partial_counts_df = texts.mapInArrow(
        count_repeated_words, "word BIGINT, count BIGINT"
    )
    counts_df = save(
        partial_counts_df.groupBy("word").agg(F.expr("sum(count) AS count"))
    )
    num_tokens = 0
    cumulative_words = 0
    min_count = float("inf")
    for count, num_words in sorted(
        counts_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        num_tokens = num_tokens + count * num_words
        cumulative_words = cumulative_words + num_words
        min_count = count if cumulative_words <= MOST_RANKED_WORDS else min_count
    top_words = counts_df.dropna().where(F.col("count") >= min_count).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    hashes = top_words["word"].to_numpy().view(np.uint64)
    hash_order = np.argsort(hashes)
    ranks = spark.sparkContext.broadcast(
        (hashes[hash_order], (hash_order + _FIRST_RANK).astype(np.uint32))
    )
    num_shards = 1 + max(
        min(num_tokens // LEAST_TOKENS_PER_SHARD, get_shuffle_partitions(spark)),
        num_tokens // MOST_TOKENS_PER_SHARD,
    )
    # Salt so that no word fills more than half a shard. Bigrams have no earlier word to salt by, and are few per word.
    salt_factors = np.minimum(
        1 + top_words["count"].to_numpy() * 2 * num_shards // max(num_tokens, 1),
        num_shards if width > 2 else 1,
    )
    return ShardLayout(
        width,
        num_shards,
        ranks,
        np.array([*[1] * _FIRST_RANK, *salt_factors[salt_factors > 1], 1], np.uint64),
    )


def count_ngrams_by_shard(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return one payload row per shard, holding its distinct n-grams and their counts in ``texts``."""

    def emit_partial_counts(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            words, _ = layout.words_of(batch["text"])
            counts = in_order(
                sum_by_ngram(NgramArray(words, np.ones(words.shape[1], np.int64)))
            )
            yield rows_to_record_batch(
                [
                    serialize_shard_payload(*shard_counts)
                    for shard_counts in layout.dealt(counts)
                ],
                **PARCEL_TYPES,
            )

    def merge_counts(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_unmerged = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            buffer.append(opened(row))
            if (num_unmerged := num_unmerged + row["size"]) > MOST_TOKENS_PER_SHARD:
                buffer = [sum_by_ngram(concat_ngrams(buffer, layout.width))]
                num_unmerged = 0
        yield rows_to_record_batch(
            [
                serialize_shard_payload(
                    shard[0].as_py(),
                    in_order(sum_by_ngram(concat_ngrams(buffer, layout.width))),
                )
            ],
            **PARCEL_TYPES,
        )
        buffer.clear()
        release_memory()

    return (
        texts.mapInArrow(emit_partial_counts, PARCEL_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, PARCEL_SCHEMA)
    )


def to_shard_payloads(rows: DataFrame, *word_cols: str) -> DataFrame:
    """Serialize ``rows`` into one payload per ``shard``, with ``word_cols`` as word ids and ``count`` as the value."""

    def serialize_shard(shard_table: pa.Table) -> pa.Table:
        shard_table = shard_table.sort_by(
            [(column, "ascending") for column in word_cols]
        )
        words = np.stack(
            [shard_table[column].to_numpy().view(np.uint64) for column in word_cols]
        )
        row = serialize_shard_payload(
            shard_table["shard"][0].as_py(),
            NgramArray(words, shard_table["count"].to_numpy()),
        )
        return pa.Table.from_batches([rows_to_record_batch([row], **PARCEL_TYPES)])

    return (
        rows.select("shard", *word_cols, "count")
        .groupBy("shard")
        .applyInArrow(serialize_shard, PARCEL_SCHEMA)
    )
