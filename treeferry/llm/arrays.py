"""Vectorized executor-side helpers for Arrow batch slicing, word tokenization, hashing and integer compression."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Bytes of text a task processes at a time. Limits its intermediate arrays to tens of megabytes.
SLICE_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 128

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_NON_WORD_CHAR_PATTERN = r"[^\pL\pN\pM]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths`` from 0: each run's start offset, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def get_positions_in_run(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in the sorted ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def take_runs(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the runs at ``indices`` and return their concatenated values and new offsets."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    new_offsets = lengths_to_offsets(lengths)
    return (
        values[
            np.repeat(starts - new_offsets[:-1], lengths) + np.arange(new_offsets[-1])
        ],
        new_offsets,
    )


def find(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_keys`` for ``lookup_keys``. Return a match mask and the indices of the matched keys."""
    indices = np.searchsorted(sorted_keys, lookup_keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == lookup_keys[found]
    return found, indices[found]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of ``lists`` into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks, and allocators retain their peak memory."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def slices(
    batch: pa.RecordBatch, row_sizes: np.ndarray, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batch`` whose ``row_sizes`` total at most ``max_size``. Oversized rows get their own slice."""
    offsets, start = lengths_to_offsets(row_sizes), 0
    while start < batch.num_rows:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield batch.slice(start, stop - start)
        start = stop


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices bounded by ``text`` size. A per-row overhead also bounds the row count when texts are short."""
    for batch in batches:
        yield from slices(
            batch,
            pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES,
            max_bytes,
        )
        pa.default_memory_pool().release_unused()
    release_memory()


def get_string_buffers(strings: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and their byte offsets."""
    joined = pc.binary_join(
        to_list_array(strings.cast(pa.string()), np.array([0, len(strings)])), ""
    )
    return joined[0].as_buffer(), lengths_to_offsets(
        pc.binary_length(strings).to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = get_string_buffers(strings)
    byte_hashes = mix64(
        (
            ((get_positions_in_run(offsets) + 1) << 8) | np.frombuffer(data, np.uint8)
        ).view(np.uint64)
        * GOLDEN_RATIO_64
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_hashes)])
    return mix64(prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, with_symbols: bool = False) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters, digits and marks.

    If ``with_symbols`` is set, each remaining non-whitespace character becomes its own token.
    The regex is the slow step, so it only runs on deduplicated whitespace-delimited chunks.
    """
    chunks = pc.ascii_split_whitespace(texts)
    encoded_chunks = chunks.flatten().dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded_chunks.dictionary),
        _NON_WORD_CHAR_PATTERN,
        r" \0 " if with_symbols else " ",
    )
    chunk_tokens = pc.utf8_split_whitespace(normalized)
    is_word = pc.binary_length(chunk_tokens.flatten()).to_numpy() > 0
    words = chunk_tokens.flatten().filter(is_word).dictionary_encode()
    codes, chunk_offsets = take_runs(
        words.indices.to_numpy(),
        lengths_to_offsets(is_word)[get_list_offsets(chunk_tokens)],
        encoded_chunks.indices.to_numpy(),
    )
    return TokenizedTexts(
        words.dictionary, codes, chunk_offsets[get_list_offsets(chunks)]
    )


def pack(values: np.ndarray) -> bytes:
    """Compress integers with zstd, splitting them into byte planes first so that small values compress well."""
    byte_planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode ascending values and compress them with :func:`pack`."""
    return pack(np.diff(values, prepend=np.zeros(1, values.dtype)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))
