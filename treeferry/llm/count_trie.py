"""Per-task frequency-vector trie: level construction, edit-budgeted search and candidate verification.

Level ``k`` branches on how many of a word's characters are in group ``k``. A single edit removes at most one
character from one group (a deficit) and adds at most one to another (a surplus). For two words one edit apart,
only the one with the higher count at the first differing level searches for the other, so a search always
applies its deficit first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from treeferry.llm.arrays import (
    get_string_buffers,
    find,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    get_positions_in_run,
    find_run_starts,
)

# A profile encodes a word's count vector as a string: code point (this value + k), once per character in group k.
FIRST_GROUP_CODE_POINT = ord("0")

_STATE_BATCH_SIZE = 1 << 16
_ITEM_BATCH_SIZE = 1 << 18


class CodePointWords(NamedTuple):
    """Words stored as code points: word ``i`` is ``letters[offsets[i]:offsets[i + 1]]``."""

    letters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> CodePointWords:
        text = get_string_buffers(words)[0].to_pybytes().decode()
        return cls(
            np.frombuffer(text.encode("utf-32-le"), "<u4"),
            lengths_to_offsets(pc.utf8_length(words).to_numpy()),
        )

    def halves(self, num_deleted: int) -> np.ndarray:
        """Hash each word's prefix and suffix, which together cover all but ``num_deleted`` of its characters."""
        starts = self.offsets[:-1]
        stops = self.offsets[1:]
        positions = get_positions_in_run(self.offsets)
        hashed_lengths = np.maximum(stops - starts - num_deleted, 0)
        forward_sums, backward_sums = (
            lengths_to_offsets(
                mix64((ordinals << 21 | self.letters).view(np.uint64)).view(np.int64)
            )
            for ordinals in (
                positions + 1,
                np.repeat(stops - starts, stops - starts) - positions,
            )
        )
        prefix_hashes = (
            forward_sums[starts + hashed_lengths // 2] - forward_sums[starts]
        )
        return np.stack(
            [
                prefix_hashes,
                backward_sums[stops]
                - backward_sums[stops - (hashed_lengths - hashed_lengths // 2)],
            ]
        )


def compute_char_profiles(words: pa.Array, group_lookup: np.ndarray) -> pa.Array:
    """Compute each word's profile. ``group_lookup`` maps a code point, modulo the array's length, to its group."""
    code_points, offsets = CodePointWords.of(words)
    sorted_symbols = np.sort(
        get_parent_indices(offsets).astype(np.int64) << 8
        | group_lookup[code_points % len(group_lookup)] + FIRST_GROUP_CODE_POINT
    )
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        sorted_symbols.astype(np.uint8)
    )
    return pa.StringArray.from_buffers(len(words), *buffers)


def _get_count_vector_runs(
    rows: pa.RecordBatch, groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, cells and per-level counts of the runs of rows with equal ``cell`` and ``profile``."""
    cells = rows["cell"].to_numpy()
    starts = find_run_starts(
        cells, rows["profile"].dictionary_encode().indices.to_numpy()
    )
    symbols, offsets = get_string_buffers(rows["profile"].take(starts))
    levels = np.frombuffer(symbols, np.uint8).astype(np.int64) - FIRST_GROUP_CODE_POINT
    counts = np.bincount(
        levels * len(starts) + get_parent_indices(offsets),
        minlength=groups * len(starts),
    )
    return np.append(starts, len(rows)), cells[starts], counts.reshape(groups, -1)


def _expand_ranges_in_batches(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into (range index, value) arrays, in bounded batches that never split a range."""
    offsets = lengths_to_offsets(sizes)
    batch_start = 0
    while batch_start < len(sizes):
        batch_end = max(
            batch_start + 1,
            int(
                np.searchsorted(
                    offsets, offsets[batch_start] + _ITEM_BATCH_SIZE, "right"
                )
            )
            - 1,
        )
        range_idx = np.repeat(
            np.arange(batch_start, batch_end), sizes[batch_start:batch_end]
        )
        yield range_idx, starts[range_idx] + np.arange(
            offsets[batch_start], offsets[batch_end]
        ) - offsets[range_idx]
        batch_start = batch_end


def is_one_edit_apart(
    longer: CodePointWords,
    longer_idx: np.ndarray,
    shorter: CodePointWords,
    shorter_idx: np.ndarray,
) -> np.ndarray:
    """Check whether each word pair differs by exactly one substitution or deletion. Lengths must differ by 0 or 1."""
    longer_start = longer.offsets[longer_idx]
    shorter_start = shorter.offsets[shorter_idx]
    length = shorter.offsets[shorter_idx + 1] - shorter_start
    length_diff = longer.offsets[longer_idx + 1] - longer_start - length
    first_prefix_mismatch = length.copy()
    last_suffix_mismatch = np.full(len(length), -1)
    for pair_idx, positions in _expand_ranges_in_batches(np.zeros_like(length), length):
        shorter_chars = shorter.letters[shorter_start[pair_idx] + positions]
        longer_positions = longer_start[pair_idx] + positions
        is_mismatch = longer.letters[longer_positions] != shorter_chars
        np.minimum.at(
            first_prefix_mismatch, pair_idx[is_mismatch], positions[is_mismatch]
        )
        is_mismatch = (
            longer.letters[longer_positions + length_diff[pair_idx]] != shorter_chars
        )
        np.maximum.at(
            last_suffix_mismatch, pair_idx[is_mismatch], positions[is_mismatch]
        )
    return np.where(
        length_diff == 0,
        last_suffix_mismatch == first_prefix_mismatch,
        last_suffix_mismatch < first_prefix_mismatch,
    )


class CountTrie:
    """One trie per ``cell``, built from (cell, profile, word) rows. Equal cells and profiles must be adjacent.

    Each level is a sorted array of (parent node, count) keys, and a node's id is its index in that array.
    """

    def __init__(self, rows: pa.RecordBatch, groups: int):
        offsets, cells, counts = _get_count_vector_runs(rows, groups)
        self.roots, nodes = np.unique(cells, return_inverse=True)
        self.levels = []
        for level_counts in counts:
            keys, nodes = np.unique(nodes << 32 | level_counts, return_inverse=True)
            self.levels.append(keys)
        self.words = rows["word"]
        self.spellings = CodePointWords.of(rows["word"])
        # A single edit leaves either the prefix or the suffix unchanged, so index each leaf's words by both hashes.
        self.leaf_words = []
        for hashes in self.spellings.halves(0):
            keys = self._half_keys(nodes[get_parent_indices(offsets)], hashes)
            order = np.argsort(keys)
            starts = find_run_starts(keys[order])
            self.leaf_words.append(
                (keys[order[starts]], np.append(starts, len(order)), order, hashes)
            )

    @staticmethod
    def _half_keys(leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return leaves << 32 | hashes & 0xFFFFFFFF

    def reachable_leaves(
        self, cells: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Run a batched depth-first search, yielding stacked arrays of vector indices, leaves and edit budget used."""
        has_root, roots = find(self.roots, cells)
        stack = [(0, np.stack([np.flatnonzero(has_root), roots, np.zeros_like(roots)]))]
        while stack:
            depth, states = stack.pop()
            if depth == len(self.levels):
                yield states
                continue
            vector_idx, nodes, budget_used = states
            query_counts = counts[depth][vector_idx]
            children = []
            for delta, is_allowed in (
                (0, query_counts >= 0),
                (-1, (budget_used == 0) & (query_counts > 0)),
                (1, budget_used == 1),
            ):
                allowed_idx = np.flatnonzero(is_allowed)
                has_child, child_nodes = find(
                    self.levels[depth],
                    nodes[allowed_idx] << 32 | query_counts[allowed_idx] + delta,
                )
                children.append(
                    np.stack(
                        [
                            vector_idx[allowed_idx[has_child]],
                            child_nodes,
                            budget_used[allowed_idx[has_child]] + abs(delta),
                        ]
                    )
                )
            next_states = np.concatenate(children, axis=1)
            for start in range(0, next_states.shape[1], _STATE_BATCH_SIZE):
                stack.append(
                    (depth + 1, next_states[:, start : start + _STATE_BATCH_SIZE])
                )

    def near_words(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of queries and of the trie words one edit away from them.

        ``queries`` must have the same columns and grouping as the trie's input rows.
        """
        offsets, cells, counts = _get_count_vector_runs(queries, len(self.levels))
        query_words = CodePointWords.of(queries["word"])
        half_hashes = np.stack([query_words.halves(0), query_words.halves(1)], axis=1)
        for vector_idx, leaves, budget_used in self.reachable_leaves(cells, counts):
            for state_idx, query_idx in _expand_ranges_in_batches(
                offsets[vector_idx], np.diff(offsets)[vector_idx]
            ):
                for probe_idx, word_idx in self._same_half(
                    leaves[state_idx],
                    half_hashes[:, budget_used[state_idx] & 1, query_idx],
                ):
                    is_match = is_one_edit_apart(
                        query_words, query_idx[probe_idx], self.spellings, word_idx
                    )
                    probe_idx = probe_idx[is_match]
                    word_idx = word_idx[is_match]
                    # Words in the same leaf match in both directions; deduplicate by emitting only from the greater.
                    is_greater = pc.greater(
                        queries["word"].take(query_idx[probe_idx]),
                        self.words.take(word_idx),
                    )
                    should_emit = (
                        budget_used[state_idx[probe_idx]] > 0
                    ) | is_greater.to_numpy(zero_copy_only=False)
                    yield query_idx[probe_idx[should_emit]], word_idx[should_emit]

    def _same_half(
        self, leaves: np.ndarray, half_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe index, word index) candidates from each probed leaf: prefix matches, then suffix-only ones."""
        prefix_hashes = self.leaf_words[0][-1]
        for is_suffix, (keys, bounds, order, _) in enumerate(self.leaf_words):
            has_words, bucket_idx = find(
                keys, self._half_keys(leaves, half_hashes[is_suffix])
            )
            matched_probes = np.flatnonzero(has_words)
            for range_idx, sorted_idx in _expand_ranges_in_batches(
                bounds[bucket_idx], bounds[bucket_idx + 1] - bounds[bucket_idx]
            ):
                probe_idx = matched_probes[range_idx]
                word_idx = order[sorted_idx]
                is_candidate = (
                    prefix_hashes[word_idx] != half_hashes[0][probe_idx]
                ) == is_suffix
                yield probe_idx[is_candidate], word_idx[is_candidate]
