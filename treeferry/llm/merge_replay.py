"""Vectorized byte-level BPE encoding: apply a vocabulary's merges to a batch of words in training order."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from treeferry.llm.arrays import (
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
    get_parent_indices,
    find_run_starts,
)

# Sentinels: the rank of a pair with no merge rule, and the token id of a position removed by a merge.
_NO_MERGE_RANK = np.iinfo(np.int32).max
_DELETED = -1


class MergeTable(NamedTuple):
    """Lookup tables for BPE merges.

    ``spelling`` maps token ids to bytes, and ``byte_ids`` maps single bytes to token ids. ``pairs`` holds the sorted
    keys of all pairs that concatenate to a token, and ``ranks`` holds the rank of each merged token.
    """

    spelling: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> MergeTable:
        """Build the table from a token-to-rank mapping. Ranks are also token ids, and every byte must be a token."""
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "a byte-level vocabulary needs all 256 bytes, and a rank of its own for each token"
            )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, merged_ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE_RANK)], np.int64
        ).T
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        return cls(
            pa.array(
                [
                    tokens_by_rank.get(rank, b"")
                    for rank in range(max(tokens_by_rank) + 1)
                ],
                pa.binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pair_keys.copy(),
            merged_ranks.astype(np.int32),
        )

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(
            self.pairs[indices] == keys, self.ranks[indices], _NO_MERGE_RANK
        )


class _PairIndex:
    """Inverted index from a token pair, keyed by merge rank, to the positions where it occurs.

    ``current`` holds the rank of the pair now at each position. Stale postings are dropped lazily on read.
    """

    def __init__(self, size: int):
        self.current = np.full(size, _NO_MERGE_RANK, np.int32)
        self.postings: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []

    def post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.current[positions] = ranks
        mergeable_idx = np.flatnonzero(ranks != _NO_MERGE_RANK)
        mergeable_idx = mergeable_idx[np.argsort(ranks[mergeable_idx])]
        positions = positions[mergeable_idx]
        ranks = ranks[mergeable_idx]
        starts = find_run_starts(ranks).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.postings:
                heapq.heappush(self.waiting, rank)
            self.postings.setdefault(rank, []).append(positions[start:stop])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        """Pop the lowest pending rank and return it with its positions in ascending order."""
        rank = heapq.heappop(self.waiting)
        positions = np.concatenate(self.postings.pop(rank))
        return rank, np.sort(positions[self.current[positions] == rank])


class _LinkedTokenTable:
    """Words stored as doubly linked lists of tokens. A shared sentinel position with no token terminates each list."""

    def __init__(self, content: np.ndarray, offsets: np.ndarray, merges: MergeTable):
        sentinel = len(content)
        self.merges = merges
        self.word = get_parent_indices(offsets)
        self.tokens = np.append(merges.byte_ids[content], np.int32(_DELETED))
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before[offsets] = self.after[offsets - 1] = sentinel
        self.index = _PairIndex(sentinel + 1)
        self._post(np.arange(sentinel, dtype=np.int32))

    def _post(self, positions: np.ndarray) -> None:
        self.index.post(
            positions,
            self.merges.rank_of(
                self.tokens[positions], self.tokens[self.after[positions]]
            ),
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run such as ``aaaa``, keep every other pair starting from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _must_wait(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return a mask of merges to defer because an earlier merge in the same word creates a lower-rank pair."""
        right_positions = self.after[positions]
        prev_tokens = self.tokens[self.before[positions]]
        prev_tokens[1:][self.before[positions[1:]] == right_positions[:-1]] = rank
        new_pair_ranks = self.merges.rank_of(prev_tokens, rank), self.merges.rank_of(
            rank, self.tokens[self.after[right_positions]]
        )
        word_indices = self.word[positions]
        last_preempted_word = np.maximum.accumulate(
            np.where(np.minimum(*new_pair_ranks) < rank, word_indices, -1)
        )
        return np.append(False, last_preempted_word[:-1] == word_indices[1:])

    def merge(self, rank: int, candidates: np.ndarray) -> None:
        """Merge the pairs at the ``candidates`` positions and reindex only the pairs adjacent to each merge."""
        positions, has_deferred = candidates, False
        if (self.word[candidates[1:]] == self.word[candidates[:-1]]).any():
            positions = self._without_overlaps(candidates)
            is_deferred = self._must_wait(rank, positions)
            positions = positions[~is_deferred]
            has_deferred = is_deferred.any()
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        (
            self.tokens[positions],
            self.tokens[right_positions],
            self.index.current[right_positions],
        ) = (rank, _DELETED, _NO_MERGE_RANK)
        self.after[positions], self.before[next_positions] = next_positions, positions
        prev_positions = self.before[positions]
        self._post(
            np.concatenate(
                [
                    positions,
                    prev_positions[:1],
                    prev_positions[1:][prev_positions[1:] != positions[:-1]],
                ]
            )
        )
        if has_deferred:
            self._post(candidates[self.index.current[candidates] == rank])


def apply_bpe_merges(words: pa.Array, merges: MergeTable) -> pa.ListArray:
    """Encode each word as token ids, applying merges in ascending rank order and left to right within a rank.

    A word that is already in the vocabulary is encoded as that single token, even if no merge sequence produces it.
    """
    buffer, offsets = get_string_buffers(words)
    table = _LinkedTokenTable(np.frombuffer(buffer, np.uint8), offsets, merges)
    while table.index.waiting:
        rank, positions = table.index.pop_lowest()
        if len(positions):
            table.merge(rank, positions)
    whole_word_ids = (
        pc.index_in(words.cast(pa.binary()), merges.spelling)
        .fill_null(_DELETED)
        .to_numpy()
    )
    tokens = table.tokens[:-1]
    in_vocabulary = (whole_word_ids != _DELETED) & (np.diff(offsets) > 0)
    tokens[in_vocabulary[table.word]] = _DELETED
    tokens[offsets[:-1][in_vocabulary]] = whole_word_ids[in_vocabulary]
    return to_list_array(
        tokens[tokens != _DELETED], lengths_to_offsets(tokens != _DELETED)[offsets]
    )
