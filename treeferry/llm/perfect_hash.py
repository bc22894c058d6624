"""A minimal perfect hash of 64-bit keys, implemented as a cascade of bitmaps (Limasset et al., 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from treeferry.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    return (
        mix64(mix64(keys.view(np.uint64)) + np.uint64(level))
        % np.uint64(64 * num_words)
    ).view(np.int64)


class PerfectHash(NamedTuple):
    """Maps ``n`` keys one to one onto the slots 0 to ``n - 1``.

    A key sets a bit in the first level where it collides with no other remaining key. Its slot is that bit's rank
    (the number of set bits before it). An unknown key may also hash to a set bit, so ``keys`` stores each slot's
    key to reject false positives.
    """

    level_words: np.ndarray
    bitmap: np.ndarray
    keys: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash from the distinct values in ``keys``. The result is independent of their order."""
        remaining = np.unique(keys)
        levels = []
        assigned_keys = [keys[:0]]
        while len(remaining):
            num_words = 1 + _BITS_PER_KEY * len(remaining) // 64
            positions = _bit_positions(remaining, len(levels), num_words)
            level_bits = np.bincount(positions, minlength=64 * num_words) == 1
            is_collision_free = level_bits[positions]
            levels.append(np.packbits(level_bits, bitorder="little").view("<i8"))
            assigned_keys.append(
                remaining[is_collision_free][np.argsort(positions[is_collision_free])]
            )
            remaining = remaining[~is_collision_free]
        level_sizes = np.array([len(level) for level in levels], np.int64)
        return cls(
            level_sizes,
            np.concatenate([level_sizes[:0], *levels]),
            np.concatenate(assigned_keys),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 for unknown keys."""
        bitmap = self.bitmap.view(np.uint64)
        word_ranks = lengths_to_offsets(np.bitwise_count(bitmap))
        level_offsets = lengths_to_offsets(self.level_words)
        slots = np.full(len(keys), -1)
        pending_idx = np.arange(len(keys))
        for level, num_words in enumerate(self.level_words.tolist()):
            positions = _bit_positions(keys[pending_idx], level, num_words)
            word_idx = level_offsets[level] + (positions >> 6)
            shifted = bitmap[word_idx] >> (positions & 63).view(np.uint64)
            is_set = (shifted & np.uint64(1)).astype(bool)
            hit_idx = pending_idx[is_set]
            ranks = word_ranks[word_idx[is_set] + 1] - np.bitwise_count(shifted[is_set])
            slots[hit_idx] = np.where(self.keys[ranks] == keys[hit_idx], ranks, -1)
            pending_idx = pending_idx[~is_set]
        return slots
