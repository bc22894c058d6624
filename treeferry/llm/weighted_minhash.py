"""Weighted MinHash signatures and exact weighted Jaccard similarity of shingle sets, computed within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from treeferry.llm.arrays import (
    GOLDEN_RATIO_64,
    find,
    hash_strings,
    mix64,
    get_parent_indices,
    get_positions_in_run,
    find_run_starts,
    split_words,
)

# The text's index within its batch is packed into the 16 bits above the shingle hash, so one sort orders by both.
_TEXT_BITS = np.uint64(16)
_HASH_BITS = np.uint64(48)
_BINNING_ROUNDS = 4
_COLUMNS_PER_BATCH = 4096


class Shingles(NamedTuple):
    """Distinct shingles per text, as parallel arrays of text index (``text``), hash (``key``) and count (``times``).

    Entries are sorted by text index.
    """

    text: np.ndarray
    key: np.ndarray
    times: np.ndarray


class IdfWeights(NamedTuple):
    """IDF lookup table: ``weights`` for the sorted ``keys`` of common shingles, and ``rare_weight`` for the rest."""

    keys: np.ndarray
    weights: np.ndarray
    rare_weight: float

    def of(self, keys: np.ndarray) -> np.ndarray:
        found, indices = find(self.keys, keys)
        weights = np.full(len(keys), self.rare_weight)
        weights[found] = self.weights[indices]
        return weights


def extract_shingles(texts: pa.Array, width: int) -> Shingles:
    """Extract word n-grams of length ``width`` from up to 65,536 texts. A shorter text yields a single shingle."""
    words = split_words(texts)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    positions = get_positions_in_run(words.offsets)
    lengths = np.diff(words.offsets)
    text_ids = get_parent_indices(words.offsets)
    ngram_hashes = word_hashes
    for _ in range(width - 1):
        ngram_hashes = mix64(
            np.where(positions > 0, np.roll(ngram_hashes, 1), np.uint64(0))
            * GOLDEN_RATIO_64
            + word_hashes
        )
    is_end = positions >= np.minimum(lengths, width)[text_ids] - 1
    packed = np.sort(
        text_ids[is_end].astype(np.uint64) << _HASH_BITS
        | ngram_hashes[is_end] >> _TEXT_BITS
    )
    starts = find_run_starts(packed)
    distinct = packed[starts]
    counts = np.diff(starts, append=len(packed))
    return Shingles(
        (distinct >> _HASH_BITS).astype(np.int64), distinct << _TEXT_BITS, counts
    )


def term_weight(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear term frequency scaling, so that a heavily repeated line doesn't dominate its text."""
    return 1 + np.log(counts)


def _bits_to_uniforms(bits: np.ndarray) -> list[np.ndarray]:
    return [
        (((bits >> np.uint64(shift)) & np.uint64((1 << 21) - 1)) + 0.5) / (1 << 21)
        for shift in (0, 21, 42)
    ]


def _draw_icws_samples(
    samples: np.ndarray, bins: np.ndarray, seeds: np.ndarray, log_weights: np.ndarray
) -> None:
    """Sample one shingle per bin into ``samples``, using improved consistent weighted sampling (Ioffe, 2010)."""
    u = _bits_to_uniforms(mix64(seeds + GOLDEN_RATIO_64))
    v = _bits_to_uniforms(mix64(seeds - GOLDEN_RATIO_64))
    r = -np.log(u[0] * u[1])
    c = -np.log(v[0] * v[1])
    beta = u[2]
    t = np.floor(log_weights / r + beta)
    log_a = np.log(c) - r * (t - beta + 1)
    min_log_a = np.full(len(samples), np.inf)
    np.minimum.at(min_log_a, bins, log_a)
    is_min = log_a == min_log_a[bins]
    samples[bins[is_min]] = mix64(
        seeds[is_min] + t[is_min].astype(np.int64).view(np.uint64)
    ) | np.uint64(1)


def compute_signatures(
    shingles: Shingles, weights: np.ndarray, num_texts: int, num_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of length ``num_samples`` for each text.

    The probability that two texts match at a position approximates their weighted Jaccard similarity.
    Shingles are hashed into bins that are sampled independently (Li, Li and Zhang, 2019), so each shingle
    is drawn once instead of ``num_samples`` times. Shingles are rehashed a few times to fill empty bins,
    and any bin still empty samples from the whole text. A text without shingles gets an all-zero signature.
    """
    samples = np.zeros((num_texts, num_samples), np.uint64)
    flat_samples = samples.reshape(-1)
    text_ids = shingles.text
    keys = shingles.key
    log_weights = np.log(weights)
    for attempt in range(_BINNING_ROUNDS):
        seeds = mix64(keys + np.uint64(attempt))
        bins = text_ids * num_samples + (
            ((seeds >> np.uint64(32)) * np.uint64(num_samples)) >> np.uint64(32)
        ).astype(np.int64)
        is_candidate = flat_samples[bins] == 0
        _draw_icws_samples(
            flat_samples,
            bins[is_candidate],
            seeds[is_candidate],
            log_weights[is_candidate],
        )
        is_incomplete = ~samples.all(axis=1)[text_ids]
        text_ids = text_ids[is_incomplete]
        keys = keys[is_incomplete]
        log_weights = log_weights[is_incomplete]
    for column in range(num_samples if len(text_ids) else 0):
        is_candidate = samples[text_ids, column] == 0
        seeds = mix64(keys[is_candidate] + np.uint64(_BINNING_ROUNDS + column))
        _draw_icws_samples(
            samples[:, column], text_ids[is_candidate], seeds, log_weights[is_candidate]
        )
    return samples


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into LSH bands of consecutive samples and return one hash per text and band."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for column in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = mix64(keys * GOLDEN_RATIO_64 + column)
    return keys.view(np.int64)


def occurrences(
    shingles: Shingles, idf: IdfWeights
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand shingles into (text index, element, weight) arrays, where an element has the same weight in every text.

    The k-th occurrence of a shingle becomes an element weighted by its marginal contribution to the shingle's
    weight. The minimum of two weights is then a sum over shared elements, which a matrix product can compute.
    """
    offsets = np.concatenate([[0], np.cumsum(shingles.times)])
    shingle_indices = get_parent_indices(offsets)
    prior_counts = get_positions_in_run(offsets)
    marginal_weights = term_weight(prior_counts + 1) - np.where(
        prior_counts, term_weight(np.maximum(prior_counts, 1)), 0
    )
    elements = (
        shingles.key[shingle_indices] + prior_counts.view(np.uint64) * GOLDEN_RATIO_64
    )
    return (
        shingles.text[shingle_indices],
        elements,
        idf.of(shingles.key)[shingle_indices] * marginal_weights,
    )


def pairwise_similarities(
    text_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_texts: int
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity matrix of a small set of texts from their :func:`occurrences`."""
    totals = np.bincount(text_ids, weights, num_texts)
    sort_order = np.argsort(elements)
    doc_freqs = np.diff(find_run_starts(elements[sort_order]), append=len(elements))
    shared_indices = sort_order[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersection = np.zeros((num_texts, num_texts))
    offset = 0
    for start in range(0, len(doc_freqs), _COLUMNS_PER_BATCH):
        counts = doc_freqs[start : start + _COLUMNS_PER_BATCH]
        batch_indices = shared_indices[offset : offset + counts.sum()]
        matrix = np.zeros((num_texts, len(counts)))
        matrix[text_ids[batch_indices], np.repeat(np.arange(len(counts)), counts)] = (
            np.sqrt(weights[batch_indices])
        )
        intersection += matrix @ matrix.T
        offset += len(batch_indices)
    return intersection / np.maximum(
        totals[:, None] + totals - intersection, np.finfo(float).tiny
    )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
