"""Tests for spelling variant grouping against brute-force edits. All words are synthetic or deliberately misspelled."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import brute_force_variants, documents
from tests.support import frame, collect_sorted_tuples
from treeferry.llm.count_trie import CountTrie
from treeferry.llm.spelling import TrieConfig, group_variants, extract_words


def occurrences(spark, counts: Counter):
    words_df = frame(spark, "word STRING", [(word,) for word in counts.elements()])
    return words_df.selectExpr("*", "0 n", "0 form", "0 cell")


@pytest.mark.parametrize(
    "shape", [TrieConfig(), TrieConfig(groups=5, subtree_words=20), TrieConfig(1, 100)]
)
def test_groups_match_brute_force_for_any_trie_partitioning(spark, shape):
    rng = random.Random(13)
    words = ["".join(rng.choices("aabcé😀", k=rng.randrange(6))) for _ in range(1500)]
    anagrams = map("".join, permutations("abcde"))
    counts = Counter(
        {word: rng.choice([1, 2, 2, 3, 20, 20, 200]) for word in [*words, *anagrams]}
    )
    actual = collect_sorted_tuples(
        group_variants(occurrences(spark, counts), min_length=0, shape=shape)
    )
    assert actual == brute_force_variants(counts, min_length=0)


def test_handles_ties_variant_chains_and_long_words(spark, no_broadcasts):
    long_word = "ab" * 200_000
    counts = {
        "spelink": 2,
        "speling": 20,
        "spelling": 200,
        "spellings": 2000,
        "spelint": 20,
        "spleing": 19,
    }
    counts |= {"spelin": 500, "spelinx": 1, None: 9, long_word: 20, long_word[1:]: 2}
    assert set(
        collect_sorted_tuples(group_variants(occurrences(spark, Counter(counts))))
    ) == {
        ("spelink", "speling", "spellings", 2, 2, 20),
        ("speling", "spelling", "spellings", 20, 3, 200),
        ("spelling", "spellings", "spellings", 200, 2, 2000),
        ("spellings", None, "spellings", 2000, 1, None),
        ("spelint", None, "spelint", 20, 2, None),
        ("spleing", None, "spleing", 19, 0, None),
        (long_word, None, long_word, 20, 1, None),
        (long_word[1:], long_word, long_word, 2, 1, 20),
    }


def test_trie_search_returns_only_leaves_within_distance_limit():
    leaves = [
        "0012",
        "012",
        "0112",
        "0122",
        "001",
        "0022",
        "00012",
        "1122",
        "12",
        "0011",
    ]
    trie = CountTrie(
        pa.record_batch({"cell": [7] * len(leaves), "profile": leaves, "word": leaves}),
        3,
    )
    sorted_leaves = sorted(
        leaves, key=lambda leaf: [leaf.count(group) for group in "012"]
    )
    ((_, leaf_indices, distances),) = trie.reachable_leaves(
        np.array([7]), np.array([[2], [1], [1]])
    )
    actual = {
        sorted_leaves[index]: distance
        for index, distance in zip(leaf_indices, distances)
    }
    assert actual == {"0012": 0, "012": 1, "001": 1, "0112": 2, "0122": 2, "0022": 2}


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs_df = documents(
        spark, [(1, "ÉCOLE×2 Don't Āb"), (2, None), (3, ""), (None, "éa"), (None, "éa")]
    )
    assert collect_sorted_tuples(extract_words(docs_df, 2)) == [
        (1, "don"),
        (1, "École×"),
        (None, "éa"),
        (None, "éa"),
    ]


def test_handles_empty_table_and_rejects_ratio_allowing_cycles(spark):
    assert group_variants(extract_words(documents(spark, []))).count() == 0
    with pytest.raises(ValueError, match="ratio"):
        group_variants(occurrences(spark, Counter()), ratio=1)
