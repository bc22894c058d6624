"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_key",
    "digest",
    "row",
    "words",
    "score",
    "kept",
    "bucket",
    "seed",
    "keyed",
    "document",
    "length",
)


def vocabulary(size: int) -> list[str]:
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return [
        syllables[n % 60] + syllables[n // 60 % 60] + syllables[n // 3600 % 60]
        for n in range(size)
    ]


def prose(rng: random.Random, num_words: int, size: int = 5000) -> list[str]:
    return rng.choices(vocabulary(size), k=num_words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows, adding columns with conflicting names."""
    df = frame(spark, DOCUMENT_SCHEMA, [(*row, "en")[:3] for row in rows]).repartition(
        num_partitions
    )
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_edge_case_texts() -> list[str | None]:
    """Generate texts that randomly mix whitespace variants, contractions, special token strings and rare scripts."""
    rng = random.Random(14)
    parts = [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\u3000",
        "\x1c",
        "\x85",
        "\0",
        "'s",
        "'ll",
        "'",
        "the",
    ]
    parts += [
        "Über",
        "é",
        "e\u0301",
        "ﬁ",
        "世界",
        "😀",
        "½",
        "2024",
        "...",
        "—",
        "\ufffd",
    ]
    parts += ["<|endoftext|>", "<s>", "<0x41>"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(400)
    ]
    return [
        None,
        "",
        " ",
        "a",
        "a ",
        "lower▁block",
        "a\u0558's \U00011de0't",
        *random_texts,
    ]


def brute_force_variants(counts: Mapping[str, int], min_length: int = 7) -> list[tuple]:
    """Compute the expected ``group_variants`` rows by enumerating every single-character edit of every word."""
    word_counts = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 2
    }
    alphabet = {"", *"".join(word_counts)}
    neighbors = {}
    parents = {}
    for word, n in word_counts.items():
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        neighbors[word] = (
            {head + letter + tail for head, tail in splits for letter in alphabet}
            - {word}
        ) & word_counts.keys()
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-word_counts[neighbor], neighbor),
            default=None,
        )
        parents[word] = (
            most_frequent
            if most_frequent is not None and word_counts[most_frequent] >= 10 * n
            else None
        )

    def find_root(word: str) -> str:
        return word if parents[word] is None else find_root(parents[word])

    rows = [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            word_counts.get(parents[word]),
        )
        for word, n in word_counts.items()
    ]
    return sorted(rows, key=repr)
