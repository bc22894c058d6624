"""Tests for the backoff and Kneser-Ney n-gram models against reference implementations."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.llm.support import documents, prose, words_of
from tests.support import frame, get_query_plan, collect_records, collect_sorted_tuples
from treeferry.llm import gram_shards
from treeferry.llm.backoff import (
    count_ngrams,
    score_blocks,
    score_documents,
    tokenize_into_blocks,
)
from treeferry.llm.frames import sample_texts
from treeferry.llm.kneser_ney import (
    classify_quality,
    estimate_discounts,
    flag_by_quantile,
    score_perplexity,
    train_model,
)
from treeferry.storage import temporary_tables


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [
        (
            n,
            " ".join(prose(rng, rng.randrange(1, 60), size=rng.choice([6, 40, 900])))
            + ".",
        )
        for n in range(60)
    ]
    return [
        *rows,
        rows[3],
        (None, rows[4][1]),
        (70, None),
        (71, ""),
        (72, "Ünï | cödé!"),
        (73, "bababa " * 50_000),
    ]


def ngrams(words: list[str], order: int) -> list[tuple]:
    """Return the longest n-gram ending at each predicted token."""
    padded = ["<s>", *words, "</s>"]
    return [
        tuple(padded[max(end - order + 1, 0) : end + 1])
        for end in range(1, len(padded))
    ]


def brute_force_ngram_counts(texts: list[str | None]) -> Counter:
    """Count all n-grams up to order 3. The empty n-gram holds the total token count."""
    grams = [gram for text in texts for gram in ngrams(words_of(text), 3)]
    return Counter(
        gram[start:] for gram in grams for start in range(len(gram) + 1)
    ) + Counter({("<s>",): len(texts)})


def reference_backoff_score(words: list[str], counts: Counter) -> float:
    def score_ngram(gram: tuple) -> float:
        if counts[gram]:
            return counts[gram] / counts[gram[:-1]]
        return 0.4 * score_ngram(gram[1:]) if len(gram) > 1 else 1 / counts[()]

    return sum(math.log10(score_ngram(gram)) for gram in ngrams(words, 3))


@pytest.mark.parametrize("own_counts", [True, False])
def test_backoff_scores_match_reference_with_unpruned_counts(spark, own_counts):
    rows, training_rows = corpus(1), corpus(1 if own_counts else 2)
    counts = brute_force_ngram_counts([text for _, text in training_rows])
    scored_df = score_documents(
        documents(spark, rows), None if own_counts else documents(spark, training_rows)
    )
    actual, rows = collect_sorted_tuples(
        scored_df, "doc_id", "n_words", "log10_score"
    ), sorted(rows, key=repr)
    assert [row[:2] for row in actual] == [
        (doc_id, len(words_of(text))) for doc_id, text in rows
    ]
    expected = [
        reference_backoff_score(
            words_of(text), counts - brute_force_ngram_counts([text] * own_counts)
        )
        for _, text in rows
    ]
    assert [row[2] for row in actual] == pytest.approx(expected)


def test_backoff_scores_match_reference_with_multilevel_fan_out(spark):
    rows = sorted(corpus(1), key=repr)
    counts = brute_force_ngram_counts([text for _, text in rows])
    blocks_df = tokenize_into_blocks(documents(spark, rows, 7))
    model = count_ngrams(blocks_df, for_own_corpus=True, fan_out=3)
    scored_df = score_blocks(blocks_df, model)
    assert model.tables[0].cuts == (3, 9) and "SortMergeJoin" in get_query_plan(
        scored_df
    )
    expected = [
        reference_backoff_score(
            words_of(text), counts - brute_force_ngram_counts([text])
        )
        for _, text in rows
    ]
    assert [
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "log10_score")
    ] == pytest.approx(expected)


def test_backoff_handles_empty_tables(spark):
    assert score_documents(documents(spark, []), order=1).count() == 0
    scored_df = score_documents(
        documents(spark, [(1, "a b")]), documents(spark, []), order=2
    )
    assert collect_sorted_tuples(scored_df, "n_backoffs", "log10_score") == [
        (3, pytest.approx(3 * math.log10(0.4)))
    ]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+|\S", (text or "").lower())


def kneser_ney(texts: set[str], order: int = 3):
    """Fit an interpolated modified Kneser-Ney model on ``texts`` and return a function for P(last word | context)."""
    counts = Counter(gram for text in texts for gram in ngrams(tokenize(text), order))
    lengths = range(order, 0, -1)
    for length in lengths[:-1]:
        counts.update([gram[1:] for gram in counts if len(gram) == length])
    discounts_by_order = {
        n: estimate_discounts(
            Counter(c for gram, c in counts.items() if len(gram) == n)
        )
        for n in lengths
    }
    discount_by_gram = {
        gram: discounts_by_order[len(gram)][min(count, 3) - 1]
        for gram, count in counts.items()
    }
    context_totals = Counter()
    discounted_mass = defaultdict(float)
    for gram, count in counts.items():
        context_totals[gram[:-1]] += count
        discounted_mass[gram[:-1]] += discount_by_gram[gram]
    unigrams = [gram for gram in counts if len(gram) == 1]

    def probability(gram: tuple) -> float:
        if not gram:
            return 1 / (len(unigrams) + 1)
        lower_order_prob = probability(gram[1:])
        total = context_totals[gram[:-1]]
        return (
            (
                counts[gram]
                - discount_by_gram.get(gram, 0)
                + discounted_mass[gram[:-1]] * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    assert sum(
        probability(("<s>", *word)) for word in [*unigrams, ("unknown",)]
    ) == pytest.approx(1)
    return probability


def test_perplexities_match_reference(spark):
    rows = corpus(3)
    probability = kneser_ney(
        {text or "" for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0}
    )
    trusted_df = frame(
        spark, "doc_id BIGINT", [(doc_id,) for doc_id in (*range(0, 80, 2), 2, None)]
    )
    actual = collect_sorted_tuples(
        classify_quality(documents(spark, rows), trusted_df),
        "doc_id",
        "n_tokens",
        "perplexity",
    )
    grams = [
        (doc_id, ngrams(tokenize(text), 3)) for doc_id, text in sorted(rows, key=repr)
    ]
    assert [row[:2] for row in actual] == [
        (doc_id, len(doc_grams)) for doc_id, doc_grams in grams
    ]
    expected = [
        math.exp(
            -sum(math.log(probability(gram)) for gram in doc_grams) / len(doc_grams)
        )
        for _, doc_grams in grams
    ]
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-5)


def test_model_trains_on_all_trusted_texts(spark):
    rows = [(n, f"word{n} common") for n in range(3000)]
    probability = kneser_ney({text for _, text in rows})
    docs_df = documents(spark, rows)
    expected = math.prod(map(probability, ngrams(tokenize(rows[0][1]), 3))) ** (-1 / 3)
    actual = [
        perplexity
        for (perplexity,) in collect_sorted_tuples(
            classify_quality(docs_df, docs_df.select("doc_id")), "perplexity"
        )
    ]
    assert actual == pytest.approx([expected] * len(rows), rel=1e-5)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_perplexities_match_reference_across_shards_and_batches(
    spark, monkeypatch, order
):
    monkeypatch.setattr(gram_shards, "MOST_TOKENS_PER_SHARD", 100)
    monkeypatch.setattr(gram_shards, "MOST_RANKED_WORDS", 20)
    monkeypatch.setattr("treeferry.llm.kneser_ney._LEAST_TEXT_BYTES_PER_BATCH", 1000)
    rows = sorted(corpus(3), key=repr)
    trusted_rows = corpus(4)[:-1]
    model = train_model(documents(spark, trusted_rows), order)
    assert model.layout.shards > 10 and bool(model.layout.spread_words()) == (order > 2)
    probability = kneser_ney({text or "" for _, text in trusted_rows}, order)
    grams = [ngrams(tokenize(text), order) for _, text in rows]
    expected = [
        math.exp(
            -sum(math.log(probability(gram)) for gram in doc_grams) / len(doc_grams)
        )
        for doc_grams in grams
    ]
    actual = collect_sorted_tuples(
        score_perplexity(documents(spark, rows), model),
        "doc_id",
        "n_tokens",
        "perplexity",
    )
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-5)


def test_stored_model_is_smaller_than_training_text(spark):
    rng = random.Random(5)
    rows = [(n, " ".join(prose(rng, 400, size=900))) for n in range(500)]
    model = train_model(documents(spark, rows))
    stored_bytes = sum(
        os.path.getsize(urlparse(file).path) for file in model.counts.inputFiles()
    )
    assert 0 < stored_bytes < sum(len(text) for _, text in rows)


def test_frequent_word_bigrams_are_not_replicated_to_all_its_shards(spark, monkeypatch):
    monkeypatch.setattr(gram_shards, "MOST_TOKENS_PER_SHARD", 100)
    model = train_model(
        documents(spark, [(n, f"a{n} the b{n}") for n in range(500)], 1)
    )
    assert len(model.layout.spread_words()) > 5
    assert (
        500
        <= sum(
            size
            for (size,) in collect_sorted_tuples(
                model.counts.where("width = 2"), "size"
            )
        )
        <= 2 * 500
    )


def test_model_files_are_deleted_with_temporary_tables(spark):
    with temporary_tables(spark):
        files = train_model(documents(spark, [(1, "some text")])).counts.inputFiles()
    assert files and not any(os.path.exists(urlparse(file).path) for file in files)


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_distinguishes_keys_differing_only_in_low_bits(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 16, size, np.uint64) << np.uint64(60) | rng.integers(
        0, 50, size, np.uint64
    )
    unique_keys, inverse_indices = gram_shards.numbered(keys)
    assert (
        unique_keys.tolist() == sorted(set(keys.tolist()))
        and unique_keys[inverse_indices].tolist() == keys.tolist()
    )
    assert (
        gram_shards.HashLookup(unique_keys[::-1], np.arange(len(unique_keys))[::-1])
        .get(keys)
        .tolist()
        == inverse_indices.tolist()
    )


def test_discounts_match_published_estimates():
    assert estimate_discounts({1: 100, 2: 50, 3: 25, 4: 10}) == pytest.approx(
        (0.5, 1.25, 2.2)
    )
    assert estimate_discounts({1: 7}) == (0.5, 1.0, 1.5)


def test_quantile_threshold_is_per_language_and_keeps_ties(spark):
    rows = (
        [("en", float(n)) for n in range(1, 11)]
        + [(None, 100.0 * n) for n in range(1, 11)]
        + [("de", 5.0)] * 4
    )
    filtered_df = flag_by_quantile(
        frame(spark, "lang STRING, perplexity DOUBLE", rows), 0.7
    ).where("kept")
    assert collect_sorted_tuples(filtered_df.groupBy("lang").count()) == [
        ("de", 4),
        ("en", 7),
        (None, 7),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)]])
def test_keeps_all_rows_without_trusted_text(spark, rows):
    classified_df = classify_quality(
        documents(spark, rows), frame(spark, "doc_id BIGINT", []), order=1
    )
    assert collect_sorted_tuples(classified_df, "doc_id", "perplexity", "kept") == [
        (row[0], 1.0, True) for row in rows
    ]


def test_sample_is_bounded_untruncated_deterministic_and_length_independent(spark):
    rows = [(n, f"{n:04}" * 25) for n in range(1000)]
    first, second = (
        collect_records(
            sample_texts(documents(spark, rows, num_partitions), 150).orderBy("text")
        )
        for num_partitions in (2, 5)
    )
    assert (
        first == second
        and len(first) == 150
        and {len(row["text"]) for row in first} == {100}
    )
    sampled_id = int(first[0]["text"][:4])
    long_text = first[0]["text"] * 100_000
    rows[sampled_id] = (sampled_id, long_text)
    assert collect_records(
        sample_texts(documents(spark, rows), 150).orderBy("text")
    ) == [{"text": long_text}, *first[1:]]
