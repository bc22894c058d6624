"""Tests for benchmark decontamination and license scanning against brute force. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.support import documents, prose, words_of
from tests.support import frame, get_query_plan, collect_sorted_tuples
from treeferry.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from treeferry.llm.licenses import (
    LICENSE_TEMPLATES,
    get_block_stride,
    find_notices,
    scan_licenses,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def has_overlap(item_words: list[str], doc_words: list[str]) -> bool:
    window = min(13, len(item_words))
    max_mismatches = 2 * window // 13 if len(item_words) >= 8 else 0
    return any(
        sum(
            a != b
            for a, b in zip(
                item_words[i : i + window], doc_words[j : j + window], strict=True
            )
        )
        <= max_mismatches
        for i in range(len(item_words) - window + 1)
        for j in range(len(doc_words) - window + 1)
    )


def test_seeded_overlap_search_matches_brute_force(spark):
    rng = random.Random(7)
    items = [prose(rng, length) for length in (2, 6, 7, 8, 10, 12, 13, 14, 20, 30)]
    rows = []
    for doc_id in range(200):
        passage = [
            word if rng.random() > 0.15 else "other" for word in rng.choice(items)
        ]
        passage = passage[rng.choice([0, 0, 3]) : rng.choice([None, None, -2])]
        words = (
            prose(rng, rng.choice([0, 9])) + passage + prose(rng, rng.choice([0, 9]))
        )
        rows.append((doc_id, rng.choice([" ", ",\n"]).join(words).title()))
    benchmark_df = frame(
        spark, BENCHMARK_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    expected = {
        (doc_id, n)
        for doc_id, text in rows
        for n, item in enumerate(items)
        if has_overlap(item, words_of(text))
    }
    assert 40 < len(expected) < 160
    assert (
        set(
            collect_sorted_tuples(
                find_overlaps(documents(spark, rows), benchmark_df), "doc_id", "item_id"
            )
        )
        == expected
    )


def test_handles_nulls_duplicates_and_overlap_at_end_of_long_text(spark, no_broadcasts):
    rng = random.Random(8)
    item = " ".join(prose(rng, 20))
    benchmark_df = frame(
        spark, BENCHMARK_SCHEMA, [(1, item), (1, item), (2, None), (None, "")]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "x " * 300_000 + item),
        (None, item),
        (4, item),
        (4, item),
        (4, "y"),
    ]
    docs_df = documents(spark, rows)
    spans_df = flag_contaminated(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "overlaps.first_word", "item_share"
    )
    no_match = (False, [], 0.0)
    full_match = (True, [0], 1.0)
    assert collect_sorted_tuples(spans_df) == [
        (1, *no_match),
        (2, *no_match),
        (3, True, [300_000], 1.0),
        (4, *no_match),
        (4, *full_match),
        (4, *full_match),
        (None, *full_match),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == [(1, None), (2, ""), (4, "y")]


def test_merges_overlapping_spans_per_item_but_not_disjoint_spans(spark):
    items = [(n, "la " * (12 + n)) for n in range(3)] + [
        (3, "just six words in this item")
    ]
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, items)
    rows = [
        (1, "la " * 20_000),
        (2, "Just six words in this item, and just six words in this item."),
    ]
    overlaps_df = find_overlaps(
        documents(spark, rows),
        benchmark_df.selectExpr("*", "0 AS words", "0 AS item", "0 AS doc_id"),
    )
    expected = [*((1, n, 0, 20_000) for n in range(3)), (2, 3, 0, 6), (2, 3, 7, 6)]
    assert (
        collect_sorted_tuples(overlaps_df, "doc_id", "item_id", "first_word", "n_words")
        == expected
    )


def test_empty_tables_produce_no_matches(spark):
    empty_df = documents(spark, [])
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, [])
    assert collect_sorted_tuples(
        flag_contaminated(documents(spark, [(1, "a " * 20)]), benchmark_df),
        "contaminated",
    ) == [(False,)]
    assert (
        flag_contaminated(empty_df, benchmark_df).count()
        == scan_licenses(empty_df).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("11111",))


def tokenize_license_text(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def generate_notice_rows() -> list[tuple]:
    rng, rows = random.Random(9), []
    for doc_id in range(150):
        words = prose(rng, rng.randrange(70))
        for template in rng.sample(LICENSE_TEMPLATES, 2) + rng.sample(
            LICENSE_TEMPLATES[:3], 1
        ):
            words += [
                word for word in template.text.split() if rng.random() > 0.1
            ] + prose(rng, rng.randrange(40))
        rows.append((doc_id, rng.choice([" ", "\n", "_"]).join(words)))
    edge_cases = [
        None,
        "",
        "by cc",
        "cc byé",
        "CC BY",
        "cc cc by by cc-by",
        "x " * 200_001 + "ALL rights\nreserved",
    ]
    return [
        *rows,
        *enumerate(edge_cases, 200),
        (205, edge_cases[5]),
        (None, edge_cases[5]),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.9])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rows = generate_notice_rows()
    stride = get_block_stride(LICENSE_TEMPLATES)
    expected = set()
    templates = {
        template_id: set(template.words)
        for template_id, template in enumerate(LICENSE_TEMPLATES)
        if not template.phrase
    }
    for doc_id, text in rows:
        words = tokenize_license_text(text)
        for start in range(0, len(words), stride):
            block = set(words[start : start + 2 * stride])
            containments = {
                template_id: len(template_words & block) / len(template_words)
                for template_id, template_words in templates.items()
            }
            expected |= {
                (doc_id, template_id, start, containment)
                for template_id, containment in containments.items()
                if containment >= threshold
            }
    notices_df = find_notices(documents(spark, rows), threshold=threshold).where(
        "starts IS NULL"
    )
    assert (
        set(
            collect_sorted_tuples(
                notices_df, "doc_id", "template", "block_start", "containment"
            )
        )
        == expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(notices_df)
    )


def test_finds_phrases_at_exact_word_offsets(spark):
    rows, expected = generate_notice_rows(), []
    phrases = [
        (template.label, template.words)
        for template in LICENSE_TEMPLATES
        if template.phrase
    ]
    for doc_id, text in rows:
        words = tokenize_license_text(text)
        matches = [
            (start, label)
            for start in range(len(words))
            for label, phrase in phrases
            if words[start : start + len(phrase)] == phrase
        ]
        expected.append(
            (
                doc_id,
                len(words),
                [start for start, _ in matches],
                sorted({label for _, label in matches}),
            )
        )
    scanned_df = scan_licenses(documents(spark, rows))
    assert collect_sorted_tuples(
        scanned_df, "doc_id", "n_words", "phrase_starts", "phrase_labels"
    ) == sorted(expected, key=repr)
    assert scanned_df.where(
        "size(array_except(phrase_labels, labels)) > 0 OR (score = 0) <> (size(labels) = 0)"
    ).isEmpty()
