"""Test exact and near deduplication against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, prose, words_of
from tests.support import (
    assert_same_rows,
    frame,
    get_query_plan,
    sample_dir,
    collect_sorted_tuples,
)
from treeferry.llm import weighted_minhash as minhash
from treeferry.llm.components import find_connected_components
from treeferry.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from treeferry.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from treeferry.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from treeferry.llm.unshared import compute_unshared_weights
from treeferry.storage import save

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_exact_dedup_keeps_longest_text_then_lowest_id(spark, tmp_path):
    long_text = "word " * 200_000
    rows = [
        (1, "a b"),
        (3, "a\t\r\nb"),
        (2, " a b "),
        (None, "a   b"),
        (4, "a b"),
        (5, None),
        (6, ""),
        (7, "\x0b"),
    ]
    rows += [(8, "same"), (8, "same"), (9, long_text), (10, long_text + "!")]
    decisions_df = DigestIndex(spark, str(tmp_path)).add(documents(spark, rows))
    assert set(collect_sorted_tuples(decisions_df, *DECISION_COLUMNS)) == {
        *[(doc_id, 2, 4, doc_id == 2) for doc_id in (1, 2, 3, None)],
        *[(doc_id, 7, 3, doc_id == 7) for doc_id in (5, 6, 7)],
        *[(8, 8, 2, is_kept) for is_kept in (True, False)],
        *[(doc_id, doc_id, 1, True) for doc_id in (4, 9, 10)],
    }
    assert collect_sorted_tuples(decisions_df.where("doc_id = 3"), "text_sha256") == [
        (hashlib.sha256(b"ab").hexdigest(),)
    ]


def test_index_persists_across_instances_and_add_is_idempotent(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path), buckets=3).add(documents(spark, [])).count()
        == 0
    )
    DigestIndex(spark, str(tmp_path)).add(documents(spark, [(5, "old")]))
    for _ in range(2):
        index = DigestIndex(spark, str(tmp_path), buckets=7)
        decisions_df = index.add(
            documents(spark, [(1, "o l d"), (2, "new"), (3, "new")])
        )
        assert collect_sorted_tuples(decisions_df, *DECISION_COLUMNS) == [
            (1, 5, 1, False),
            (2, 2, 2, True),
            (3, 2, 2, False),
        ]
    assert index.buckets == 3 and collect_sorted_tuples(index.entries(), "keep_id") == [
        (2,),
        (5,),
    ]
    plan = get_query_plan(
        index.unseen(
            decisions_df.selectExpr("unhex(text_sha256) AS digest").checkpoint()
        )
    )
    assert (
        "SortMergeJoin LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count(") Exchange") == 1
    )


def test_drop_exact_duplicates_keeps_one_of_identical_rows(spark, tmp_path):
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (2, "b"),
            (None, "c"),
            (None, "c"),
            (3, None),
            (3, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(docs, DigestIndex(spark, str(tmp_path)))
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df.fillna(""), "doc_id", "text") == [
        (1, "a"),
        (2, "b"),
        (3, ""),
        (None, "c"),
    ]


def test_exact_duplicates_match_reference_sql_on_sample_corpus(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(exact_duplicates(spark, sample_dir("sf0.01")).toArrow(), expected)


def brute_force_clusters(rows: list[tuple], config: SimilarityConfig) -> dict[int, int]:
    words_by_doc = {doc_id: words_of(text) for doc_id, text in rows}
    shingle_counts = {
        doc_id: Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for doc_id, words in words_by_doc.items()
    }
    doc_freq = Counter(
        shingle for doc_id, _ in rows for shingle in shingle_counts[doc_id]
    )
    min_doc_freq = max(config.rare_share * len(rows), 1)
    weights = {
        doc_id: {
            s: (1 + math.log(n))
            * (1 + math.log(len(rows) / max(doc_freq[s], min_doc_freq)))
            for s, n in counts.items()
        }
        for doc_id, counts in shingle_counts.items()
    }
    clusters, texts = {doc_id: doc_id for doc_id in words_by_doc}, {
        doc_id: text or "" for doc_id, text in rows
    }
    for left, right in combinations(words_by_doc, 2):
        intersection = sum(
            min(weights[left][s], weights[right][s])
            for s in weights[left].keys() & weights[right].keys()
        )
        union = (
            sum(weights[left].values()) + sum(weights[right].values()) - intersection
        )
        if (
            texts[left] == texts[right]
            or intersection
            and intersection / union >= config.threshold
        ):
            low, high = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(bands=40, samples_per_band=4, rare_share=0.1, tile_size=4),
        SimilarityConfig(bands=40, samples_per_band=4, rare_share=0.1),
        SimilarityConfig(),
        SimilarityConfig(rare_share=0, tile_size=4, max_shared_shingles=0),
    ],
)
def test_near_duplicate_clusters_match_brute_force(spark, similarity):
    rng, texts = random.Random(5), []
    for group_size in (40, 12, 2, 2, 1, 1, 1):
        variants = [prose(rng, 150)]
        while len(variants) < group_size:
            edited = list(rng.choice(variants))
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                edited[rng.randrange(len(edited))] = prose(rng, 1)[0]
            variants.append(edited)
        texts += [" ".join(words) for words in variants]
    long_text = " ".join(prose(rng, 40_000))
    texts += [None, "", "?!", "Two words", "two, WORDS!", "two swords"]
    texts += ["la " * 400, "la " * 380, long_text, long_text[9:]]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0])]
    expected = brute_force_clusters(rows, similarity)
    assert 10 < len(set(expected.values())) < len(texts) - 20
    actual = collect_sorted_tuples(
        near_duplicate_classes(documents(spark, rows), similarity),
        "doc_id",
        "class_id",
        "kept",
    )
    assert actual == sorted(
        ((doc_id, expected[doc_id], expected[doc_id] == doc_id) for doc_id, _ in rows),
        key=repr,
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        (
            [(None, "a b"), (4, "a b"), (3, "A b"), (None, "c"), (5, None)],
            [(3, "A b"), (5, None), (None, "c")],
        ),
    ],
)
def test_drop_near_duplicates_handles_null_ids_and_empty_input(
    spark, no_broadcasts, rows, kept
):
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.columns == docs.columns
        and collect_sorted_tuples(deduped_df, "doc_id", "text") == kept
    )


@pytest.mark.parametrize("length", [3, 40, 4000])
def test_minhash_collision_rate_approximates_weighted_jaccard(length):
    rng = np.random.default_rng(length)
    shingles = minhash.extract_shingles(
        pa.array([" ".join(f"w{n}" for n in range(length))] * 2), 1
    )
    weights = rng.uniform(1, 8, (2, length))
    signatures = minhash.compute_signatures(shingles, weights.ravel(), 2, 2000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert signatures.all() and (
        signatures[0] == signatures[1]
    ).mean() == pytest.approx(similarity, abs=0.05)


@pytest.mark.parametrize("length", [10, 300])
def test_default_lsh_bands_have_high_recall_at_similarity_threshold(length):
    rng = np.random.default_rng(length)
    config = SimilarityConfig()
    num_pairs = 400
    texts = [
        " ".join(f"p{n // 2}w{word}" for word in range(length))
        for n in range(2 * num_pairs)
    ]
    shingles = minhash.extract_shingles(pa.array(texts), 1)
    signature_size = config.bands * config.samples_per_band
    weights = rng.uniform(1, 12, (num_pairs, 1, length)).repeat(2, axis=1)
    scaled_slice = slice(length // 3, None)
    weights[:, 1, scaled_slice] *= (
        1
        - (1 - config.threshold)
        * (weights.sum(2) / weights[..., scaled_slice].sum(2))[:, :1]
    )
    keys = minhash.band_keys(
        minhash.compute_signatures(
            shingles, weights.ravel(), 2 * num_pairs, signature_size
        ),
        config.bands,
    )
    assert (keys[0::2] == keys[1::2]).any(axis=1).mean() >= 0.98


def test_unshared_weight_excludes_shingles_in_other_documents(spark):
    texts = ["common one two", "common two three three", "common", "", "four five"]
    df = frame(
        spark,
        "doc_id BIGINT, text_key BIGINT, text STRING",
        [(n, 0, text) for n, text in enumerate(texts)],
    )
    df = df.selectExpr(
        "*", "CAST(NULL AS ARRAY<STRUCT<key BIGINT, weight DOUBLE>>) AS common"
    )
    idf_broadcast = spark.sparkContext.broadcast(
        (np.zeros(0, np.uint64), np.zeros(0), 2.0)
    )
    actual = collect_sorted_tuples(
        compute_unshared_weights(
            save(df.repartition(3, "doc_id")), idf_broadcast, 1, 4
        ),
        "doc_id",
        "unshared",
    )
    assert actual == [
        (0, 2),
        (1, pytest.approx(2 * (1 + math.log(2)), abs=1 / 64)),
        (2, 0),
        (3, 0),
        (4, 4),
    ]


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(6).sample(range(100), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 520))]
    components = find_connected_components(
        frame(
            spark, "high BIGINT, low BIGINT", [(max(edge), min(edge)) for edge in edges]
        )
    )
    expected = {node: min(chain) for node in chain} | dict.fromkeys(
        [*range(500, 520), 999], 500
    )
    assert dict(collect_sorted_tuples(components.frame)) == {
        node: root for node, root in expected.items() if node != root
    }
