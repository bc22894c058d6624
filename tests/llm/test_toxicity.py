"""Tests for the toxicity classifier, including held-out evaluation. The toxic words in the small corpus are invented."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import documents, prose
from tests.support import frame, sample_dir, collect_sorted_tuples
from treeferry.llm.examples import TrainingExamples
from treeferry.llm.queries import read_corpus_table, toxicity_model, toxicity_scores
from treeferry.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    non_negative_risk,
    score_toxicity,
    train_model,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_WORDS = ("zorkwit", "zorkface", "quaxhead", "vuzzle")


def generate_toxic_corpus(size: int) -> list[tuple]:
    """Generate a corpus in which every tenth document contains a toxic word."""
    rng = random.Random(10)
    return [
        (n, " ".join(prose(rng, 40, 300) + [rng.choice(TOXIC_WORDS)] * (n % 10 == 0)))
        for n in range(size)
    ]


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = sample_dir("sf0.1")
    labelled_df = toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_tuples(labelled_df.where("held_out"), "toxic", "predicted")
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_detects_unlabelled_toxic_documents_from_few_positive_labels(spark):
    rows = generate_toxic_corpus(1500)
    model = train_model(
        documents(spark, rows),
        frame(spark, "doc_id BIGINT", [(n,) for n in range(0, 1500, 30)]),
        0.1,
    )
    edge_cases = [
        (2001, None),
        (2002, ""),
        (None, "ZORKWIT!"),
        (None, "fine"),
        (1, rows[1][1]),
        (2003, "bababa " * 200_000),
    ]
    docs_df = documents(spark, rows + edge_cases)
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns
    expected = [row for row in rows if row[0] % 10] + [
        row for row in edge_cases if row[1] != "ZORKWIT!"
    ]
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sorted(
        expected, key=repr
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_held_out_labels_do_not_affect_training(spark):
    docs_df = documents(spark, generate_toxic_corpus(600))
    held_out_condition = "crc32(CAST(doc_id AS STRING)) % 3 = 1"
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(n, int(n % 10 == 0)) for n in range(600)] + [(0, 1), (7, None), (None, 1)],
    )
    flipped_df = labels_df.selectExpr(
        "doc_id",
        f"if({held_out_condition}, 1 - toxic, toxic) AS toxic",
        "0 AS text",
        "0 AS text_key",
    )
    baseline_model = toxicity_model(docs_df, labels_df)
    flipped_model = toxicity_model(docs_df, flipped_df)
    assert baseline_model.weights.any() and np.array_equal(
        baseline_model.weights, flipped_model.weights
    )


def test_scores_are_near_zero_without_labelled_examples(spark):
    docs_df = documents(spark, [(1, "zorkwit"), (2, None)])
    scores = collect_sorted_tuples(
        score_toxicity(
            docs_df, toxicity_model(docs_df, frame(spark, LABEL_SCHEMA, []))
        ),
        "score",
    )
    assert len(scores) == 2 and max(scores)[0] < 1e-9


@pytest.mark.parametrize("max_held_bytes", [0, 1 << 20])
def test_risk_and_gradient_match_dense_reference_on_both_branches(
    spark, max_held_bytes
):
    rng = np.random.default_rng(15)
    dense_matrices = (rng.random((40, 5)) < 0.7, rng.random((900, 5)) < 0.1)
    parameters = np.append(rng.random(5) * 2, -2)
    sparse_datasets = (
        [(np.flatnonzero(row).tolist(),) for row in matrix] for matrix in dense_matrices
    )
    toxic, unlabelled = (
        TrainingExamples(frame(spark, "present ARRAY<INT>", rows), max_held_bytes)
        for rows in sparse_datasets
    )

    def compute_risk_terms(theta: np.ndarray, prior: float) -> np.ndarray:
        toxic_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-matrix.astype(float) @ theta[:-1] - theta[-1])))
            for matrix in dense_matrices
        )
        return np.array(
            [prior * (1 - toxic_mean), unlabelled_mean - prior * toxic_mean]
        )

    for prior, term_weights in ((0.05, [1, 1]), (0.6, [0, -1])):
        positive_risk, negative_risk = compute_risk_terms(parameters, prior)
        central_diffs = [
            compute_risk_terms(parameters + step, prior)
            - compute_risk_terms(parameters - step, prior)
            for step in np.eye(6) * 1e-6
        ]
        risk, gradient = non_negative_risk(toxic, unlabelled, prior, parameters)
        assert np.sign(negative_risk) == term_weights[1] and risk == pytest.approx(
            positive_risk + max(negative_risk, 0)
        )
        assert gradient == pytest.approx(
            np.array(central_diffs) @ term_weights / 2e-6, abs=1e-8
        )


def test_score_equal_to_threshold_is_toxic(spark):
    neutral_model = ToxicityModel(np.zeros(0, np.int64), np.zeros((0, 3)), 0.0)
    docs_df = documents(spark, [(1, "a")])
    assert [
        drop_toxic(docs_df, neutral_model, threshold).count()
        for threshold in (0.5, 0.51)
    ] == [0, 1]
