"""A toxicity classifier trained on confirmed toxic examples and unlabelled text.

Moderation labels some documents as toxic and leaves the rest unlabelled. Given the class prior, the loss on
clean documents can still be estimated as the loss on unlabelled text minus the prior times the loss on
confirmed examples. Keeping this estimate non-negative prevents overfitting to the examples
(non-negative PU learning, Kiryo et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.llm.arrays import (
    to_list_array,
    find,
    hash_strings,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    find_run_starts,
    split_words,
    take_runs,
    slice_text_batches,
)
from treeferry.llm.examples import TrainingExamples, SparseBinaryMatrix
from treeferry.llm.frames import (
    limit_arrow_batch_size,
    select_document_texts,
    sample_texts,
    text_key,
    exclude_documents,
)
from treeferry.operators.skew import with_group_aggregates
from treeferry.storage import save, temporary_tables

THRESHOLD = 0.7

# A word's features are the word itself and its prefixes and suffixes of these lengths.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
_SUFFIX_LENGTHS = (3, 4, 5)
# Each feature has one binary column per threshold on the fraction of words containing it; 0 means any occurrence.
_DENSITIES = np.array([0, 1 / 400, 1 / 150])
_COUNTING_SLICE_BYTES = 2 << 20
_LEARNING_RATE, _BIAS_LEARNING_RATE = 0.1, 0.01
_MOMENTUM, _SCALE_DECAY = 0.9, 0.99
_MAX_LOGIT = 30.0

Batches = Iterator[pa.RecordBatch]
# CSR layout: the indices of the nonzero columns, and the row offsets into them.
SparseRows = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on toxic examples and model size, and training hyperparameters. Unlabelled text is not limited.

    Evidence is a log-likelihood ratio. A column is selected if it reaches ``sure_evidence`` and nearly all texts
    containing it are toxic, or if it exceeds ``new_evidence`` on the examples not covered by stronger columns.
    ``sparsity`` is the L1 penalty per unit of weight, measured in confirmed examples.
    """

    max_toxic_rows: int = 2400
    max_tested_features: int = 100_000
    max_features: int = 1024
    sure_evidence: float = 12.0
    new_evidence: float = 4.0
    sparsity: float = 0.002
    steps: int = 200


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model over sorted feature hashes, with one non-negative weight per feature and density threshold."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        columns, offsets = _extract_feature_columns(texts, self.features)
        return _sigmoid(
            self.bias
            + np.bincount(
                get_parent_indices(offsets), self.weights.ravel()[columns], len(texts)
            )
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT)))


def _hash_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature hashes of all words and the per-word offsets."""
    substrings = [vocabulary]
    substrings += [
        pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _PREFIX_LENGTHS
    ]
    substrings += [
        pc.utf8_slice_codeunits(vocabulary, -length) for length in _SUFFIX_LENGTHS
    ]
    hashes = np.column_stack(
        [
            mix64(hash_strings(values) + np.uint64(feature_type))
            for feature_type, values in enumerate(substrings)
        ]
    )
    is_long_enough = pc.utf8_length(vocabulary).to_numpy()[:, None] >= np.array(
        [0, *_PREFIX_LENGTHS, *_SUFFIX_LENGTHS]
    )
    return hashes[is_long_enough].view(np.int64), lengths_to_offsets(
        is_long_enough.sum(axis=1)
    )


def _count_values_per_text(
    values: np.ndarray, offsets: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct values, with their offsets and counts. All values must be below ``limit``."""
    keys = np.sort(get_parent_indices(offsets).astype(np.int64) * limit + values)
    starts = find_run_starts(keys)
    distinct_offsets = np.searchsorted(keys[starts], np.arange(len(offsets)) * limit)
    return (
        keys[starts] % max(limit, 1),
        distinct_offsets,
        np.diff(starts, append=len(keys)),
    )


def _extract_feature_columns(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Return each text's active columns: one per matching feature and density threshold it meets."""
    words = split_words(texts)
    hashes, offsets = _hash_word_features(words.vocabulary)
    found, positions = find(features, hashes)
    matches, match_offsets = take_runs(
        positions, lengths_to_offsets(found)[offsets], words.codes
    )
    feature_indices, offsets, counts = _count_values_per_text(
        matches, match_offsets[words.offsets], len(features)
    )
    meets_density = (counts / np.diff(words.offsets)[get_parent_indices(offsets)])[
        :, None
    ] >= _DENSITIES
    columns = feature_indices[:, None] * len(_DENSITIES) + np.arange(len(_DENSITIES))
    return (
        columns[meets_density],
        lengths_to_offsets(meets_density.sum(axis=1))[offsets],
    )


def _count_features(
    texts: DataFrame, candidates: np.ndarray | None = None
) -> DataFrame:
    """Return the document frequency (``texts``) of each ``feature``, optionally limited to sorted ``candidates``."""

    def count_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(batch["text"])
        hashes, offsets = _hash_word_features(words.vocabulary)
        features = np.unique(hashes) if candidates is None else candidates
        found, positions = find(features, hashes)
        codes, text_offsets, _ = _count_values_per_text(
            words.codes, words.offsets, len(words.vocabulary)
        )
        matches, match_offsets = take_runs(
            positions.astype(np.int32), lengths_to_offsets(found)[offsets], codes
        )
        feature_indices = _count_values_per_text(
            matches, match_offsets[text_offsets], len(features)
        )[0]
        return features, np.bincount(feature_indices, minlength=len(features))

    def count_partition(batches: Batches) -> Batches:
        batch_counts = map(
            count_batch, slice_text_batches(batches, _COUNTING_SLICE_BYTES)
        )
        if candidates is not None:
            batch_counts = [
                (
                    candidates,
                    sum(
                        (counts for _, counts in batch_counts),
                        np.zeros_like(candidates),
                    ),
                )
            ]
        return (
            pa.record_batch({"feature": features, "texts": counts}).filter(counts > 0)
            for features, counts in batch_counts
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "feature BIGINT, texts BIGINT"
    )
    return partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts"))


def _select_top_features(counts: DataFrame, score_expr: str, limit: int) -> np.ndarray:
    top_features = (
        counts.orderBy(F.expr(score_expr).desc(), "feature")
        .limit(limit)
        .select("feature")
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _select_candidate_features(
    toxic: DataFrame, unlabelled: DataFrame, config: TrainingConfig
) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic examples, by a likelihood-ratio test."""
    toxic_chars, unlabelled_chars = (
        texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
        for texts in (toxic, unlabelled)
    )
    toxic_fraction = toxic_chars / (toxic_chars + unlabelled_chars)
    toxic_counts = save(
        _count_features(toxic).where("texts > 1").toDF("feature", "toxic")
    )
    unlabelled_counts = _count_features(
        unlabelled,
        _select_top_features(toxic_counts, "toxic", config.max_tested_features),
    )
    counts = toxic_counts.join(
        unlabelled_counts.toDF("feature", "other"), "feature"
    ).where(f"toxic > {toxic_fraction}D * (toxic + other)")
    llr_expr = f"toxic * ln(toxic / ({toxic_fraction}D * (toxic + other))) + other * ln(other / ({1 - toxic_fraction}D * (toxic + other)))"
    return _select_top_features(counts, llr_expr, config.max_features)


def _vectorize_examples(texts: DataFrame, features: np.ndarray) -> DataFrame:
    """Materialize each text's active column indices as ``present``."""

    def vectorize_partition(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            columns, offsets = _extract_feature_columns(batch["text"], features)
            yield pa.record_batch(
                {"present": to_list_array(columns.astype(np.int32), offsets)}
            )

    return save(
        texts.select("text").mapInArrow(vectorize_partition, "present ARRAY<INT>")
    )


def _select_informative_columns(
    toxic: TrainingExamples,
    unlabelled: TrainingExamples,
    num_columns: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Select the columns to fit. With thousands of candidates, some always match a few examples by chance."""
    selected = np.zeros(num_columns)

    def compute_llr(min_precision: float) -> np.ndarray:
        uncovered = (
            examples.sum(
                lambda matrix: matrix.totals(matrix.times(selected) == 0, num_columns)
            )
            for examples in (toxic, unlabelled)
        )
        (toxic_hits, toxic_total), (unlabelled_hits, unlabelled_total) = (
            (totals[:-1], max(totals[-1], 1)) for totals in uncovered
        )
        pooled_rate = np.maximum(toxic_hits + unlabelled_hits, 1) / (
            toxic_total + unlabelled_total
        )
        llr = toxic_hits * np.log(
            np.maximum(toxic_hits, 1) / (pooled_rate * toxic_total)
        )
        llr += unlabelled_hits * np.log(
            np.maximum(unlabelled_hits, 1) / (pooled_rate * unlabelled_total)
        )
        meets_precision = (
            prior * toxic_hits / toxic.texts
            >= min_precision * unlabelled_hits / unlabelled.texts
        )
        return np.where(
            (toxic_hits > 1)
            & (toxic_hits > pooled_rate * toxic_total)
            & meets_precision,
            llr,
            0,
        )

    is_high_confidence = compute_llr(min_precision=0.9) >= config.sure_evidence
    while (residual_llr := compute_llr(min_precision=0.5)).max(
        initial=0
    ) > config.new_evidence:
        selected[residual_llr.argmax()] = 1
    return np.flatnonzero(is_high_confidence + selected)


def non_negative_risk(
    toxic: TrainingExamples,
    unlabelled: TrainingExamples,
    prior: float,
    parameters: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under sigmoid loss and the gradient for ``parameters`` (weights, then bias).

    When the estimated risk on clean text is negative, descending the returned gradient raises that estimate instead.
    """

    def sum_scores_and_gradients(matrix: SparseBinaryMatrix) -> np.ndarray:
        scores = _sigmoid(parameters[-1] + matrix.times(parameters))
        return np.append(
            scores @ matrix.texts,
            matrix.totals(scores * (1 - scores), len(parameters) - 1),
        )

    toxic_term = prior * toxic.sum(sum_scores_and_gradients) / toxic.texts
    clean_term = (
        unlabelled.sum(sum_scores_and_gradients) / unlabelled.texts - toxic_term
    )
    risk = prior - toxic_term[0] + max(clean_term[0], 0)
    return risk, (clean_term - toxic_term if clean_term[0] >= 0 else -clean_term)[1:]


def fit_non_negative_pu(
    toxic: TrainingExamples,
    unlabelled: TrainingExamples,
    num_columns: int,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise :func:`non_negative_risk`, using projected Adam."""
    is_weight = np.arange(num_columns + 1) < num_columns
    l1_penalty = is_weight * config.sparsity * prior / toxic.texts
    learning_rates = np.where(is_weight, _LEARNING_RATE, _BIAS_LEARNING_RATE)
    parameters, first_moment, second_moment = np.zeros((3, num_columns + 1))
    parameters[-1] = math.log(prior / max(1 - prior, prior))
    for step in range(1, config.steps + 1):
        gradient = (
            non_negative_risk(toxic, unlabelled, prior, parameters)[1] + l1_penalty
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + 1e-12)
        )
        parameters = np.maximum(
            parameters - learning_rates * direction, np.where(is_weight, 0, -np.inf)
        )
    return parameters[:-1], float(parameters[-1])


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Keep only the lowest ``doc_id`` for each text, so that heavily duplicated texts are not overweighted."""
    keys = save(select_document_texts(docs).select("doc_id", text_key()))
    with_min_id = with_group_aggregates(
        keys, ["text_key"], [F.min("doc_id").alias("least")], spread_by=["doc_id"]
    )
    return exclude_documents(
        select_document_texts(docs), with_min_id.where("NOT doc_id <=> least")
    )


def train_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train with the documents whose ``doc_id`` is in ``toxic_ids`` as positives and all of ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in the corpus. Duplicate texts with different ids count once.
    With no positive examples or a prior of 0, the model scores every text close to 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share, from 0 to 1")
    limit_arrow_batch_size(docs.sparkSession)
    with temporary_tables(docs.sparkSession):
        toxic = sample_texts(docs, config.max_toxic_rows, toxic_ids)
        if not prior or toxic.isEmpty():
            return ToxicityModel(
                np.zeros(0, np.int64), np.zeros((0, len(_DENSITIES))), -math.inf
            )
        unlabelled = _deduplicate_texts(docs)
        features = _select_candidate_features(toxic, unlabelled, config)
        vectorized_dfs = [
            _vectorize_examples(texts, features) for texts in (toxic, unlabelled)
        ]
        num_columns = len(features) * len(_DENSITIES)
        selected_columns = _select_informative_columns(
            *map(TrainingExamples, vectorized_dfs), num_columns, prior, config
        ).tolist()
        filtered_col = F.filter(
            "present", lambda column: column.isin(selected_columns)
        ).alias("present")
        weights, bias = fit_non_negative_pu(
            *(TrainingExamples(df.select(filtered_col)) for df in vectorized_dfs),
            num_columns,
            prior,
            config,
        )
    weights = weights.reshape(-1, len(_DENSITIES))
    return ToxicityModel(
        features[weights.any(axis=1)], weights[weights.any(axis=1)], bias
    )


def train_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Run :func:`train_model` using ``labels`` (``doc_id``, ``toxic``) for a random sample of the corpus.

    Rows with ``toxic`` = 1 are the positive examples. Rows with 0 are used only to estimate the prior, and
    null labels are ignored.
    """
    is_toxic = F.col("toxic").cast("int") == 1
    prior = labels.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    return train_model(docs, labels.where(is_toxic), prior, config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and a ``score`` in [0, 1] for each row, including duplicates and null ids.

    The score depends only on the text. Null or empty texts get the model's lowest score, and empty input
    returns no rows.
    """

    def score_partition(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield batch.drop_columns("text").append_column(
                "score", pa.array(model.score(batch["text"]))
            )

    limit_arrow_batch_size(docs.sparkSession)
    return select_document_texts(docs, text_key()).mapInArrow(
        score_partition, "doc_id BIGINT, text_key BIGINT, score DOUBLE"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, model).where(F.col("score") >= threshold)
    )
