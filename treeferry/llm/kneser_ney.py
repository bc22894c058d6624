"""Score document quality by perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model stores n-gram counts from the trusted text in :mod:`shards <treeferry.llm.gram_shards>`, each containing
all the counts its probabilities depend on. The log probabilities telescope: each n-gram and each context gets one
weight, and a document's log probability is the sum of the weights of those it contains. Scoring therefore reduces
to joining documents with the model's shards and summing the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from treeferry.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    pack,
    release_memory,
    slices,
    slice_text_batches,
    unpack,
)
from treeferry.llm.frames import (
    with_join_hint,
    limit_arrow_batch_size,
    select_document_texts,
    save_with_metrics,
    shuffles_released,
)
from treeferry.llm.gram_shards import (
    END,
    NO_WORD,
    PARCEL_TYPES,
    NgramArray,
    ShardLayout,
    HashLookup,
    to_shard_payloads,
    count_ngrams_by_shard,
    hash_ngrams,
    concat_ngrams,
    numbered,
    opened,
    serialize_shard_payload,
    plan_shard_layout,
    sum_by_ngram,
)
from treeferry.llm.ngrams import rows_to_record_batch, join_shards
from treeferry.storage import (
    new_folder_path,
    save,
    get_shuffle_partitions,
    temporary_tables,
)

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are quantized to integer multiples of this many nats, so sums do not depend on evaluation order.
_WEIGHT_UNIT = 2.0**-20
# Limit each join group to the n-grams of this much text, regardless of corpus size.
_TEXT_BYTES_PER_JOIN = 32 << 20
# Score a large corpus in a few batches so that only a fraction of its n-grams is on disk at a time.
_LEAST_TEXT_BYTES_PER_BATCH = 128 << 20
_MOST_BATCHES = 4
_TOKENS_PER_LOOKUP = 100_000
# Only counts below this value are used to estimate discounts.
_LARGE_COUNT = 5
_QUANTILE_STEPS_PER_NAT = 1000

_DOCUMENT_SCHEMA = "doc_id BIGINT, lang STRING, n_tokens BIGINT"
_POSTING_TYPES = {
    "block": pa.int64(),
    "block_rows": pa.int32(),
    **PARCEL_TYPES,
    "documents": pa.list_(
        pa.struct({"doc_id": pa.int64(), "lang": pa.string(), "n_tokens": pa.int64()})
    ),
}
_WORD, _PAIR, _TALLY = range(3)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters: three ``discounts`` per order, the total unigram count and the unknown-word probability.

    Bigrams that start with a salted (high-frequency) word span several shards, so ``spread_contexts`` has a column
    per salted word: its id, the sum of its bigram counts, and the number of its bigrams with count 1, 2 and 3+.
    """

    discounts: tuple[tuple[float, ...], ...]
    word_total: int
    unknown: float
    spread_contexts: np.ndarray

    def word_terms(self, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the discounted probabilities for these unigram counts and the backoff term they all share."""
        return (
            counts - np.array(self.discounts[0])[np.minimum(counts, 3) - 1]
        ) / self.word_total, self.unknown


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained, sharded Kneser-Ney language model.

    ``counts`` holds each shard's payloads: its highest-order n-grams, the salted bigrams it needs, and its unigrams.
    Scoring also adds ``unknown_log_probability`` per token and ``end_weight`` per document.
    """

    order: int
    layout: ShardLayout
    counts: DataFrame
    smoothing: SmoothingParams
    end_weight: int

    @property
    def unknown_log_probability(self) -> float:
        return math.log(self.smoothing.unknown)


def _compute_adjusted_counts(top_ngrams: NgramArray) -> dict[int, NgramArray]:
    """Return a shard's adjusted counts for bigrams and above, keyed by n-gram length.

    Highest-order n-grams and those at the start of a document keep their raw counts. All others use
    continuation counts: the number of distinct words that precede them.
    """
    ngrams, ngrams_by_length = top_ngrams, {}
    for length in range(len(top_ngrams.words), 2, -1):
        is_unpadded = ngrams.words[0] != NO_WORD
        ngrams_by_length[length] = ngrams.where(is_unpadded)
        ngrams = sum_by_ngram(
            NgramArray(ngrams.words[1:], np.where(is_unpadded, 1, ngrams.values))
        )
    return ngrams_by_length | {2: ngrams}


def _compute_partial_counts(
    order: int, layout: ShardLayout, shards: Batches
) -> Batches:
    """Yield each shard's partial aggregates: unigram counts, salted bigram counts and counts of counts.

    A word that the shard needs but does not contribute to gets a count of 0. In ``_TALLY`` rows, ``first`` is the
    n-gram length and ``last`` is the count value. ``home`` (the owning shard) is set only for bigram rows.
    """

    def to_record_batch(shard: int, kind: int, ngrams: NgramArray) -> pa.RecordBatch:
        word_ids = ngrams.words.view(np.int64)
        ones = np.ones(len(ngrams.values), np.int32)
        home_shards = (
            layout.shard_of(ngrams.words).astype(np.int32)
            if kind == _PAIR
            else pa.nulls(len(ones), pa.int32())
        )
        columns = [
            ones * shard,
            home_shards,
            ones * kind,
            word_ids[0] * (kind != _WORD),
            word_ids[-1],
            ngrams.values,
        ]
        return pa.record_batch(
            columns, ["shard", "home", "kind", "first", "last", "count"]
        )

    for row in (row for batch in shards for row in batch.to_pylist()):
        ngrams_by_length = _compute_adjusted_counts(opened(row))
        is_salted = layout.spread_of(ngrams_by_length[2].words[0]) > 1
        yield to_record_batch(row["shard"], _PAIR, ngrams_by_length[2].where(is_salted))
        bigrams = ngrams_by_length[2] = ngrams_by_length[2].where(~is_salted)
        suffixes = NgramArray(
            bigrams.words[1:],
            bigrams.values if order == 1 else np.ones_like(bigrams.values),
        )
        yield to_record_batch(
            row["shard"],
            _WORD,
            sum_by_ngram(
                concat_ngrams(
                    [suffixes, NgramArray(bigrams.words[:1], 0 * bigrams.values)], 1
                )
            ),
        )
        for length, ngrams in ngrams_by_length.items():
            histogram = np.bincount(
                np.minimum(ngrams.values, _LARGE_COUNT), minlength=1
            )
            histogram_keys = np.array(
                [[length] * len(histogram), range(len(histogram))], np.uint64
            )
            yield to_record_batch(
                row["shard"], _TALLY, NgramArray(histogram_keys, histogram)
            )
    release_memory()


def estimate_discounts(count_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one n-gram order from the number of n-grams with each count from 1 to 4."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _estimate_smoothing_params(
    order: int, histograms: DataFrame, unigrams: DataFrame, bigrams: DataFrame
) -> SmoothingParams:
    count_of_counts = [Counter() for _ in range(order)]
    for length, count, num_ngrams in (
        histograms.groupBy("first", "last").sum("count").collect()
    ):
        if length <= order:
            count_of_counts[length - 1][count] = num_ngrams
    discounts = tuple(map(estimate_discounts, count_of_counts))
    total = unigrams.agg(F.sum("count")).first()[0] or 0
    discount_mass = math.fsum(
        discounts[0][min(count, 3) - 1] * num_ngrams
        for count, num_ngrams in count_of_counts[0].items()
    )
    unknown_prob = (
        1 / (1 + count_of_counts[0].total()) * (discount_mass / total if total else 1)
    )
    bucket_counts = (
        F.expr(f"count_if(least(count, 3) = {count})") for count in (1, 2, 3)
    )
    contexts = bigrams.groupBy("first").agg(F.sum("count"), *bucket_counts).collect()
    return SmoothingParams(
        discounts, total, unknown_prob, np.array(contexts, np.int64).reshape(-1, 5).T
    )


def _quantize_weights(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats / _WEIGHT_UNIT).astype(np.int64)


def train_model(trusted_docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Fit a model to the distinct texts in ``trusted_docs``. Its tables persist until the application ends."""
    spark = trusted_docs.sparkSession
    texts = select_document_texts(trusted_docs).select("text")
    limit_arrow_batch_size(spark)
    model_dir = new_folder_path(spark, "kneser-ney")
    total_count = F.expr("sum(count) AS count")
    with temporary_tables(spark), shuffles_released(spark):
        layout = plan_shard_layout(texts, max(order, 2))
        top_ngrams = save(
            count_ngrams_by_shard(texts.distinct(), layout), f"{model_dir}/longest"
        )
        schema = (
            "shard INT, home INT, kind INT, first BIGINT, last BIGINT, count BIGINT"
        )
        partial_counts = save(
            top_ngrams.mapInArrow(
                partial(_compute_partial_counts, order, layout), schema
            )
        )
        partial_unigrams, partial_bigrams, histograms = (
            partial_counts.where(F.col("kind") == kind).drop("kind")
            for kind in (_WORD, _PAIR, _TALLY)
        )
        # A bigram has one row per shard that contains it. Replicate its total to those shards and its home shard.
        bigram_window = Window.partitionBy("first", "last")
        window_aggs = {
            "count": F.sum("count").over(bigram_window),
            "lowest_shard": F.min("shard").over(bigram_window),
        }
        bigram_totals = save(partial_bigrams.withColumns(window_aggs))
        bigrams = bigram_totals.where("shard = lowest_shard").withColumn(
            "shard", F.col("home")
        )
        suffix_counts = partial_unigrams.select("last", "count").union(
            bigrams.selectExpr("last", "1L")
        )
        unigrams = save(
            suffix_counts.groupBy("last").agg(total_count).where("count > 0")
        )

        salted_word_shards = spark.createDataFrame(
            layout.spread_words(), "first BIGINT, shard INT"
        )
        bigram_replicas = bigrams.union(bigram_totals.where("shard <> home"))
        required_words = partial_unigrams.select("shard", "last").union(
            bigram_replicas.select("shard", "last")
        )
        required_words = (
            required_words.union(salted_word_shards.select("shard", "first"))
            .repartition("last")
            .distinct()
        )
        lower_ngrams = to_shard_payloads(bigram_replicas, "first", "last").union(
            to_shard_payloads(required_words.join(unigrams, "last"), "last")
        )
        lower_ngrams = save(lower_ngrams, f"{model_dir}/shorter")

        for length, ngrams in ((1, unigrams), (2, bigrams)):
            histogram_rows = ngrams.selectExpr(
                f"{length}L AS first",
                f"least(count, {_LARGE_COUNT}) AS last",
                "1L AS count",
            )
            histograms = histograms.select(*histogram_rows.columns).union(
                histogram_rows
            )
        smoothing = _estimate_smoothing_params(order, histograms, unigrams, bigrams)
        end_counts = np.array(
            [row["count"] for row in unigrams.where(F.col("last") == END).collect()],
            np.int64,
        )
    discounted_probs, backoff_prob = smoothing.word_terms(end_counts)
    end_weight = int(
        _quantize_weights(np.log(1 + discounted_probs / backoff_prob)).sum()
    )
    return KneserNeyModel(
        order, layout, top_ngrams.union(lower_ngrams), smoothing, end_weight
    )


def _build_shard_weight_tables(
    order: int, layout: ShardLayout, smoothing: SmoothingParams, shard: pa.Table
) -> Iterator[tuple[slice, HashLookup]]:
    """Yield a shard's weight lookup tables, each with the slice of a token's n-gram to use as the lookup key."""
    rows = shard.to_pylist()

    def load_ngrams(width: int) -> NgramArray:
        return concat_ngrams(
            (opened(row) for row in rows if row["width"] == width), width
        )

    ngrams_by_length = _compute_adjusted_counts(load_ngrams(layout.width))
    unigrams = load_ngrams(1)
    if layout.width > 2:
        ngrams_by_length[2] = concat_ngrams(
            [
                ngrams_by_length[2].where(
                    layout.spread_of(ngrams_by_length[2].words[0]) == 1
                ),
                load_ngrams(2),
            ],
            2,
        )
    keys, (discounted_probs, backoff_probs) = hash_ngrams(
        unigrams.words
    ), smoothing.word_terms(unigrams.values)
    # A word's unigram weight is applied at the next token, because that token is routed to this word's shard.
    yield slice(-2, -1), HashLookup(
        keys, _quantize_weights(np.log(1 + discounted_probs / backoff_probs))
    )
    for length in range(2, order + 1):
        ngrams = ngrams_by_length.pop(length)
        lower_order_probs = HashLookup(keys, discounted_probs + backoff_probs).get(
            hash_ngrams(ngrams.words[1:])
        )
        salted_stats = (
            smoothing.spread_contexts
            if length == 2
            else smoothing.spread_contexts[:, :0]
        )
        contexts, context_idx = numbered(
            np.append(
                hash_ngrams(ngrams.words[:-1]),
                hash_ngrams(salted_stats[:1].astype(np.uint64)),
            )
        )
        context_idx, salted_idx = np.split(context_idx, [len(ngrams.values)])
        discounts, buckets = (
            np.array(smoothing.discounts[length - 1]),
            np.minimum(ngrams.values, 3) - 1,
        )
        totals = np.bincount(context_idx, ngrams.values, len(contexts))
        discount_mass = sum(
            discount * np.bincount(context_idx, buckets == bucket, len(contexts))
            for bucket, discount in enumerate(discounts)
        )
        totals[salted_idx], discount_mass[salted_idx] = salted_stats[1], sum(
            discounts[:, None] * salted_stats[2:]
        )
        backoffs = discount_mass / totals
        keys = hash_ngrams(ngrams.words)
        discounted_probs = (ngrams.values - discounts[buckets]) / totals[context_idx]
        backoff_probs = backoffs[context_idx] * lower_order_probs
        del (
            ngrams,
            lower_order_probs,
            context_idx,
            salted_idx,
            buckets,
            totals,
            discount_mass,
        )
        # A context's backoff weight applies to the next word, unless the weight of the full n-gram cancels it out.
        yield slice(-length, -1), HashLookup(
            contexts, _quantize_weights(np.log(backoffs))
        )
        yield slice(-length, None), HashLookup(
            keys, _quantize_weights(np.log(1 + discounted_probs / backoff_probs))
        )


def _build_postings(
    block_id: int, batch: pa.RecordBatch, layout: ShardLayout
) -> pa.RecordBatch:
    """Build a block's ``_POSTING_TYPES`` rows: each shard's token n-grams with delta-encoded document indices.

    One extra row, under the sentinel shard -1, holds the document metadata.
    """
    words, offsets = layout.words_of(batch["text"])
    shard_rows = [
        (
            block_id,
            len(batch),
            *serialize_shard_payload(
                shard, NgramArray(ngrams.words, np.diff(ngrams.values, prepend=0))
            ),
            None,
        )
        for shard, ngrams in layout.dealt(
            layout.with_pairs(NgramArray(words, get_parent_indices(offsets)))
        )
    ]
    doc_metadata = (
        batch.drop_columns("text")
        .append_column("n_tokens", pa.array(np.diff(offsets)))
        .to_pylist()
    )
    metadata_row = (
        block_id,
        len(batch),
        *serialize_shard_payload(-1, concat_ngrams([], layout.width)),
        doc_metadata,
    )
    return rows_to_record_batch([*shard_rows, metadata_row], **_POSTING_TYPES)


def _compute_partial_sums(
    order: int,
    layout: ShardLayout,
    smoothing: SmoothingParams,
    postings: pa.Table,
    shard: pa.Table,
) -> pa.Table:
    """Join postings with one shard and return the per-document weight sums for each block."""
    tables = (
        list(_build_shard_weight_tables(order, layout, smoothing, shard))
        if len(postings)
        else []
    )
    sums = []
    for batch in postings.drop_columns("documents").combine_chunks().to_batches():
        for chunk in slices(batch, batch["size"].to_numpy(), _TOKENS_PER_LOOKUP):
            tokens = concat_ngrams(map(opened, chunk.to_pylist()), layout.width)
            weights = np.zeros(len(tokens.values), np.int64)
            is_local_bigram = ~layout.is_pair_elsewhere(tokens.words)
            bigrams = tokens.words[-2:].compress(is_local_bigram, axis=1)
            weights[is_local_bigram] = sum(
                table.get(hash_ngrams(bigrams[span]))
                for span, table in tables
                if span.start == -2
            )
            weights += sum(
                table.get(hash_ngrams(tokens.words[span]))
                for span, table in tables
                if span.start < -2
            )
            offsets = lengths_to_offsets(chunk["size"].to_numpy())
            for block_rows, start, stop in zip(
                chunk["block_rows"].to_pylist(), offsets, offsets[1:]
            ):
                totals = np.zeros(block_rows, np.int64)
                np.add.at(
                    totals, np.cumsum(tokens.values[start:stop]), weights[start:stop]
                )
                sums.append(pack(totals))
    tables.clear()
    release_memory()
    return postings.select(["block", "documents"]).append_column(
        "sums", pa.array(sums, pa.binary())
    )


def _merge_partial_sums(parts: pa.Table) -> pa.Table:
    documents = pa.Table.from_struct_array(parts["documents"].drop_null()[0].values)
    return documents.append_column(
        "weight", pa.array(sum(map(unpack, parts["sums"].to_pylist())).view(np.int64))
    )


def _compute_document_weights(
    texts: DataFrame, text_bytes: float, model: KneserNeyModel
) -> DataFrame:
    layout = model.layout

    def generate_postings(batches: Batches) -> Batches:
        for block_index, batch in enumerate(slice_text_batches(batches)):
            yield _build_postings(
                TaskContext.get().partitionId() << 32 | block_index, batch, layout
            )

    # Sort within partitions so that a retried task produces the same blocks.
    texts = texts.sortWithinPartitions("doc_id", "lang", "text")
    postings = texts.mapInArrow(
        generate_postings, from_arrow_schema(pa.schema(_POSTING_TYPES))
    )
    groups_per_shard = math.ceil(
        max(
            get_shuffle_partitions(texts.sparkSession),
            text_bytes / _TEXT_BYTES_PER_JOIN,
        )
        / layout.shards
    )
    score_shard = partial(_compute_partial_sums, model.order, layout, model.smoothing)
    schema = f"block BIGINT, documents ARRAY<STRUCT<{_DOCUMENT_SCHEMA}>>, sums BINARY"
    partial_sums = join_shards(
        postings,
        model.counts,
        groups_per_shard,
        lambda shard_postings, shard: score_shard(shard_postings, shard),
        schema,
    )
    return partial_sums.groupBy("block").applyInArrow(
        _merge_partial_sums, f"{_DOCUMENT_SCHEMA}, weight BIGINT"
    )


def score_perplexity(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_tokens`` and ``perplexity`` per input row, including duplicates and null ids.

    The end-of-document marker counts as a token, so null and empty texts also get a perplexity.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs, F.col("lang").cast("string"))
    limit_arrow_batch_size(spark)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_batches = min(1 + text_bytes // _LEAST_TEXT_BYTES_PER_BATCH, _MOST_BATCHES)
    batch_id = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(num_batches))
    with shuffles_released(spark):
        batch_weights = [
            save(
                _compute_document_weights(
                    texts.where(batch_id == n), text_bytes / num_batches, model
                )
            )
            for n in range(num_batches)
        ]
    weight = F.col("weight") + model.end_weight
    log_probability = (
        weight * _WEIGHT_UNIT / F.col("n_tokens") + model.unknown_log_probability
    )
    doc_weights = reduce(lambda acc, df: acc.union(df), batch_weights)
    return doc_weights.select(
        "doc_id", "lang", "n_tokens", F.exp(-log_probability).alias("perplexity")
    )


def flag_by_quantile(scored_docs: DataFrame, keep_share: float = 0.9) -> DataFrame:
    """Add ``threshold``, the per-language ``keep_share`` quantile of perplexity, and a boolean ``kept`` column.

    Quantiles are computed from a histogram of all rows with 0.1% bins, and rows tied with the threshold
    are kept. Rows with a null language form their own group.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be in (0, 1]")
    binned_docs = scored_docs.withColumn(
        "step", F.ceil(F.ln("perplexity") * _QUANTILE_STEPS_PER_NAT)
    )
    language_window = Window.partitionBy("language")
    cumulative_share = F.sum("count").over(language_window.orderBy("step")) / F.sum(
        "count"
    ).over(language_window)
    thresholds = save_with_metrics(
        binned_docs.groupBy(F.col("lang").alias("language"), "step")
        .count()
        .withColumn("share", cumulative_share)
        .where(F.col("share") >= keep_share)
        .groupBy("language")
        .agg(F.expr("min(step) AS last_step"))
    )
    return binned_docs.join(
        with_join_hint(thresholds), F.expr("lang <=> language")
    ).select(
        *scored_docs.columns,
        F.exp(F.col("last_step") / _QUANTILE_STEPS_PER_NAT).alias("threshold"),
        F.expr("step <= last_step AS kept"),
    )


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, keep_share: float = 0.9, order: int = 3
) -> DataFrame:
    """Train on the documents whose ``doc_id`` is in ``trusted_ids``, then score and flag all of ``docs``.

    ``docs`` must also have a ``lang`` column. With no trusted text, every perplexity is 1 and every row is kept.
    Empty input returns no rows.
    """
    spark = docs.sparkSession
    with shuffles_released(spark):
        distinct_ids = with_join_hint(
            save_with_metrics(trusted_ids.select("doc_id").distinct())
        )
        model = train_model(
            select_document_texts(docs).join(distinct_ids, "doc_id", "left_semi"), order
        )
        return flag_by_quantile(score_perplexity(docs, model), keep_share)
