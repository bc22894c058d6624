"""Near-duplicate detection with weighted MinHash: TF-IDF shingles, consistent weighted sampling, LSH, exact verification.

Identical texts are deduplicated first. Texts that match in an LSH band share a bucket. A task computes exact
similarities within a bucket and emits only a spanning forest, never all pairs. Oversized buckets are split into
tiles. Each tile is compared together with the bucket's most central text (its leader), which resolves a cluster
of duplicates in linear time. Texts with too much unique weight to match anything, such as pages that share only
boilerplate, are also pruned in linear time. Only the remaining texts are compared across tiles, so bucket sizes
are never capped and no connectivity is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeferry.llm import weighted_minhash as minhash
from treeferry.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    to_list_array,
    get_list_offsets,
    lengths_to_offsets,
    release_memory,
    slices,
    take_runs,
    slice_text_batches,
)
from treeferry.llm.components import find_connected_components
from treeferry.llm.count_tables import estimate_num_shards
from treeferry.llm.frames import (
    with_join_hint,
    select_document_texts,
    join_documents,
    save_with_metrics,
    shuffles_released,
    text_key,
    exclude_documents,
)
from treeferry.llm.rarity import (
    MAX_BROADCAST_SHINGLES,
    resolve_idf_weights,
    compute_idf_weights,
)
from treeferry.llm.unshared import compute_unshared_weights
from treeferry.operators.skew import with_group_aggregates
from treeferry.storage import (
    SizedDataFrame,
    checkpoint_subsets,
    new_folder_path,
    save,
    get_shuffle_partitions,
    temporary_tables,
)

# Keep slices small: sampling and verification hold a few dozen numbers in memory per shingle.
_SLICE_BYTES = 2 << 20
_SHINGLES_PER_TILE = 250_000
_FLOAT_TOLERANCE = 1e-9
_TEXT_KEY_COLUMNS = ["doc_id", "text_key"]
_SKETCH_SCHEMA = "doc_id BIGINT, text_key BIGINT, shingles BIGINT, weight DOUBLE, buckets ARRAY<BIGINT>"
_VERIFICATION_SCHEMA = (
    "bucket BIGINT, doc_id BIGINT, text_key BIGINT, low BIGINT, settled BOOLEAN"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are near duplicates if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    A shingle of ``width`` words has weight (1 + ln tf) * (1 + ln(N / df)), using exact counts over all
    documents. The df is floored at ``rare_share`` * N. Without this floor, the shingles that distinguish
    a cluster's members would far outweigh the ones they share, and large clusters would split.
    A ``rare_share`` of 0 gives plain TF-IDF, at any corpus size.
    With the default bands, a pair at the threshold shares a bucket 99.8% of the time.
    ``tile_size`` and ``max_shared_shingles`` affect only how the work is partitioned, not the result.
    """

    threshold: float = 0.8
    width: int = 5
    bands: int = 20
    samples_per_band: int = 6
    rare_share: float = 0.005
    tile_size: int = 256
    max_shared_shingles: int = MAX_BROADCAST_SHINGLES

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.bands, self.samples_per_band, self.tile_size) < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and all sizes positive")


def _compute_sketches(
    texts: DataFrame, idf_broadcast: Broadcast, config: SimilarityConfig
) -> DataFrame:
    """Compute each row's ``shingles`` count, total ``weight`` and LSH ``buckets``. Texts without words get no buckets."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            shingles = minhash.extract_shingles(batch["text"], config.width)
            weights = minhash.term_weight(shingles.times) * resolve_idf_weights(
                idf_broadcast, batch["common"]
            ).of(shingles.key)
            num_samples = config.bands * config.samples_per_band
            band_keys = minhash.band_keys(
                minhash.compute_signatures(shingles, weights, len(batch), num_samples),
                config.bands,
            )
            counts = np.bincount(shingles.text, shingles.times, len(batch)).astype(
                np.int64
            )
            buckets = to_list_array(
                band_keys[counts > 0].ravel(),
                lengths_to_offsets((counts > 0) * config.bands),
            )
            totals = {
                "shingles": counts,
                "weight": np.bincount(shingles.text, weights, len(batch)).astype(float),
            }
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _TEXT_KEY_COLUMNS},
                    **totals,
                    "buckets": buckets,
                }
            )

    return texts.select("doc_id", text_key(), "text", "common").mapInArrow(
        sketch_batches, _SKETCH_SCHEMA
    )


def _tile_count(config: SimilarityConfig, condition: str = "true") -> Column:
    """Return an aggregate for the number of tiles needed by rows matching ``condition``, from row and shingle counts."""
    num_rows = F.expr(f"count_if({condition})")
    num_shingles = F.expr(f"sum(if({condition}, shingles, 0))")
    return F.ceil(
        F.least(
            F.greatest(num_rows / config.tile_size, num_shingles / _SHINGLES_PER_TILE),
            num_rows,
        )
    ).cast("int")


def _tile_index(tile_count_col: str) -> Column:
    return F.expr(
        f"CAST(pmod(xxhash64(bucket, doc_id, text_key), greatest({tile_count_col}, 1)) AS INT)"
    )


def _get_bucket_members(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the distinct texts and ``tiles`` count of each bucket that has more than one text.

    Buckets with identical members are deduplicated.
    """
    members = save(
        sketches.where("doc_id IS NOT NULL")
        .groupBy("text_key", "shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.min("weight").alias("weight"))
    ).select(
        *_TEXT_KEY_COLUMNS, "shingles", "weight", F.explode("buckets").alias("bucket")
    )
    candidate_buckets = save_with_metrics(
        members.groupBy("bucket")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("bit_xor(xxhash64(doc_id, text_key)) AS roster"),
            _tile_count(config).alias("tiles"),
        )
        .where("size > 1")
        .groupBy("roster", "size", "tiles")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "tiles")
    )
    return save(members.join(with_join_hint(candidate_buckets), "bucket"))


def _build_initial_cells(members: DataFrame) -> DataFrame:
    """Build one comparison group (``cell``) per tile.

    Each tile of an oversized bucket also gets the bucket's leader: the member that is in the most oversized buckets.
    """
    centrality = F.count("*").over(Window.partitionBy(*_TEXT_KEY_COLUMNS))
    leaders = (
        members.where("tiles > 1")
        .withColumn("centrality", centrality)
        .groupBy("bucket", "tiles")
        .agg(F.expr("min(struct(-centrality, doc_id, text_key)) AS leader"))
        .selectExpr(
            "bucket",
            "explode(sequence(0L, tiles - 1)) AS cell",
            "leader.doc_id",
            "leader.text_key",
            "true",
        )
    )
    cells = members.select(
        "bucket",
        _tile_index("tiles").cast("long").alias("cell"),
        *_TEXT_KEY_COLUMNS,
        F.lit(False).alias("leads"),
    )
    return cells.union(leaders)


def _prune_by_overlap_bound(
    oversized: DataFrame,
    texts: DataFrame,
    idf_broadcast: Broadcast,
    config: SimilarityConfig,
) -> DataFrame:
    """Keep the members of oversized buckets that share enough weight with other texts to reach the threshold.

    At threshold t, two texts must overlap by at least t / (1 + t) of their combined weight. Neither can weigh
    less than t times the other, or less than the bucket's minimum weight.
    """
    members = save_with_metrics(
        oversized.select(*_TEXT_KEY_COLUMNS, "shingles").distinct()
    )
    num_shards = estimate_num_shards(
        texts.sparkSession, members.frame.agg(F.sum("shingles")).first()[0]
    )
    member_texts = save(
        join_documents(texts, members, "left_semi").select(
            "doc_id", text_key(), "text", "common"
        )
    )
    unshared_weights = compute_unshared_weights(
        member_texts, idf_broadcast, config.width, num_shards
    )
    min_weights = save_with_metrics(
        oversized.groupBy("bucket").agg(F.min("weight").alias("lightest"))
    )
    min_match_weight = F.greatest("lightest", F.col("weight") * config.threshold)
    min_overlap = (
        (F.col("weight") + min_match_weight) * config.threshold / (1 + config.threshold)
    )
    return save(
        oversized.join(with_join_hint(min_weights), "bucket")
        .join(unshared_weights, _TEXT_KEY_COLUMNS)
        .where(
            F.col("weight") - F.col("unshared")
            >= min_overlap * (1 - 2 * _FLOAT_TOLERANCE)
        )
    )


def _build_remaining_cells(oversized: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one cell for each pair of tiles in a bucket where at least one tile is not ``settled`` (connected to the leader)."""
    tile_aggs = _tile_count(config, "NOT settled").alias("loose_tiles"), _tile_count(
        config, "settled"
    ).alias("settled_tiles")
    tile_counts = save_with_metrics(
        oversized.groupBy("bucket").agg(*tile_aggs).where("loose_tiles > 0")
    )
    tile = F.when(
        F.col("settled"), F.col("loose_tiles") + _tile_index("settled_tiles")
    ).otherwise(_tile_index("loose_tiles"))
    return (
        oversized.join(with_join_hint(tile_counts), "bucket")
        .withColumn("tile", tile)
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, loose_tiles + if(settled, 0, settled_tiles) - 1))"
            ),
        )
        .withColumn(
            "cell",
            F.expr(
                "shiftleft(CAST(least(tile, other) AS BIGINT), 32) + greatest(tile, other)"
            ),
        )
        .selectExpr("bucket", "cell", *_TEXT_KEY_COLUMNS, "false AS leads")
    )


def _verify_cell_batch(
    cells: pa.RecordBatch, idf_broadcast: Broadcast, config: SimilarityConfig
) -> pa.RecordBatch:
    """Find the connected components within each cell using exact similarities.

    For each member, ``low`` is its component's minimum id and ``settled`` is whether that component contains the leader.
    """
    members = cells["members"].flatten()
    cell_offsets = get_list_offsets(cells["members"])
    encoded = members.field("text").dictionary_encode()
    idf_weights = resolve_idf_weights(idf_broadcast, members.field("common"))
    text_idx, elements, weights = minhash.occurrences(
        minhash.extract_shingles(encoded.dictionary, config.width), idf_weights
    )
    text_offsets = np.searchsorted(text_idx, np.arange(len(encoded.dictionary) + 1))
    codes = encoded.indices.to_numpy()
    entries, member_offsets = take_runs(np.arange(len(text_idx)), text_offsets, codes)
    member_idx = np.repeat(np.arange(len(codes)), np.diff(member_offsets))
    roots = np.empty(len(codes), np.int64)
    for start, stop in zip(cell_offsets, cell_offsets[1:]):
        span = slice(member_offsets[start], member_offsets[stop])
        scores = minhash.pairwise_similarities(
            member_idx[span] - start,
            elements[entries[span]],
            weights[entries[span]],
            stop - start,
        )
        roots[start:stop] = start + minhash.label_connected_components(
            scores >= config.threshold - _FLOAT_TOLERANCE
        )
    is_leader = members.field("leads").to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "bucket": np.repeat(cells["bucket"].to_numpy(), np.diff(cell_offsets)),
            "doc_id": members.field("doc_id"),
            "text_key": members.field("text_key"),
            "low": members.field("doc_id").take(roots),
            "settled": np.isin(roots, roots[is_leader]),
        }
    )


def _verify_candidates(
    cells: DataFrame,
    texts: DataFrame,
    idf_broadcast: Broadcast,
    config: SimilarityConfig,
) -> DataFrame:
    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            member_bytes = (
                pc.binary_length(batch["members"].flatten().field("text")).to_numpy()
                + ROW_OVERHEAD_BYTES
            )
            for chunk in slices(
                batch,
                np.diff(
                    lengths_to_offsets(member_bytes)[get_list_offsets(batch["members"])]
                ),
                _SLICE_BYTES,
            ):
                yield _verify_cell_batch(chunk, idf_broadcast, config)
        release_memory()

    # Collect each text's cells first, so the text is joined only once and then shuffled once per cell.
    cell_lists = save_with_metrics(
        cells.groupBy(*_TEXT_KEY_COLUMNS).agg(
            F.expr("collect_list(struct(bucket, cell, leads)) AS cells")
        )
    )
    cell_texts = join_documents(texts, cell_lists, "inner").selectExpr(
        *_TEXT_KEY_COLUMNS, "text", "common", "inline(cells)"
    )
    grouped_cells = (
        cell_texts.repartition(
            get_shuffle_partitions(texts.sparkSession), "bucket", "cell"
        )
        .groupBy("bucket", "cell")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(doc_id, text_key, leads, text, common))) AS members"
            )
        )
    )
    return save(
        grouped_cells.select("bucket", "members").mapInArrow(
            verify_batches, _VERIFICATION_SCHEMA
        )
    )


def _find_duplicate_edges(
    sketches: DataFrame,
    texts: DataFrame,
    idf_broadcast: Broadcast,
    config: SimilarityConfig,
) -> DataFrame:
    members = _get_bucket_members(sketches, config)
    candidate_keys = save_with_metrics(members.select(*_TEXT_KEY_COLUMNS).distinct())
    candidates = save(join_documents(texts, candidate_keys, "left_semi").distinct())
    verified = _verify_candidates(
        _build_initial_cells(members), candidates, idf_broadcast, config
    )
    settled_flags = verified.groupBy("bucket", *_TEXT_KEY_COLUMNS).agg(
        F.bool_or("settled").alias("settled")
    )
    oversized = checkpoint_subsets(
        members.where("tiles > 1").join(settled_flags, ["bucket", *_TEXT_KEY_COLUMNS]),
        as_table=True,
        all="true",
        loose="NOT settled",
    )
    if oversized["loose"].rows:
        cells = _build_remaining_cells(
            _prune_by_overlap_bound(
                oversized["all"].frame, candidates, idf_broadcast, config
            ),
            config,
        )
        verified = verified.union(
            _verify_candidates(cells, candidates, idf_broadcast, config)
        )
    return verified.where("doc_id > low").selectExpr("doc_id AS high", "low")


def _assign_class_ids(sketches: DataFrame, roots: SizedDataFrame) -> DataFrame:
    """Set each row's ``class_id`` to the component root of the minimum ``doc_id`` among rows with identical text."""
    keyed_rows = sketches.select(
        *_TEXT_KEY_COLUMNS, F.xxhash64("buckets").alias("sketch")
    )
    return with_group_aggregates(
        keyed_rows,
        ["text_key", "sketch"],
        [F.min("doc_id").alias("node")],
        spread_by=["doc_id"],
        refine=lambda groups: groups.join(with_join_hint(roots), "node", "left"),
    ).selectExpr(
        "doc_id",
        "coalesce(root, node) AS class_id",
        "doc_id <=> coalesce(root, node) AS kept",
        "text_key",
    )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id``, ``kept`` and ``text_key`` for each input row.

    A class is a connected component of the near-duplicate graph. Its id is its minimum ``doc_id``, and that
    document is kept. Case and punctuation are ignored. A text without words, such as a null or empty one,
    is grouped only with identical texts. Rows with the same id count as one document, so they are kept or
    dropped together. A row with a null id takes the class of an identical text with a non-null id, if any;
    otherwise it is kept with a null class. Empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_document_texts(docs)
    with temporary_tables(spark), shuffles_released(spark):
        texts, idf_broadcast = compute_idf_weights(
            texts, config.width, config.rare_share, config.max_shared_shingles
        )
        sketches = save(_compute_sketches(texts, idf_broadcast, config))
        roots = find_connected_components(
            _find_duplicate_edges(sketches, texts, idf_broadcast, config)
        )
        return save(
            _assign_class_ids(sketches, roots),
            new_folder_path(spark, "near-duplicates", lasting=True),
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one document per class from :func:`near_duplicate_classes`, preserving all columns."""
    return exclude_documents(
        docs, near_duplicate_classes(docs, config).where("NOT kept")
    )
