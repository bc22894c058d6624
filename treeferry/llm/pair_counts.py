"""Token id pair counts, stored as dense vectors indexed by a minimal perfect hash of the distinct pairs.

Pairs are sharded by their second id. One task builds each shard's hash, tasks fill vectors from their partial counts,
and the vectors are summed by tree aggregation. A frequent pair is just one element per vector, so it is never a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeferry.llm.arrays import to_list_array
from treeferry.llm.perfect_hash import PerfectHash
from treeferry.storage import SizedDataFrame, save, get_shuffle_partitions

_ID_BITS = 32
_SECOND_ID_MASK = (1 << _ID_BITS) - 1
_HASH_SCHEMA = (
    "shard INT, level_words ARRAY<BIGINT>, bitmap ARRAY<BIGINT>, keys ARRAY<BIGINT>"
)
_VECTOR_SCHEMA = "shard INT, lane INT, counts ARRAY<BIGINT>"
_ROWS_PER_LANE = 2_000_000
_VECTORS_PER_SUM = 8

PAIRS_PER_SHARD = 500_000
# Each pair stores a key, a count, a flag and under four bits of perfect hash overhead.
BYTES_PER_PAIR = 18


def pack_pair_keys(first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
    return first_ids.astype(np.int64) << _ID_BITS | second_ids


def _shard_index(num_shards: int) -> Column:
    return F.expr(f"CAST((pair & {_SECOND_ID_MASK}) % {num_shards} AS INT)")


def _get_vector(row: pa.Table, name: str) -> np.ndarray:
    return row[name][0].values.to_numpy(zero_copy_only=False)


def _with_vectors(row: pa.Table, **vectors: np.ndarray) -> pa.Table:
    for name, vector in vectors.items():
        row = row.append_column(name, to_list_array(vector, np.array([0, len(vector)])))
    return row


def _lookup_slots(shard: pa.Table, pairs: np.ndarray) -> np.ndarray:
    return PerfectHash(
        *(_get_vector(shard, name) for name in PerfectHash._fields)
    ).slots(pairs)


def lookup_pair_counts(
    shard_table: pa.Table, num_shards: int, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's count in ``shard_table`` (0 if absent) and whether it is the maximum for its second id."""
    counts = np.zeros(len(pairs), np.int64)
    is_best = np.zeros(len(pairs), bool)
    shard_ids = (pairs & _SECOND_ID_MASK) % num_shards
    for row_idx, shard_id in enumerate(shard_table["shard"].to_pylist()):
        shard = shard_table.slice(row_idx, 1)
        indices = np.flatnonzero(shard_ids == shard_id)
        slots = _lookup_slots(shard, pairs[indices])
        indices = indices[slots >= 0]
        slots = slots[slots >= 0]
        counts[indices], is_best[indices] = (
            _get_vector(shard, "counts")[slots],
            _get_vector(shard, "is_best")[slots],
        )
    return counts, is_best


@dataclass(frozen=True)
class PairCountTable:
    """A materialized table with one row per shard, covering ``pairs`` distinct pairs in total."""

    frame: DataFrame
    shards: int
    pairs: int

    def lanes(self, num_rows: int) -> int:
        """Return the number of lanes (salt values) per shard for an input of ``num_rows`` rows."""
        return math.ceil(
            max(
                num_rows / _ROWS_PER_LANE,
                get_shuffle_partitions(self.frame.sparkSession),
            )
            / self.shards
        )

    def meet(
        self,
        pair_rows: SizedDataFrame,
        salt_col: str,
        join_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup rows with a replica of their ``pair``'s shard and apply ``join_fn``, salting to bound group size."""
        num_lanes = self.lanes(pair_rows.rows)
        lane = F.pmod(F.xxhash64("pair", salt_col), F.lit(num_lanes)).cast("int")
        salted = pair_rows.frame.withColumns(
            {"shard": _shard_index(self.shards), "lane": lane}
        )
        replicated = self.frame.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_lanes - 1)))
        )
        return (
            salted.groupBy("shard", "lane")
            .cogroup(replicated.groupBy("shard", "lane"))
            .applyInArrow(join_fn, schema)
        )

    def entries(self) -> DataFrame:
        """Return one row per pair: ``id_a``, ``id_b``, ``links`` (count) and ``is_best`` (highest count for ``id_b``)."""
        return self.frame.selectExpr(
            "inline(arrays_zip(keys, counts, is_best))"
        ).selectExpr(
            f"int(keys >> {_ID_BITS}) AS id_a",
            f"int(keys & {_SECOND_ID_MASK}) AS id_b",
            "counts AS links",
            "is_best",
        )


def _build_hash(pairs: pa.Table) -> pa.Table:
    return _with_vectors(
        pairs.select(["shard"]).slice(0, 1),
        **PerfectHash.build(pairs["pair"].to_numpy())._asdict(),
    )


def _build_count_vector(partial_counts: pa.Table, shard: pa.Table) -> pa.Table:
    slots = _lookup_slots(shard, partial_counts["pair"].to_numpy())
    counts = np.zeros(len(shard["keys"][0]), np.int64)
    if (slots < 0).any():
        raise RuntimeError("a counted pair is missing from the perfect hash")
    np.add.at(counts, slots, partial_counts["links"].to_numpy())
    return _with_vectors(shard.select(["shard", "lane"]), counts=counts)


def _sum_vectors(vectors: pa.Table) -> pa.Table:
    total = sum(vector.values.to_numpy() for vector in vectors["counts"])
    return _with_vectors(vectors.select(["shard", "lane"]).slice(0, 1), counts=total)


def _finalize_shard(shard: pa.Table, vectors: pa.Table) -> pa.Table:
    counts = _get_vector(_sum_vectors(vectors), "counts")
    second_ids = _get_vector(shard, "keys") & _SECOND_ID_MASK
    max_counts = np.zeros(second_ids.max() + 1, np.int64)
    np.maximum.at(max_counts, second_ids, counts)
    return _with_vectors(shard, counts=counts, is_best=counts == max_counts[second_ids])


def sum_pair_counts(
    partial_counts: SizedDataFrame, pairs_per_shard: int = PAIRS_PER_SHARD
) -> PairCountTable:
    """Sum materialized (``pair``, ``links``, ``origin``) rows by pair. Each origin should have few rows per pair."""
    distinct_pairs = save(partial_counts.frame.select("pair").distinct())
    num_pairs = distinct_pairs.count()
    num_shards = 1 + num_pairs // pairs_per_shard
    hashes = save(
        distinct_pairs.withColumn("shard", _shard_index(num_shards))
        .groupBy("shard")
        .applyInArrow(_build_hash, _HASH_SCHEMA)
    )
    index = PairCountTable(hashes, num_shards, num_pairs)
    vectors = index.meet(partial_counts, "origin", _build_count_vector, _VECTOR_SCHEMA)
    num_lanes = index.lanes(partial_counts.rows)
    while num_lanes > _VECTORS_PER_SUM:
        num_lanes = math.ceil(num_lanes / _VECTORS_PER_SUM)
        grouped = vectors.withColumn("lane", F.col("lane") % num_lanes).groupBy(
            "shard", "lane"
        )
        vectors = grouped.applyInArrow(_sum_vectors, _VECTOR_SCHEMA)
    cogrouped = hashes.groupBy("shard").cogroup(vectors.groupBy("shard"))
    schema = f"{_HASH_SCHEMA}, counts ARRAY<BIGINT>, is_best ARRAY<BOOLEAN>"
    return PairCountTable(
        save(cogrouped.applyInArrow(_finalize_shard, schema)), num_shards, num_pairs
    )
