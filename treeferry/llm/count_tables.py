"""Hash-partitioned count tables for 64-bit keys, and joins between those tables and the keys of a corpus.

Shuffling one row per key would move many times the size of the corpus. Instead, each block of documents is first
deduplicated to its distinct keys, and one row, a *payload*, holds all the keys in one hash range, sorted and
delta-encoded. A frequent key therefore appears once per block and never causes skew.

The numbers of blocks and shards both grow with the corpus, so one payload per (block, shard) pair would eventually
hold a single key. Each block is therefore split into at most ``FAN_OUT`` ranges. When there are more shards,
intermediate tasks, or *relays*, merge one range's payloads from several senders and split the result into finer
ranges. The row count at each level is proportional to the corpus size, and three levels support 16 million shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.llm.arrays import (
    find,
    pack,
    pack_sorted,
    find_run_starts,
    unpack,
    unpack_sorted,
)
from treeferry.llm.ngrams import rows_to_record_batch, iter_shard_slices
from treeferry.storage import save, get_shuffle_partitions

# A task processes the keys of one shard or one relay at a time.
KEYS_PER_SHARD = 2_000_000
FAN_OUT = 256

_SHARDS_PER_TASK = 8
_SHARD_PAYLOAD_SCHEMA = "sender BIGINT, shard INT, keys BINARY, counts BINARY"
_RESPONSE_SCHEMA = "sender BIGINT, shard INT, counts BINARY"
_EMPTY_KEYS = np.zeros(0, np.uint64)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class CountTable:
    """A materialized table with one row of ``keys`` and ``counts`` per ``shard``.

    ``cuts`` holds the number of hash ranges at each partitioning level.
    """

    shards: DataFrame
    cuts: tuple[int, ...]


def estimate_num_shards(spark: SparkSession, num_keys: float) -> int:
    """Estimate the shard count for ``num_keys`` keys. Small inputs are still spread over up to ``FAN_OUT`` shards."""
    return max(
        min(get_shuffle_partitions(spark), FAN_OUT),
        math.ceil(num_keys / KEYS_PER_SHARD),
    )


def plan_partition_levels(num_shards: int, fan_out: int = FAN_OUT) -> tuple[int, ...]:
    """Return the number of ranges per level, using the fewest equal-fan-out levels that reach ``num_shards``."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    num_levels = next(depth for depth in count(1) if fan_out**depth >= num_shards)
    width = next(width for width in count(1) if width**num_levels >= num_shards)
    return tuple(width**level for level in range(1, num_levels + 1))


def build_shard_payloads(
    sender: int, num_ranges: int, keys: np.ndarray, counts: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack sorted, distinct keys and their optional counts into one row per non-empty hash range."""
    rows = [
        (
            sender,
            shard,
            pack_sorted(keys[key_slice]),
            None if counts is None else pack(counts[key_slice]),
        )
        for shard, key_slice in iter_shard_slices(keys, num_ranges)
    ]
    return rows_to_record_batch(
        rows, sender=pa.int64(), shard=pa.int32(), keys=pa.binary(), counts=pa.binary()
    )


def iter_single_row_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _unpack_and_concat(
    packed: pa.Array, unpack_fn: Callable[[bytes], np.ndarray]
) -> np.ndarray:
    return np.concatenate(
        [_EMPTY_KEYS, *map(unpack_fn, packed.drop_null().to_pylist())]
    )


def unpack_counts(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the keys and counts of payload or shard rows, concatenated in row order."""
    return _unpack_and_concat(rows["keys"], unpack_sorted), _unpack_and_concat(
        rows["counts"], unpack
    )


def _count_unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    starts = find_run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def _sum_counts_by_key(
    batches: Batches, max_keys: float = math.inf
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum payload counts by key, flushing the partial result whenever it reaches ``max_keys`` keys."""
    keys = counts = _EMPTY_KEYS
    for batch in batches:
        if len(keys) >= max_keys:
            yield keys, counts
            keys = counts = _EMPTY_KEYS
        keys, counts = (
            np.concatenate(arrays)
            for arrays in zip((keys, counts), unpack_counts(batch))
        )
        sort_order = np.argsort(keys)
        starts = find_run_starts(keys[sort_order])
        keys, counts = keys[sort_order[starts]], np.add.reduceat(
            counts[sort_order], starts
        )
    yield keys, counts


def _with_relay_salt(payloads: DataFrame, num_relays: int) -> DataFrame:
    return payloads.withColumn("relay", F.pmod(F.xxhash64("sender"), F.lit(num_relays)))


def _preaggregate_counts(
    payloads: DataFrame, num_relays: int, num_ranges: int
) -> DataFrame:
    def merge_and_split(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for keys, counts in _sum_counts_by_key(batches, KEYS_PER_SHARD):
            yield build_shard_payloads(group_key[1].as_py(), num_ranges, keys, counts)

    return (
        _with_relay_salt(payloads, num_relays)
        .groupBy("shard", "relay")
        .applyInArrow(merge_and_split, _SHARD_PAYLOAD_SCHEMA)
    )


def count_keys(
    rows: DataFrame,
    extract_keys: Callable[[Batches], Iterable[np.ndarray]],
    cuts: tuple[int, ...],
    min_count: int = 1,
) -> CountTable:
    """Count the keys that ``extract_keys`` yields for each block, keeping those seen at least ``min_count`` times.

    All blocks of a partition go to the same relays, so a retried task can safely split its rows into different blocks.
    """

    def count_partition(batches: Batches) -> Batches:
        return (
            build_shard_payloads(
                TaskContext.get().partitionId(), cuts[0], *_count_unique_keys(keys)
            )
            for keys in extract_keys(batches)
        )

    def aggregate_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for keys, counts in _sum_counts_by_key(batches):
            is_frequent = counts >= min_count
            row = (
                group_key[0].as_py(),
                pack_sorted(keys[is_frequent]),
                pack(counts[is_frequent]),
            )
            yield rows_to_record_batch(
                [row], shard=pa.int32(), keys=pa.binary(), counts=pa.binary()
            )

    payloads = rows.mapInArrow(count_partition, _SHARD_PAYLOAD_SCHEMA)
    for num_ranges, next_num_ranges in pairwise(cuts):
        payloads = _preaggregate_counts(
            payloads, cuts[-1] // num_ranges, next_num_ranges
        )
    return CountTable(
        save(
            payloads.groupBy("shard").applyInArrow(
                aggregate_shard, "shard INT, keys BINARY, counts BINARY"
            )
        ),
        cuts,
    )


def _estimate_num_tasks(spark: SparkSession, load_in_shards: int) -> int:
    """Return a task count that limits each task to a few shards' worth of keys."""
    return max(
        min(load_in_shards, get_shuffle_partitions(spark)),
        math.ceil(load_in_shards / _SHARDS_PER_TASK),
    )


def _partition_round_robin(
    rows: DataFrame, num_ranges: int, num_relays: int
) -> DataFrame:
    """Give each (``shard``, ``relay``) pair a ``cell`` id and assign the cells to partitions round-robin.

    Hash partitioning would distribute them unevenly.
    """
    cells = rows.selectExpr("*", f"int(shard * {num_relays} + relay) AS cell")
    return cells.repartitionById(
        _estimate_num_tasks(rows.sparkSession, num_ranges * num_relays), "cell"
    )


def _forward_lookup_requests(num_ranges: int, groups: Batches) -> Batches:
    for group in iter_single_row_batches(groups):
        keys, _ = _count_unique_keys(
            _unpack_and_concat(group["asked"].flatten().field("keys"), unpack_sorted)
        )
        yield build_shard_payloads(group["relay"][0].as_py(), num_ranges, keys)


def _serve_lookup_requests(groups: Batches) -> Batches:
    """Serve each group's requests from a shard's ``keys`` or, at a relay, from the responses to forwarded requests."""
    for group in iter_single_row_batches(groups):
        requests, counts, responses = (
            group["asked"].flatten(),
            _unpack_and_concat(group["counts"].flatten(), unpack),
            [],
        )
        requested_keys = [
            unpack_sorted(packed.as_py()) for packed in requests.field("keys")
        ]
        is_shard = "keys" in group.schema.names
        keys = (
            _unpack_and_concat(group["keys"], unpack_sorted)
            if is_shard
            else _count_unique_keys(np.concatenate(requested_keys))[0]
        )
        for sender, sender_keys in zip(
            requests.field("sender").to_pylist(), requested_keys
        ):
            found, positions = find(keys, sender_keys)
            sender_counts = np.zeros(len(sender_keys), np.uint64)
            sender_counts[found] = counts[positions]
            responses.append((sender, group["shard"][0].as_py(), pack(sender_counts)))
        yield rows_to_record_batch(
            responses, sender=pa.int64(), shard=pa.int32(), counts=pa.binary()
        )


def _lookup_counts(
    requests: DataFrame, shards: DataFrame, cuts: Sequence[int], load_in_shards: int
) -> DataFrame:
    num_ranges, *remaining_cuts = cuts
    num_relays = math.ceil(load_in_shards / num_ranges)
    partitioned_requests = _partition_round_robin(
        _with_relay_salt(requests, num_relays), num_ranges, num_relays
    )
    grouped_requests = partitioned_requests.groupBy("cell", "shard", "relay").agg(
        F.expr("collect_list(struct(sender, keys)) AS asked")
    )
    if remaining_cuts:
        forwarded_requests = grouped_requests.mapInArrow(
            partial(_forward_lookup_requests, remaining_cuts[0]), _SHARD_PAYLOAD_SCHEMA
        )
        responses = _lookup_counts(
            forwarded_requests, shards, remaining_cuts, load_in_shards
        ).selectExpr(
            "struct(shard, counts) AS answer",
            f"int(shard DIV {remaining_cuts[0] // num_ranges}) AS shard",
            "sender AS relay",
        )
        ordered_counts = F.expr("sort_array(collect_list(answer)).counts AS counts")
        cell_counts = (
            _partition_round_robin(responses, num_ranges, num_relays)
            .groupBy("cell")
            .agg(ordered_counts)
        )
    else:
        replicated_shards = shards.selectExpr(
            "*", f"explode(sequence(0, {num_relays - 1})) AS relay"
        )
        cell_counts = _partition_round_robin(
            replicated_shards, num_ranges, num_relays
        ).selectExpr("cell", "keys", "array(counts) AS counts")
    return grouped_requests.join(cell_counts.hint("merge"), "cell", "left").mapInArrow(
        _serve_lookup_requests, _RESPONSE_SCHEMA
    )


def join_counts(
    blocks: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    table: CountTable,
    load_in_shards: int,
) -> DataFrame:
    """Join the keys of each materialized ``block`` with a count table.

    Use :func:`with_counts` to attach the results to the blocks. ``load_in_shards`` is the number of shards that the
    blocks' keys would fill. If the table has fewer, each shard is replicated and each replica is joined with a subset
    of the blocks.
    """
    num_ranges = table.cuts[0]

    def build_requests(batches: Batches) -> Batches:
        for block in iter_single_row_batches(batches):
            yield build_shard_payloads(
                block["block"][0].as_py(),
                num_ranges,
                _count_unique_keys(extract_keys(block))[0],
            )

    return _lookup_counts(
        blocks.mapInArrow(build_requests, _SHARD_PAYLOAD_SCHEMA),
        table.shards,
        table.cuts,
        load_in_shards,
    )


def with_counts(
    blocks: DataFrame, join_results: Sequence[DataFrame], load_in_shards: int
) -> DataFrame:
    """Add a ``found`` column with each block's :func:`join_counts` results. Read it with :func:`read_joined_counts`."""
    indexed_results = (
        df.selectExpr(
            "sender AS block",
            f"struct({join_index} AS number, shard, counts) AS answer",
        )
        for join_index, df in enumerate(join_results)
    )
    all_results = reduce(lambda acc, df: acc.union(df), indexed_results)
    partitioned_results = all_results.repartition(
        _estimate_num_tasks(blocks.sparkSession, load_in_shards), "block"
    )
    block_results = partitioned_results.groupBy("block").agg(
        F.expr("sort_array(collect_list(answer)) AS found")
    )
    return blocks.join(block_results.hint("merge"), "block", "left")


def read_joined_counts(block: pa.RecordBatch, join_index: int = 0) -> np.ndarray:
    """Return the counts of a block's distinct keys from join ``join_index``, in key order. Unmatched keys get 0."""
    results = block["found"].flatten()
    return _unpack_and_concat(
        results.field("counts").filter(
            results.field("number").to_numpy() == join_index
        ),
        unpack,
    )
