"""Test that sharded counts and their joins match ``Counter`` for any number of partition levels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.support import frame, get_query_plan
from treeferry.llm.count_tables import (
    FAN_OUT,
    count_keys,
    read_joined_counts,
    plan_partition_levels,
    join_counts,
    build_shard_payloads,
    iter_single_row_batches,
    unpack_counts,
    with_counts,
)
from treeferry.storage import save

_KEY_SPACE_SIZE = 1 << 64


def generate_skewed_blocks(seed: int) -> list[list[int]]:
    """Generate one empty block plus blocks that share the min key, the max key and a hot key (a third of all keys)."""
    rng = random.Random(seed)
    pool = [
        0,
        _KEY_SPACE_SIZE - 1,
        *(i * 0x9E3779B97F4A7C15 % _KEY_SPACE_SIZE for i in range(1, 1500)),
    ]
    return [
        [],
        *([*rng.choices(pool, k=58), *pool[:2], *[pool[7]] * 30] for _ in range(24)),
    ]


def save_blocks(spark, blocks: list[list[int]]):
    rows = [
        (block_id, np.array(keys, np.uint64).view(np.int64).tolist())
        for block_id, keys in enumerate(blocks)
    ]
    return save(frame(spark, "block BIGINT, held ARRAY<BIGINT>", rows).repartition(5))


@pytest.mark.parametrize(
    ("cuts", "load", "min_count"), [((2,), 7, 1), ((2, 4, 8), 8, 2), ((3, 9), 20, 25)]
)
def test_counts_and_joined_counts_match_counter(spark, cuts, load, min_count):
    def extract_keys(block):
        return block["held"].flatten().to_numpy().view(np.uint64)

    build_blocks = generate_skewed_blocks(1)
    probe_blocks = generate_skewed_blocks(2)
    expected = {
        key: n
        for key, n in Counter(key for keys in build_blocks for key in keys).items()
        if n >= min_count
    }
    count_table = count_keys(
        save_blocks(spark, build_blocks),
        lambda batches: map(extract_keys, iter_single_row_batches(batches)),
        cuts,
        min_count,
    )
    keys, counts = unpack_counts(count_table.shards.toArrow())
    assert sorted(zip(keys.tolist(), counts.tolist())) == sorted(expected.items())

    probe_df = save_blocks(spark, probe_blocks)
    counts_df = join_counts(probe_df, extract_keys, count_table, load)
    joined_df = with_counts(probe_df, [counts_df], load)
    assert not re.search(
        "hashpartitioning|ENSURE_REQUIREMENTS", get_query_plan(counts_df)
    )
    assert "SortMergeJoin" in get_query_plan(
        joined_df
    ) and "Broadcast" not in get_query_plan(joined_df)
    actual = [
        read_joined_counts(block).tolist()
        for block in iter_single_row_batches(
            joined_df.toArrow().sort_by("block").to_batches()
        )
    ]
    assert actual == [
        [expected.get(key, 0) for key in sorted(set(keys))] for keys in probe_blocks
    ]


@pytest.mark.parametrize(
    ("shards", "steps"),
    [(1, 1), (66, 1), (256, 1), (257, 2), (100_000, 3), (16_000_000, 3)],
)
def test_payloads_per_block_are_bounded_for_any_shard_count(shards, steps):
    levels = plan_partition_levels(shards)
    keys = np.unique(
        np.random.default_rng(3).integers(_KEY_SPACE_SIZE, size=50_000, dtype=np.uint64)
    )
    assert len(levels) == steps and shards <= levels[-1] < 1.15 * shards
    assert all(
        fine % coarse == 0 and fine // coarse <= FAN_OUT
        for coarse, fine in zip((1, *levels), levels)
    )
    assert len(build_shard_payloads(0, levels[0], keys)) == levels[0] <= FAN_OUT


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        plan_partition_levels(5, 1)
