"""Tests that the skew-resistant operators match the equivalent window or join and spread hot keys across tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    frame,
    collect_records,
    session_settings,
    collect_sorted_tuples,
)
from treeferry.functions.items import FOLDER_MIME_TYPE
from treeferry.operators.key_filter import prefilter
from treeferry.operators.skew import (
    salted_join,
    with_row_numbers,
    split_by_key_uniqueness,
    with_group_aggregates,
)
from treeferry.operators.tasks import balance_batches
from treeferry.operators.tree import (
    list_files,
    extend_routes_to_items,
    find_routes,
    create_starts_table,
)
from treeferry.storage import checkpoint_with_size, save


@pytest.fixture
def rows(spark, no_broadcasts):
    """Yield a skewed DataFrame where two thirds of the rows share one key, with AQE partition coalescing disabled."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(0, 900, 1, 3).selectExpr(
            "id", "if(id % 3 = 0, id % 40, -1) AS key", "id * 41 % 101 AS value"
        )


def _count_tasks_with_hot_key(df) -> int:
    records = collect_records(df.select("key", F.spark_partition_id().alias("task")))
    return len({row["task"] for row in records if row["key"] == -1})


def test_row_numbers_match_window_function(rows):
    window = Window.partitionBy("key")
    expected_df = rows.select(
        "*",
        F.row_number().over(window.orderBy("value", "id")).alias("n"),
        F.count("*").over(window),
    )
    result_df = with_row_numbers(rows, ["value", "id"], ["key"])
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)
    assert _count_tasks_with_hot_key(result_df) > 1


def test_group_aggregates_match_window_function(rows):
    expected_df = rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    ).where("value > 30")
    result_df = with_group_aggregates(
        rows, ["key"], [F.sum("value").alias("total")], ["id"], keep="value > 30"
    )
    assert collect_sorted_tuples(
        result_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
    assert _count_tasks_with_hot_key(result_df) == 8


@pytest.mark.parametrize(("limit", "singles"), [("10m", 50), ("-1", 0)])
def test_split_by_key_uniqueness_keeps_duplicate_key_groups_together(
    spark, limit, singles
):
    df = spark.range(100).selectExpr("id", "if(id < 50, id, id % 5 + 50) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        unique_df, remaining_df = split_by_key_uniqueness(df, ["key"])
    assert sorted(collect_sorted_tuples(unique_df, "id")) == [
        (n,) for n in range(singles)
    ]
    assert sorted(collect_sorted_tuples(remaining_df, "id")) == [
        (n,) for n in range(singles, 100)
    ]


def test_salted_join_matches_regular_join(rows):
    right_df = rows.where("id < 30").selectExpr("key", "id AS other_id")
    joined_df = salted_join(rows, right_df, ["key"], ["id"])
    assert collect_sorted_tuples(joined_df, "id", "other_id") == collect_sorted_tuples(
        rows.join(right_df, "key"), "id", "other_id"
    )
    assert _count_tasks_with_hot_key(joined_df) == 8


def test_skewed_folder_listing_is_spread_across_tasks(spark, no_broadcasts):
    folders_df = spark.range(40).selectExpr(
        "'root'", "concat('d', id)", f"'{FOLDER_MIME_TYPE}'"
    )
    files_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "concat('d', id % 2 * (id % 40))", "md5(string(id))", "NULL"
    )
    links_df = save(
        folders_df.union(files_df)
        .toDF("parent_id", "file_id", "mime_type")
        .withColumn("name", F.col("file_id"))
    )
    # Scale the partition size and skew thresholds down to match the small test data.
    skew_conf = {
        "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_conf):
        joined_df = extend_routes_to_items(
            links_df, find_routes(links_df, create_starts_table(spark)).lookup_side()
        )
        for listing_df in (
            joined_df,
            list_files(links_df, create_starts_table(spark), ["name"]),
        ):
            path_partitions = collect_sorted_tuples(
                listing_df.select("path", F.spark_partition_id())
            )
            rows_per_partition = Counter(
                partition_id
                for path, partition_id in path_partitions
                if path.startswith("d0/")
            )
            assert (
                rows_per_partition.total() == 15_000
                and max(rows_per_partition.values()) < 5_000
            )


def test_batches_are_balanced_by_bytes_and_file_count(spark):
    sizes = [None, 0, -5, 10**12, 10**12, *range(1, 5000, 37)]
    files = [(f"f{n}", size) for n, size in enumerate(sizes)]
    assignments = collect_records(
        balance_batches(frame(spark, "file_id STRING, size BIGINT", files), 8)
    )
    costs = [
        [row["cost_bytes"] for row in assignments if row["batch_no"] == batch]
        for batch in range(8)
    ]
    assert sum(map(len, costs)) == len(sizes) and min(map(min, costs)) == 1
    assert max(map(len, costs)) - min(map(len, costs)) <= 1
    assert max(map(sum, costs)) <= sum(map(sum, costs)) / 8 + 10**12


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("string(id) AS file_id")
    filter_keys = checkpoint_with_size(df.where("int(file_id) < 1000"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        retained_ids = {
            int(file_id)
            for (file_id,) in collect_sorted_tuples(
                prefilter(df, filter_keys, "file_id")
            )
        }
    assert retained_ids >= set(range(1000)) and len(retained_ids) < 1200
