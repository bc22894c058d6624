"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from unittest.mock import MagicMock

import pytest

from tests.support import assert_same_rows, get_query_plan, run_sql, session_settings
from treeferry import storage
from treeferry.plans.sync import plan_job
from treeferry.queries import content, history, listing, state, syncs, syncs_sql
from treeferry.queries.dataset import MAIN_SYNC, Dataset


def test_planning_uses_only_shuffle_equi_joins_when_broadcast_is_disabled(
    spark, datasets, no_broadcasts
):
    data = Dataset(spark, datasets["sample"])
    for df in (
        data.manifest(),
        plan_job(MAIN_SYNC, data.source(), data.table_store(), data.workspace()),
    ):
        assert not re.search(
            "Broadcast|Cartesian|Python|Arrow|Window|SinglePartition",
            get_query_plan(df),
        )


@pytest.mark.parametrize("limit", ["-1", "2k"])
def test_sync_result_is_unchanged_when_tables_exceed_broadcast_threshold(
    spark, datasets, limit
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        result = syncs.incremental_sync(spark, datasets["awkward"]).toArrow()
    assert_same_rows(result, run_sql(syncs_sql.INCREMENTAL_SYNC, datasets["awkward"]))


def test_file_content_is_never_broadcast(spark, datasets):
    source = Dataset(spark, datasets["awkward"]).source()
    files_df = storage.save(
        spark.range(400_000).selectExpr("concat('f', id, repeat('-', 30)) AS file_id")
    )
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)",
        get_query_plan(source.stage(files_df)),
    )
    assert not any("content" in columns for columns in broadcast_inputs)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, datasets):
    assert "EqualTo(bucket,lake-raw)" in get_query_plan(
        state.probe_destination(spark, datasets["sample"])
    )
    plan = get_query_plan(listing.glob_filter(spark, datasets["sample"]))
    assert (
        "ReadSchema: struct<file_id:string,name:string,mime_type:string>" in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize("query", [content.chunked_fetch, content.duplicate_content])
def test_file_content_is_hashed_before_any_shuffle(
    spark, datasets, no_broadcasts, query
):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        get_query_plan(query(spark, datasets["sample"])),
    )
    assert shuffle_inputs and not any(
        "content" in columns for columns in shuffle_inputs
    )


def test_each_log_line_is_parsed_once(spark, datasets):
    plan = get_query_plan(history.run_history(spark, datasets["sample"]))
    assert plan.count("from_json") == plan.count("as timestamp") == 1


def test_temporary_tables_context_removes_only_its_own_tables(spark, tmp_path):
    def exists(df) -> bool:
        return bool(storage.glob_paths(spark, df.inputFiles()[0]))

    single_row_df = spark.range(0, 1, 1, 1)
    existing_df = storage.save(single_row_df)
    with storage.temporary_tables(spark):
        temp_df = storage.save(single_row_df)
        named_df = storage.save(single_row_df, str(tmp_path / "named"))
    assert [exists(df) for df in (existing_df, named_df, temp_df)] == [
        True,
        True,
        False,
    ]


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def test_intermediate_results_are_written_to_configured_dir(spark):
    shared_dir = storage.get_shared_folder(spark)
    assert (
        storage.save(spark.range(1))
        .inputFiles()[0]
        .startswith(f"file://{shared_dir.removeprefix('file:')}/")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        small, large = (
            storage.checkpoint_with_size(spark.range(num_rows))
            for num_rows in (10, 1000)
        )
        assert (
            small.lookup_side() is not small.frame
            and large.lookup_side() is large.frame
        )
