"""Test that versioned table writes are atomic and idempotent."""

from __future__ import annotations

import pytest

from tests.support import frame, collect_sorted_tuples
from treeferry import storage
from treeferry.sinks.bucketed import BucketedLog
from treeferry.sinks.keyed import KeyedTable
from treeferry.sinks.versioned import BatchLog, ConcurrentWrite

SCHEMA = "key STRING, value INT"


def test_upserts_are_merged_on_read_and_compacted_into_next_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        frame(spark, SCHEMA, [("a", 0), ("b", 0)]),
        3,
    )
    expected, layer_counts = {"a": 0, "b": 0}, []
    for value, key in enumerate("accb", start=1):
        previous_df = table.read()
        previous_rows = sorted(expected.items())
        table.upsert(frame(spark, SCHEMA, [(key, value)]))
        expected[key] = value
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
        assert collect_sorted_tuples(previous_df) == previous_rows
        layer_counts += map(len, table.layout().values())
    assert layer_counts == [1, 2, 3, 1]


def test_missing_table_is_empty_and_uncommitted_write_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    assert collect_sorted_tuples(table.read()) == []
    table.replace(frame(spark, SCHEMA, [("a", 1)]))
    uncommitted_dir = tmp_path / "table" / "0000000002.run-2.cafe"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_sorted_tuples(table.read()) == [("a", 1)] and not table.has("run-2")
    table.upsert(frame(spark, SCHEMA, [("a", 2)]), "run-2")
    assert collect_sorted_tuples(table.read()) == [("a", 2)] and collect_sorted_tuples(
        table.read(before="run-2")
    ) == [("a", 1)]


def test_append_is_idempotent_per_label(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    for value in (1, 2):
        log.append(frame(spark, SCHEMA, [("a", value)]), "batch-0")
    assert collect_sorted_tuples(
        log.once("batch-0", lambda: pytest.fail("computed again"))
    ) == [("a", 1)]
    with pytest.raises(ValueError, match="label"):
        log.append(log.read(), "../elsewhere")


def numbered(spark, start: int, stop: int):
    return spark.range(start, stop, 1, 2).selectExpr(
        "md5(string(id)) AS key", "int(id) AS value"
    )


def get_bucket_dirs(files) -> set[str]:
    return {str(file).split("/")[-2] for file in files}


def test_small_batch_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], max_layers=2, bucket_bytes=100_000
    )
    table.replace(numbered(spark, 0, 20_000))
    initial_layout = table.layout()
    initial_files = set(tmp_path.rglob("*.parquet"))
    row_df = numbered(spark, 7, 8)
    assert len(initial_layout) == len(table.read().inputFiles()) == 16

    input_file_counts = []
    for value in (-1, -2, -3):
        table.upsert(row_df.selectExpr("key", f"{value} AS value"), f"write{value}")
        input_file_counts.append(len(table.rows_for(row_df).inputFiles()))
        assert collect_sorted_tuples(table.rows_for(row_df), "value") == [(value,)]
    assert (
        input_file_counts == [2, 1, 2]
        and sum(
            layers != initial_layout[bucket]
            for bucket, layers in table.layout().items()
        )
        == 1
    )
    assert len(get_bucket_dirs(set(tmp_path.rglob("*.parquet")) - initial_files)) == 1
    assert collect_sorted_tuples(table.rows_for(row_df, before="write-1"), "value") == [
        (7,)
    ]
    changes_df = table.changes_since("write-1")
    assert collect_sorted_tuples(
        changes_df.selectExpr("old.value AS old", "new.value AS new")
    ) == [(7, -3)]
    assert len(get_bucket_dirs(changes_df.inputFiles())) == 1


def test_buckets_split_independently_and_deleted_keys_stay_deleted(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        numbered(spark, 0, 3000),
        2,
        bucket_bytes=100_000,
    )
    table.remove(numbered(spark, 0, 10))
    initial_buckets = set(table.layout())
    skewed_df = numbered(spark, 3000, 15_000).where(
        f"pmod(xxhash64(key), {len(initial_buckets)}) = 1"
    )
    table.upsert(skewed_df)
    assert (
        len(initial_buckets - set(table.layout())) == 1
        and len(table.layout()) > len(initial_buckets) > 1
    )

    table.remove(numbered(spark, 2990, 4000), "removal")
    table.upsert(numbered(spark, 5, 100))
    inserted_values = [value for (value,) in collect_sorted_tuples(skewed_df, "value")]
    expected_values = [
        *range(5, 2990),
        *sorted(value for value in inserted_values if value >= 4000),
    ]
    for df in (table.read(), table.rows_for(numbered(spark, 0, 15_000))):
        assert (
            sorted(value for (value,) in collect_sorted_tuples(df, "value"))
            == expected_values
        )
    assert table.changes_since("removal").count() == 5 + 10 + sum(
        value < 4000 for value in inserted_values
    )


def test_append_accesses_few_metadata_files_regardless_of_batch_count(
    spark, tmp_path, monkeypatch
):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    for batch_id in range(150):
        log.commit(log.begin(f"batch-{batch_id}"))
    accessed_paths, resolve = [], storage._resolve
    monkeypatch.setattr(
        storage,
        "_resolve",
        lambda session, path: accessed_paths.append(path) or resolve(session, path),
    )
    reopened_log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert (
        reopened_log.append(frame(spark, SCHEMA, []), "next").number == 151
        and reopened_log.find("batch-3").number == 4
    )
    assert len(accessed_paths) < 25 and not any("*" in path for path in accessed_paths)


def test_conflicting_commit_is_rejected_and_uncommitted_label_is_ignored(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    stale_batch = log.begin("slower")
    log.commit(log.begin("faster"))
    with pytest.raises(ConcurrentWrite):
        log.commit(stale_batch)
    (tmp_path / "labels" / "crashed").write_text("1")
    assert [
        log.find(label) is not None for label in ("faster", "slower", "crashed")
    ] == [True, False, False]


def test_bucketed_log_key_lookup_reads_one_bucket_per_batch_for_any_bucket_count(
    spark, tmp_path
):
    log = BucketedLog(spark, str(tmp_path), SCHEMA, "key", bucket_bytes=100)
    for value, (num_keys, size_bytes) in enumerate(
        [(300, 1500), (300, 300), (300, 99), (1, 3000), (0, 3000)]
    ):
        log.append(
            frame(spark, SCHEMA, [(f"k{n}", value) for n in range(num_keys)]).coalesce(
                1
            ),
            f"b{value}",
            size_bytes,
        )
    log.append(frame(spark, SCHEMA, [("k0", 9)]), "b0", 1500)
    batches = log.batches()
    assert [batch.facts.get("buckets") for batch in batches] == [
        16,
        4,
        None,
        32,
        32,
    ] and log.read().count() == 901
    for key, num_matches in (("k0", 4), ("k7", 3), ("absent", 0)):
        matched_df = log.rows_for(frame(spark, "key STRING", [(key,), (key,)]), batches)
        assert (
            collect_sorted_tuples(matched_df)
            == [(key, value, value + 1) for value in range(num_matches)]
            and len(matched_df.inputFiles()) <= 4
        )
    assert log.rows_for(frame(spark, "key STRING", []), batches[:2]).count() == 0


def test_appending_commits_once_and_only_if_write_and_with_block_succeed(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    df = frame(spark, SCHEMA, [("a", 1)])
    with pytest.raises(ConnectionError), log.appending(df, "run"):
        raise ConnectionError
    failing_df = spark.range(1).selectExpr(
        "string(raise_error(concat('broken ', id))) AS key"
    )
    with pytest.raises(Exception, match="broken"), log.appending(failing_df, "run"):
        pass
    for num_committed in (0, 1):
        with log.appending(df, "run"):
            assert len(log.batches()) == num_committed
    assert collect_sorted_tuples(log.read()) == [("a", 1)]
