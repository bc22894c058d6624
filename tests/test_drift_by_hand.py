"""Test drift reports and repairs against hand-computed results for a small synthetic deployment."""

from __future__ import annotations

import hashlib

import pytest

from tests.support import folder, item, collect_sorted_tuples, utc, write_tables
from treeferry.plans import repairs
from treeferry.queries import health, history
from treeferry.queries.dataset import MAIN_SYNC, Dataset

OLD = "2025-03-01T00:00:00Z"
NEW = "2025-03-01T01:00:01.5+01:00"
WRITE_TIME = utc(2025, 3, 1)


def key(name: str) -> str:
    return f"raw/drive/{name}"


def file(name: str, parent: str = "root", **overrides) -> dict:
    return item(name, name, parent, **{"modified_time": OLD, "size": 1, **overrides})


def make_dest_object(name: str, source_file_id: str | None, **overrides) -> dict:
    metadata = [
        ("drive_file_id", source_file_id),
        ("drive_modified_time", OLD),
        ("drive_size", "1"),
    ]
    defaults = {
        "bucket": "lake-raw",
        "size": 1,
        "etag": "tag",
        "last_modified": WRITE_TIME,
        "head_status": 200,
    }
    return {**defaults, "dest_key": key(name), "metadata": metadata, **overrides}


def make_scan_row(
    day: int,
    file_id: str,
    name: str = "n",
    folder_id: str = "d",
    size: int | None = None,
    **overrides,
) -> dict:
    timestamps = {
        "scanned_at": utc(2025, 3, day),
        "received_at": utc(2025, 3, 20 - day),
    }
    return {
        "file_id": file_id,
        "name": name,
        "folder_id": folder_id,
        "size": size,
        **timestamps,
        **overrides,
    }


def tag(content: bytes) -> str:
    return f'"{hashlib.md5(content).hexdigest()}"'


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    files = [file(name) for name in ("current", "vanished", "blocked", "secret")]
    files += [
        file("edited", modified_time=NEW),
        file("binned", trashed=True),
        file("moved", "sub"),
    ]
    old_names = {"blocked": "was-blocked"}
    state_file_ids = [row["file_id"] for row in files] + ["deleted"]
    objects = [make_dest_object(name, name) for name in ("edited", "moved", "binned")]
    objects += [
        make_dest_object("current", "current", sse_mode="aws:kms", kms_key_id="other"),
        make_dest_object("blocked", None),
    ]
    objects += [
        make_dest_object("secret", "secret", head_status=403),
        make_dest_object("deleted", "deleted", etag="new"),
    ]
    objects += [make_dest_object("a//b", None, size=10)]
    scans = [
        make_scan_row(1, "f"),
        make_scan_row(2, "f", "N", "e"),
        make_scan_row(2, "f", "N", "e"),
        make_scan_row(4, "f", size=5),
        make_scan_row(5, "f"),
    ]
    scans += [make_scan_row(day, "g", mime_type=f"type/{day}") for day in range(1, 6)]
    base_config = {"folder_id": "root", "bucket": "lake-raw"}
    configs = [
        {
            **base_config,
            "job_id": 1,
            "prefix": "raw",
            "sse_mode": "aws:kms",
            "kms_key_id": "mine",
            "state_path": "s",
        },
        {**base_config, "job_id": 2, "prefix": "/raw/"},
        {**base_config, "job_id": 3, "prefix": "raw/dr", "sse_mode": "AES256"},
        {**base_config, "job_id": 4, "prefix": "rawer", "state_path": "s"},
        {**base_config, "job_id": 5, "page_size": 0},
    ]
    tables = {
        "source_catalog": [*files, folder("sub", "sub", "root")],
        "file_bodies": [(row["file_id"], row["file_id"].encode()) for row in files],
        "sync_state": [
            (name, OLD, 1, key(old_names.get(name, name)), "tag")
            for name in state_file_ids
        ],
        "dest_objects": objects,
        "listing_scans": scans,
        "sync_configs": configs,
    }
    return write_tables(tmp_path_factory.mktemp("deployment"), tables)


def test_reconciles_each_state_row_with_source_and_destination(spark, data_dir):
    assert collect_sorted_tuples(
        health.reconcile_destination(spark, data_dir),
        "file_id",
        "source_status",
        "object_status",
    ) == [
        ("binned", "unlisted", "intact"),
        ("blocked", "moved", "missing"),
        ("current", "current", "intact"),
        ("deleted", "deleted", "replaced"),
        ("edited", "edited", "intact"),
        ("moved", "moved", "intact"),
        ("secret", "current", "unreadable"),
        ("vanished", "current", "missing"),
    ]


def test_stale_object_lag_is_offset_aware_timestamp_difference(spark, data_dir):
    assert collect_sorted_tuples(health.stale_objects(spark, data_dir)) == [
        (key("edited"), "edited", OLD, NEW, "1", 1, 1.5)
    ]


def test_orphan_objects_report_first_matching_reason(spark, data_dir):
    assert collect_sorted_tuples(
        health.orphan_objects(spark, data_dir), "dest_key", "reason"
    ) == [
        (key("a//b"), "foreign"),
        (key("binned"), "unlisted"),
        (key("deleted"), "deleted"),
        (key("moved"), "moved"),
    ]


def test_moved_file_uses_object_copy_unless_target_key_exists(spark, data_dir):
    assert collect_sorted_tuples(health.plan_moved_files(spark, data_dir)) == [
        ("blocked", key("was-blocked"), key("blocked"), "blocked"),
        ("moved", key("moved"), key("sub/moved"), "copy_object"),
    ]


def test_usage_rollup_handles_empty_path_segments(spark, data_dir):
    usage_df = health.destination_usage(spark, data_dir)
    assert collect_sorted_tuples(
        usage_df, "prefix", "depth", "objects", "direct_objects", "total_bytes"
    ) == [
        ("", 0, 8, 0, 17),
        ("raw/", 1, 8, 0, 17),
        ("raw/drive/", 2, 8, 7, 17),
        ("raw/drive/a/", 3, 1, 0, 10),
        ("raw/drive/a//", 4, 1, 1, 10),
    ]


def test_encryption_audit_matches_prefixes_on_whole_path_segments(spark, data_dir):
    assert collect_sorted_tuples(health.encryption_audit(spark, data_dir)) == [
        (1, 8, 1, 6, 1, 16),
        (3, 0, 0, 0, 0, 0),
    ]


def test_detects_config_conflicts_by_normalized_prefix_and_state_path(spark, data_dir):
    assert collect_sorted_tuples(health.config_conflicts(spark, data_dir)) == [
        (1, 2, "same_prefix", "raw/"),
        (1, 3, "nested_prefix", "raw/"),
        (1, 4, "shared_state", "s"),
        (2, 3, "nested_prefix", "raw/"),
    ]


def test_item_missing_from_one_scan_is_removed_and_readded_without_closing_its_version(
    spark, data_dir
):
    assert collect_sorted_tuples(history.scan_changes(spark, data_dir)) == [
        (utc(2025, 3, 2), "f", "updated", False, True, True),
        (utc(2025, 3, 3), "f", "removed", False, False, False),
        (utc(2025, 3, 4), "f", "added", False, False, False),
        (utc(2025, 3, 5), "f", "updated", True, False, False),
    ]
    versions_df = history.file_version_history(spark, data_dir).where("file_id = 'f'")
    assert collect_sorted_tuples(
        versions_df,
        "version_no",
        "size",
        "valid_from",
        "valid_to",
        "last_seen",
        "scans",
    ) == [
        (1, None, utc(2025, 3, 1), utc(2025, 3, 4), utc(2025, 3, 2), 2),
        (2, 5, utc(2025, 3, 4), utc(2025, 3, 5), utc(2025, 3, 4), 1),
        (3, None, utc(2025, 3, 5), None, utc(2025, 3, 5), 1),
    ]


@pytest.mark.parametrize(
    ("repair", "tables", "written"),
    [
        (
            repairs.restore_missing_objects,
            [],
            [("blocked", OLD, "was-blocked"), ("vanished", OLD, "vanished")],
        ),
        (repairs.refresh_stale_objects, ["dest_objects"], [("edited", NEW, "edited")]),
        (repairs.copy_moved_files, [], [("moved", OLD, "sub/moved")]),
    ],
)
def test_repair_updates_state_only_for_written_objects(
    spark, data_dir, repair, tables, written
):
    dataset = Dataset(spark, data_dir)
    store = dataset.table_store()
    workspace = dataset.workspace()
    repair(
        MAIN_SYNC,
        dataset["source_catalog"],
        *(dataset[name] for name in tables),
        dataset.source(),
        store,
        workspace,
    )
    state_df = workspace.state.read().select(*dataset["sync_state"].columns)
    assert state_df.count() == 8 and collect_sorted_tuples(
        state_df.exceptAll(dataset["sync_state"])
    ) == [
        (name, modified_time, 1, key(path), tag(name.encode()))
        for name, modified_time, path in written
    ]
    assert set(collect_sorted_tuples(store.read_back(), "dest_key")) == {
        (key(path),) for _, _, path in written
    }
