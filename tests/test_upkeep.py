"""Test object scrubbing and migration against hand-computed expected rows. The corrupt data is synthetic."""

from __future__ import annotations

import hashlib
from dataclasses import replace

import pytest

from tests.support import frame, item, collect_sorted_tuples, utc, write_tables
from treeferry import SyncOptions, Workspace, run_sync
from treeferry.plans import upkeep
from treeferry.queries import syncs
from treeferry.queries.dataset import MAIN_SYNC, Dataset
from treeferry.sinks.table_store import TableStore
from treeferry.sinks.versioned import BatchLog
from treeferry.sources.table_source import TableSource

GOOD, BAD = b"good", b"g00d"
GOOD_MD5 = hashlib.md5(GOOD).hexdigest()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def make_dest_object(
    name: str, file_id: str | None, prefix: str = "raw/drive/", **overrides
) -> dict:
    metadata = [("drive_file_id", file_id), ("drive_size", "4")]
    defaults = {
        "bucket": "lake-raw",
        "size": 4,
        "last_modified": utc(2025, 1, 1),
        "head_status": 200,
    }
    return {**defaults, "dest_key": prefix + name, "metadata": metadata, **overrides}


def test_scrub_assigns_first_matching_verdict_and_rewrites_only_repaired_objects(
    spark, tmp_path
):
    # Each case is (catalog values or None if there is no catalog row, source body, stored body).
    cases = {
        "unreadable": ({}, GOOD, None),
        "source_gone": (None, GOOD, GOOD),
        "source_gone/trashed": ({"trashed": True}, GOOD, GOOD),
        "outdated": ({"modified_time": "later"}, GOOD, BAD),
        "unverifiable": ({}, None, GOOD),
        "intact": ({"md5_checksum": GOOD_MD5.upper(), "modified_time": ""}, BAD, GOOD),
        "intact/by body": ({}, GOOD, GOOD),
        "repaired": ({"md5_checksum": GOOD_MD5}, GOOD, BAD),
        "repaired/by body": ({}, GOOD, b""),
        "damaged": ({"md5_checksum": GOOD_MD5}, BAD, BAD),
        "damaged/no body": ({"md5_checksum": GOOD_MD5}, None, BAD),
    }
    tables = {
        "source_catalog": [
            item(n, n, "root", size=4, **c[0])
            for n, c in cases.items()
            if c[0] is not None
        ],
        "file_bodies": [
            (name, case[1]) for name, case in cases.items() if case[1] is not None
        ],
        "dest_objects": [
            make_dest_object(name, name, sse_mode="AES256") for name in cases
        ],
        "object_bodies": [
            ("lake-raw", f"raw/drive/{n}", c[2])
            for n, c in cases.items()
            if c[2] is not None
        ],
    }
    tables["dest_objects"] += [
        make_dest_object("foreign", None),
        make_dest_object("unreadable/403", "intact", head_status=403),
    ]
    tables["dest_objects"] += [make_dest_object("x", "repaired", prefix="elsewhere/")]
    tables["object_bodies"] += [
        ("lake-raw", f"raw/drive/{name}", GOOD)
        for name in ("foreign", "unreadable/403")
    ]
    data = Dataset(spark, write_tables(tmp_path, tables))
    store = data.table_store()
    workspace = data.workspace()

    verdicts_df = upkeep.scrub_objects(
        MAIN_SYNC,
        data["dest_objects"],
        data["object_bodies"],
        data.source(),
        store,
        workspace,
    )
    expected_contents = {name: case[2] for name, case in cases.items()} | {
        "foreign": GOOD,
        "unreadable/403": None,
    }
    assert set(
        collect_sorted_tuples(verdicts_df, "dest_key", "verdict", "found_sha256")
    ) == {
        (
            f"raw/drive/{name}",
            name.split("/")[0],
            None if content is None else sha256(content),
        )
        for name, content in expected_contents.items()
    }
    assert collect_sorted_tuples(
        store.read_back().selectExpr("metadata.drive_file_id", "sha256", "sse_mode")
    ) == [
        ("repaired", sha256(GOOD), "AES256"),
        ("repaired/by body", sha256(GOOD), "AES256"),
    ]
    quarantine_df = BatchLog(spark, f"{workspace.path}/quarantine").read()
    assert collect_sorted_tuples(quarantine_df, "file_id") == [
        ("damaged",),
        ("damaged/no body",),
    ]


def test_migration_copies_each_owned_object_once_and_records_it_in_state(
    spark, tmp_path
):
    keys = {
        "outside": "old/a",
        "missing": "raw/drive/b",
        "unreadable": "raw/drive/cold",
        "not_ours": "raw/drive/c",
    }
    keys |= {"copied": "raw/drive/c", "copied/empty": "raw/drive/raw/drive/é"}
    tables = {
        "sync_state": [(name, "t1", 9, key, "old tag") for name, key in keys.items()],
        "dest_objects": [
            make_dest_object("cold", "unreadable"),
            make_dest_object("c", "copied"),
            make_dest_object("raw/drive/é", "copied/empty"),
        ],
        "object_bodies": [
            ("lake-raw", "raw/drive/c", GOOD),
            ("lake-raw", keys["copied/empty"], b""),
        ],
    }
    tables["object_bodies"] += [
        ("other", "raw/drive/cold", GOOD),
        ("lake-raw", "raw/drive/b", GOOD),
    ]
    data = Dataset(spark, write_tables(tmp_path, tables))
    store = data.table_store(empty=True)
    workspace = data.workspace(empty=True)

    old_dfs = data["sync_state"], data["dest_objects"], data["object_bodies"]
    result_df = upkeep.migrate_destination(
        MAIN_SYNC, syncs.SECURED_SYNC, *old_dfs, store, workspace
    )
    new_keys = {"copied": "landing/c", "copied/empty": "landing/raw/drive/é"}
    assert set(collect_sorted_tuples(result_df)) == {
        (name, key, name.split("/")[0], new_keys.get(name))
        for name, key in keys.items()
    }
    assert collect_sorted_tuples(
        store.read_back(),
        "bucket",
        "dest_key",
        "sha256",
        "metadata.drive_size",
        "kms_key_id",
    ) == [
        ("lake-secure", "landing/c", sha256(GOOD), "4", "alias/ingest"),
        ("lake-secure", "landing/raw/drive/é", sha256(b""), "4", "alias/ingest"),
    ]
    assert collect_sorted_tuples(workspace.state.read().drop("uploaded_at")) == [
        ("copied", "t1", 9, "landing/c", f'"{GOOD_MD5}"'),
        (
            "copied/empty",
            "t1",
            9,
            "landing/raw/drive/é",
            f'"{hashlib.md5(b"").hexdigest()}"',
        ),
    ]


def test_mirror_deletions_removes_only_owned_orphans_and_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    options = SyncOptions("root", "lake", "in", is_recursive=False)
    store = TableStore(spark, str(tmp_path / "store"))
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    names = ["kept", "lost", "replaced"]
    bodies_df = frame(spark, "file_bodies", [(name, b"x") for name in names])
    full_source, reduced_source = (
        TableSource(
            frame(
                spark,
                "source_catalog",
                [item(name, name, "root") for name in listed_names],
            ),
            bodies_df,
        )
        for listed_names in (names, names[:1])
    )
    run_sync(options, full_source, store, workspace)
    metadata_expr = "if(dest_key = 'in/replaced', map(), metadata) AS metadata"
    objects_df = store.objects("200 AS head_status", metadata_expr).checkpoint()

    def run_mirror(**overrides):
        return upkeep.mirror_deletions(
            replace(options, **overrides),
            reduced_source,
            objects_df,
            store,
            workspace,
            "tidy",
        )

    assert collect_sorted_tuples(run_mirror(dry_run=True), "file_id", "status") == [
        ("lost", "deleted"),
        ("replaced", "not_ours"),
    ]
    assert store.objects("size").count() == 3
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(workspace.state, "remove", None)
        run_mirror(include_globs=["*.none"])
    run_mirror()
    assert collect_sorted_tuples(store.read_back(), "dest_key") == [
        ("in/kept",),
        ("in/replaced",),
    ]
    assert collect_sorted_tuples(workspace.state.read(), "file_id") == [("kept",)]
    resync_df = run_sync(options, full_source, store, workspace).results
    assert collect_sorted_tuples(resync_df.where("status = 'uploaded'"), "path") == [
        ("lost",)
    ]
