"""Test that keep_existing never overwrites an object, even one created concurrently."""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from pathlib import Path

import pytest
from tests.support import frame, make_table_source, collect_sorted_tuples
from treeferry import SyncOptions, Workspace, run_sync
from treeferry.operators.transfer import transfer_files
from treeferry.plans.sync import plan_job
from treeferry.sinks.client import ObjectExists, Write
from treeferry.sinks.copying import build_writer_id
from treeferry.sinks.folder import FolderClient, FolderStore

OPTIONS = SyncOptions("root", "lake", is_recursive=False)


def test_recovers_own_upload_without_receipt_and_skips_existing_object_despite_failed_download(
    spark, tmp_path
):
    store = FolderStore(spark, str(tmp_path / "store"))
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    source = make_table_source(spark, {"in doubt": b"ours", "no body": None})
    workspace.journal.plans.once(
        "nightly", lambda: plan_job(OPTIONS, source, store, workspace)
    )
    writer_id = build_writer_id(
        workspace.journal.transfer("nightly").run, OPTIONS.job_id, "in doubt"
    )
    store.connect().put(Write("lake", "in doubt", writer=writer_id), [b"ours"])
    (tmp_path / "store" / "lake" / "no body").touch()
    results_df = run_sync(OPTIONS, source, store, workspace, run="nightly").results
    assert collect_sorted_tuples(results_df, "file_id", "status", "parts_sent") == [
        ("in doubt", "uploaded", 0),
        ("no body", "skipped_exists", None),
    ]


@pytest.mark.parametrize("plain_paths", [True, False])
def test_exactly_one_concurrent_writer_succeeds_and_keeps_its_metadata(
    tmp_path, plain_paths
):
    barrier = threading.Barrier(8)

    def try_put(key: str, writer_id: int):
        def generate_chunks():
            barrier.wait(20)
            yield bytes(writer_id)

        with suppress(ObjectExists):
            request = Write(
                "lake",
                key,
                {"by": str(writer_id)},
                if_absent=True,
                writer=str(writer_id),
            )
            return FolderClient(tmp_path.as_uri(), plain_paths).put(
                request, generate_chunks()
            )

    with ThreadPoolExecutor(8) as pool:
        for key in map(str, range(20)):
            (written_object,) = filter(None, pool.map(partial(try_put, key), range(8)))
            assert (
                FolderClient(tmp_path.as_uri(), plain_paths).head("lake", key)
                == written_object
            )
    assert not list(tmp_path.rglob("*.part"))


def test_preserves_object_written_without_lock_just_before_commit(
    tmp_path, monkeypatch
):
    client = FolderClient(tmp_path.as_uri(), plain_paths=True)
    original_link = os.link
    monkeypatch.setattr(
        os,
        "link",
        lambda src, dst: Path(dst).write_bytes(b"theirs") and original_link(src, dst),
    )
    with pytest.raises(ObjectExists):
        client.put(
            Write("lake", "a", {"by": "us"}, if_absent=True, writer="us"), [b"ours"]
        )
    stored = client.head("lake", "a")
    assert (stored.size, stored.metadata, stored.writer) == (6, {}, None) and not list(
        tmp_path.rglob("*.part")
    )
