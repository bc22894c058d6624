"""Test that a job with max_files selects the same files as a full listing and stops at the depth where it hits the limit."""

from __future__ import annotations

import pytest
from tests.support import folder, frame, item, collect_sorted_tuples
from treeferry import SyncOptions
from treeferry.operators import early_stop
from treeferry.operators.jobs import valid_jobs
from treeferry.operators.manifest import build_job_manifest
from treeferry.operators.tree import catalog_links
from treeferry.sources.table_source import TableSource


def test_counts_duplicate_path_across_depths_once_and_shared_file_per_path(
    spark, no_broadcasts
):
    catalog = [
        folder("ab", "a/b", "root"),
        folder("a", "a", "root"),
        folder("b", "b", "a"),
        folder("c", "c", "b"),
    ]
    catalog += [
        item("same", "x", "ab", "b"),
        item("shared", "y", "c", "root"),
        folder("unneeded", "d", "c"),
    ]
    jobs_df = valid_jobs(
        frame(
            spark,
            "sync_configs",
            [dict(job_id=1, folder_id="root", bucket="lake", max_files=3)],
        )
    )
    cost_df = early_stop.compute_listing_cost(
        TableSource(frame(spark, "source_catalog", catalog)), jobs_df
    )
    assert collect_sorted_tuples(cost_df) == [
        (1, 3, True, "shared", "a/b/c/y", 4, 5, 9)
    ]


@pytest.mark.parametrize("max_files", [3, 1000])
def test_limited_manifest_matches_full_listing_for_cyclic_diamond_chain(
    spark, monkeypatch, max_files
):
    monkeypatch.setattr(early_stop, "_MAX_WAYS", 1)
    catalog = [item("bottom", "f", "l2", "r2", "r0"), item("top", "g", "l1")]
    for level, parents in enumerate([("root",), ("l0", "r0"), ("l1", "r1")]):
        catalog += [
            folder(f"l{level}", "d", *parents),
            folder(f"r{level}", "d", *parents, *["l2"] * (level == 0)),
        ]
    catalog_df = frame(spark, "source_catalog", catalog)
    options = SyncOptions("root", "lake", max_files=max_files)
    manifest_df = early_stop.build_limited_manifest(
        spark, TableSource(catalog_df), options
    )
    assert collect_sorted_tuples(manifest_df) == collect_sorted_tuples(
        build_job_manifest(catalog_links(catalog_df), options)
    )
