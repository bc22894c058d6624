"""Tests for the reports on small synthetic inputs, with hand-computed expected results."""

from __future__ import annotations

import hashlib
import json
from datetime import date, timedelta

import pytest

from tests.support import folder, frame, item, collect_sorted_tuples, utc
from treeferry.operators.jobs import valid_jobs
from treeferry.operators.tree import catalog_links
from treeferry.reports import folders, jobs, objects, runs


def at(minute: int):
    return utc(2025, 1, 1, 0, minute)


def log(spark, *events: tuple):
    """Build a log DataFrame from (job_id, run_id, minute, event, extra fields) tuples, duplicating every line."""
    rows = [
        (
            job_id,
            run_id,
            line_no,
            json.dumps(
                {"timestamp": at(minute).isoformat(), "event": event, **dict(*extra)}
            ),
        )
        for line_no, (job_id, run_id, minute, event, *extra) in enumerate(events)
    ]
    return frame(
        spark, "job_id BIGINT, run_id BIGINT, line_no INT, line STRING", rows * 2
    )


def run(
    job_id: int, run_id: int, start: int, end: int, last_event: str = "run_complete"
) -> list[tuple]:
    status = {"status": "uploaded"} if last_event == "file_result" else {}
    return [
        (job_id, run_id, start, "discovered_files"),
        (job_id, run_id, end, last_event, status),
    ]


RUNS = [
    *run(1, 1, 0, 10),
    *run(1, 2, 10, 20),
    *run(1, 3, 15, 20),
    *run(1, 4, 20, 25, "file_result"),
    *run(1, 5, 26, 30),
    *run(2, 6, 0, 9, "file_failed"),
    *run(2, 7, 5, 5, "file_failed"),
]


def test_adjacent_and_transitively_overlapping_runs_merge_into_one_period(spark):
    assert collect_sorted_tuples(runs.find_run_overlap_periods(log(spark, *RUNS))) == [
        (1, at(0), at(25), 4, 3, 1, 3),
        (2, at(0), at(9), 2, 2, 0, None),
    ]


def test_overlapping_runs_include_zero_length_overlaps(spark):
    assert collect_sorted_tuples(
        runs.find_overlapping_runs(log(spark, *RUNS)),
        "run_a",
        "run_b",
        "overlap_start",
        "overlap_end",
    ) == [
        (1, 2, at(10), at(10)),
        (2, 3, at(15), at(20)),
        (2, 4, at(20), at(20)),
        (3, 4, at(20), at(20)),
        (6, 7, at(5), at(5)),
    ]


def test_run_is_consistent_only_if_event_counts_reconcile(spark):
    consistent = [
        (1, 1, 0, "discovered_files", {"count": 2}),
        (1, 1, 1, "file_result", {"status": "uploaded"}),
    ]
    consistent += [
        (1, 1, 2, "file_failed"),
        (1, 1, 3, "run_complete", {"discovered": 2, "failures": 1}),
    ]
    incomplete = [
        (1, 2, 4, "run_complete", {"discovered": 0}),
        (2, 3, 5, "file_result"),
    ]
    assert collect_sorted_tuples(
        runs.run_history(log(spark, *consistent, *incomplete))
    ) == [
        (1, 1, at(0), at(3), 2, 1, 0, 1, "consistent"),
        (1, 2, at(4), at(4), None, 0, 0, 0, "lines_missing"),
        (2, 3, at(5), at(5), None, 0, 1, 0, "unfinished"),
    ]


def test_any_file_result_resets_consecutive_failures(spark):
    event_types = [
        "file_failed",
        "file_result",
        "file_failed",
        "file_failed",
        "file_failed",
    ]
    events = [
        (1, n, n, event, {"file_id": "f", "error": f"error {n}"})
        for n, event in enumerate(event_types)
    ]
    events += [
        (1, n // 2, n, "file_failed", {"file_id": "two runs only"}) for n in range(4)
    ]
    assert collect_sorted_tuples(
        runs.find_persistent_failures(log(spark, *events))
    ) == [(1, "f", 3, at(2), at(4), None, "error 4")]


def test_failure_causes_match_exact_http_status_and_share_is_of_all_file_events(spark):
    errors = [
        "HTTP 429 slow down",
        "HTTP 4290",
        " HTTP 429",
        "http 500",
        "HTTP 50",
        "",
        None,
    ]
    events = [
        (n % 2, n, n, "file_failed", {"file_id": "f", "error": error})
        for n, error in enumerate(errors)
    ]
    events += [(1, 9, 9, "file_result"), (1, 9, 9, "run_complete")]
    assert collect_sorted_tuples(
        runs.summarise_failure_causes(log(spark, *events))
    ) == [
        (date(2025, 1, 1), "HTTP 429", 2, 1, 2, 2 / 8),
        (date(2025, 1, 1), "other", 3, 1, 2, 3 / 8),
        (date(2025, 1, 1), "unknown", 2, 1, 2, 2 / 8),
    ]


def test_overwrites_are_counted_across_jobs_sharing_a_bucket(spark):
    uploads = [
        (1, 0, "a"),
        (2, 1, "a"),
        (1, 2, "b"),
        (2, 2, "a"),
        (3, 3, "b"),
        (4, 4, "c"),
        (1, 5, None),
    ]
    events = [
        (
            job_id,
            run_id,
            minute,
            "file_result",
            {"status": "uploaded", "file_id": file_id, "s3_key": "k"},
        )
        for run_id, (job_id, minute, file_id) in enumerate(uploads)
    ]
    buckets = {1: "one", 2: "one", 3: "two", 4: None}
    configs_df = frame(
        spark,
        "sync_configs",
        [{"job_id": n, "bucket": bucket} for n, bucket in buckets.items()],
    )
    assert collect_sorted_tuples(
        runs.find_overwritten_keys(log(spark, *events), configs_df)
    ) == [("one", "k", 4, 2, 2, 2, "a", at(2))]


def test_lag_percentiles_are_discrete_and_include_negative_lags(spark):
    def make_object(
        key: str,
        lag_seconds: float,
        modified_time: str = "2025-02-01T01:00:00+01:00",
        head_status: int = 200,
    ) -> dict:
        head_fields = {
            "last_modified": utc(2025, 2, 1) + timedelta(seconds=lag_seconds),
            "head_status": head_status,
        }
        return {
            "bucket": "b",
            "dest_key": key,
            "metadata": [("drive_modified_time", modified_time)],
            **head_fields,
        }

    rows = [
        make_object(f"k{seconds}", seconds) for seconds in (-0.5, 1, 2, 86400, 86401)
    ]
    rows += [
        make_object("no such day", 9, "2025-02-30T00:00:00Z"),
        make_object("unreadable", 9, head_status=403),
    ]
    assert collect_sorted_tuples(
        objects.compute_sync_lag(frame(spark, "dest_objects", rows))
    ) == [
        ("b", date(2025, 1, 1), 1, -0.5, -0.5, -0.5, 0),
        ("b", date(2025, 2, 1), 4, 2.0, 86401.0, 86401.0, 1),
    ]


def test_sample_includes_every_bucket_with_a_readable_object(spark):
    keys = sorted(
        (f"k{n}" for n in range(51)),
        key=lambda key: hashlib.sha256(key.encode()).hexdigest(),
    )
    rows = [{"bucket": "large", "dest_key": key, "head_status": 200} for key in keys]
    rows += [
        {"bucket": f"answers {status}", "dest_key": "k", "head_status": status}
        for status in (200, 403)
    ]
    sample_df = objects.sample_objects(frame(spark, "dest_objects", rows))
    assert set(
        collect_sorted_tuples(
            sample_df, "bucket", "dest_key", "bucket_objects", "weight"
        )
    ) == {
        ("large", keys[0], 51, 25.5),
        ("large", keys[1], 51, 25.5),
        ("answers 200", "k", 1, 1.0),
    }


TREE = [
    folder("a", "a", "root", "b"),
    folder("b", "b", "a"),
    folder("c", "c", "a", "b"),
    folder("bin", "bin", "c", trashed=True),
    folder("lost", "lost", "bin"),
    item("shared", "shared", "b", "c", "c", None, size=10),
    item("unsized", "unsized", "c"),
    item("top", "top", "a", size=1),
    item("gone", "gone", "a", size=100, trashed=True),
]


def test_job_coverage_traverses_cycles_but_not_trashed_folders(spark):
    job_folders = {
        1: "a",
        2: "b",
        3: "c",
        4: "c",
        5: "lost",
        6: "nowhere",
        7: "nowhere",
        8: "root",
    }
    configs = [
        {"job_id": n, "folder_id": folder_id, "bucket": "b", "is_recursive": n != 8}
        for n, folder_id in job_folders.items()
    ]
    jobs_df = valid_jobs(
        frame(spark, "sync_configs", [*configs, {"job_id": 0, "folder_id": "a"}])
    )
    assert collect_sorted_tuples(
        jobs.compute_job_coverage(
            jobs_df, catalog_links(frame(spark, "source_catalog", TREE))
        )
    ) == [
        (1, 1, 3, 2, 1),
        (2, 1, 3, 1, 1),
        (3, 3, 1, 4, 0),
        (4, 3, 1, 3, 0),
        (5, 0, 0, None, None),
        (6, 1, 1, 7, 0),
        (7, 1, 1, 6, 0),
        (8, 0, 0, None, None),
    ]


def test_only_recursive_jobs_cover_subfolders(spark):
    job_specs = [
        (1, "b", True),
        (2, "c", False),
        (3, "a", False),
        (4, "lost", True),
        (5, "c", None),
    ]
    configs = [
        {"job_id": n, "folder_id": folder_id, "bucket": "b", "is_recursive": recursive}
        for n, folder_id, recursive in job_specs
    ]
    links_df = catalog_links(frame(spark, "source_catalog", TREE))
    result_df = jobs.nested_jobs(
        valid_jobs(frame(spark, "sync_configs", configs)), links_df
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 2, 1),
        (1, 3, 1),
        (1, 5, 1),
        (2, 5, 0),
        (5, 2, 0),
    ]


UNREACHABLE_ITEMS = [
    folder("ring", "ring", "ring", "ring"),
    item("orphan", "orphan", None),
    item("stray", "stray", "nowhere", "top"),
    item("rescued", "rescued", "nowhere", "bin", "c"),
]


def test_unreachable_items_report_first_matching_reason(spark):
    result_df = folders.find_unreachable_items(
        frame(spark, "source_catalog", TREE + UNREACHABLE_ITEMS)
    )
    assert collect_sorted_tuples(result_df, "file_id", "is_folder", "reason") == [
        ("bin", True, "trashed"),
        ("gone", False, "trashed"),
        ("lost", True, "under_trash"),
        ("orphan", False, "no_parent"),
        ("ring", True, "cut_off"),
        ("stray", False, "lost_parent"),
    ]


def test_folder_cycles_exclude_descendants_outside_the_cycle(spark):
    result_df = folders.find_folder_cycles(
        frame(spark, "source_catalog", TREE + UNREACHABLE_ITEMS)
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", "a", 2, True),
        ("b", "a", 2, True),
        ("ring", "ring", 1, False),
    ]


def test_heavy_hitter_folders_count_distinct_untrashed_links(spark):
    result_df = folders.find_heavy_hitter_folders(
        frame(spark, "source_catalog", TREE), one_in=5
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", 3, 10),
        ("b", 3, 10),
        ("c", 2, 10),
    ]


@pytest.mark.parametrize("most_ancestors", [16, 0])
def test_folder_sizes_count_every_item_once(spark, monkeypatch, most_ancestors):
    monkeypatch.setattr(folders, "_MOST_ANCESTORS_ON_AVERAGE", most_ancestors)
    assert collect_sorted_tuples(
        folders.compute_folder_sizes(frame(spark, "source_catalog", TREE))
    ) == [
        ("a", 3, 2, 11, 1),
        ("b", 3, 2, 11, 1),
        ("c", 2, 0, 10, 1),
        ("lost", 0, 0, 0, 0),
    ]


def test_folder_sizes_handle_deeply_nested_folders(spark):
    depth = 20_000
    catalog = [folder(f"d{n}", "d", f"d{n - 1}") for n in range(depth)] + [
        item("leaf", "f", f"d{depth - 1}", size=7)
    ]
    sizes = collect_sorted_tuples(
        folders.compute_folder_sizes(frame(spark, "source_catalog", catalog))
    )
    assert set(sizes) == {(f"d{n}", 1, depth - 1 - n, 7, 0) for n in range(depth)}


def test_duplicate_folders_match_on_relative_paths_regardless_of_nesting_or_repeats(
    spark,
):
    catalog = [
        folder(name, name, "root")
        for name in ("flat", "nested", "twice", "other", "unsure", "void", "void2")
    ]
    catalog += [
        folder(folder_id, "d", parent_id)
        for folder_id, parent_id in [("n", "nested"), ("t1", "twice"), ("t2", "twice")]
    ]
    catalog += [
        folder("e", "empty", "nested"),
        item("f0", "d/x", "flat", "unsure", md5_checksum="1"),
    ]
    catalog += [
        item("f1", "x", "n", "t1", md5_checksum="1"),
        item("f2", "x", "t2", md5_checksum="1"),
    ]
    catalog += [item("f3", "e/x", "other", md5_checksum="1"), item("f4", "y", "unsure")]
    assert collect_sorted_tuples(
        folders.find_duplicate_folders(frame(spark, "source_catalog", catalog))
    ) == [
        ("flat", "flat", 3, 1),
        ("n", "n", 3, 1),
        ("nested", "flat", 3, 1),
        ("t1", "n", 3, 1),
        ("t2", "n", 3, 1),
        ("twice", "flat", 3, 1),
    ]


def test_duplicate_folders_handle_deeply_nested_folders(spark):
    depth = 20_000
    catalog = [folder(f"d{n}", "d", f"d{n - 1}") for n in range(depth)] + [
        folder("copy", "copy", "root")
    ]
    catalog += [item(f"f{n}", "f", f"d{n}", md5_checksum=str(n)) for n in range(depth)]
    catalog += [item("f", "f", "copy", md5_checksum=str(depth - 1))]
    duplicates = collect_sorted_tuples(
        folders.find_duplicate_folders(frame(spark, "source_catalog", catalog))
    )
    assert duplicates == [("copy", "copy", 2, 1), (f"d{depth - 1}", "copy", 2, 1)]


def test_job_freshness_classifies_job_health(spark):
    clean, failing = {"failures": 0}, {"failures": 1}
    events = [
        (1, 1, 1, "run_complete", clean),
        (1, 2, 2, "run_complete", failing),
        (2, 3, 3, "discovered_files"),
    ]
    events += [(3, 4, 1, "run_complete", failing), (3, 5, 3, "run_complete", clean)]
    configs_df = frame(
        spark, "sync_configs", [{"job_id": job_id} for job_id in (1, 2, 3, 4)]
    )
    assert collect_sorted_tuples(
        jobs.compute_job_freshness(configs_df, log(spark, *events))
    ) == [
        (1, 2, at(2), at(1), "failing"),
        (2, 1, None, None, "never_completed"),
        (3, 2, at(3), at(3), "healthy"),
        (4, 0, None, None, "never_ran"),
    ]
    silent_df = jobs.compute_job_freshness(
        configs_df, log(spark, *events), silent_after_hours=0
    ).where("health = 'silent'")
    assert collect_sorted_tuples(silent_df, "job_id") == [(1,)]
