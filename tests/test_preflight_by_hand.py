"""Tests for the preflight reports on a small synthetic folder tree, with hand-computed expected results."""

from __future__ import annotations

import pytest

from tests.support import (
    folder,
    item,
    collect_records,
    collect_sorted_tuples,
    write_tables,
)
from treeferry.queries import health

CHUNK_SIZE_BYTES = 8 << 20
LONG_NAME = "é" * 508


def key(path: str) -> str:
    return f"raw/drive/{path}"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    catalog = [
        folder("d1", "d", "root"),
        folder("d2", "d", "root"),
        folder("e", "e", "root"),
    ]
    catalog += [
        item("both", "x", "d1", "e", size=10),
        item("twin", "x", "d2", size=CHUNK_SIZE_BYTES + 1),
    ]
    catalog += [
        item("slashed", "d/x", "root", size=1),
        item("upper", "X", "d1", size=2 * CHUNK_SIZE_BYTES + 1),
    ]
    catalog += [
        item("plain", "d", "root"),
        item("dots", "..", "e", size=100),
        item("open", "tab\t/", "e", size=0),
    ]
    catalog += [item("long", LONG_NAME, "root", size=1000)]
    state = [
        ("both", None, 10, key("d/x"), "tag"),
        ("dots", None, 99, key("e/.."), "tag"),
    ]
    objects = [{"bucket": "lake-raw", "dest_key": key("e/.."), "head_status": 200}]
    objects += [{"bucket": "elsewhere", "dest_key": key("d"), "head_status": 200}]
    tables = {"source_catalog": catalog, "sync_state": state, "dest_objects": objects}
    return write_tables(tmp_path_factory.mktemp("tree"), tables)


def test_key_collisions_count_each_path_and_pick_owner_by_listing_order(
    spark, data_dir
):
    assert collect_sorted_tuples(health.key_collisions(spark, data_dir)) == [
        ("flattened", key("x"), 4, 3, "slashed", "both"),
        ("preserved", key("d/x"), 3, 3, "slashed", "twin"),
    ]


def test_unsafe_keys_have_exactly_the_expected_flags(spark, data_dir):
    records = collect_records(health.unsafe_keys(spark, data_dir))
    assert {
        row["dest_key"]: [flag for flag, is_set in row.items() if is_set is True]
        for row in records
    } == {
        key(LONG_NAME): ["too_long"],
        key("e/.."): ["dot_segment"],
        key("e/tab\t/"): ["empty_segment", "control_char"],
        key("d"): ["is_parent"],
        key("d/x"): ["case_clash"],
        key("d/X"): ["case_clash"],
    }


def test_sync_backlog_merges_same_named_folders_and_counts_each_path(spark, data_dir):
    assert collect_sorted_tuples(health.sync_backlog(spark, data_dir)) == [
        ("", 2, 0, 0, 2, 1000, 1000, 0.0),
        ("d", 4, 1, 0, 3, 3 * CHUNK_SIZE_BYTES + 13, 3 * CHUNK_SIZE_BYTES + 3, 1 / 4),
        ("e", 3, 1, 1, 1, 110, 100, 1 / 3),
    ]


def test_request_estimate_counts_downloads_only_for_owners_of_absent_keys(
    spark, data_dir
):
    request_counts = dict(
        collect_sorted_tuples(health.request_estimate(spark, data_dir))
    )
    assert request_counts == {
        "list": 4,
        "probe": 7,
        "upload": 5,
        "download_chunk": 7,
        "confirm": 5,
    }
