"""Tests that listing-based probing matches per-key HEAD results while making far fewer requests."""

from __future__ import annotations

import json
import random
import sys
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark import cloudpickle
from tests.support import frame, get_peak_concurrency, collect_sorted_tuples
from treeferry.sinks.client import Write
from treeferry.sinks.folder import FolderClient, FolderStore
from treeferry.sinks.probing import NO_RESPONSE_STATUS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY_SCHEMA = "job_id BIGINT, concurrency INT, bucket STRING, dest_key STRING"


class RecordingClient:
    """Client wrapper that logs each call's start and end time. It can deny listing to simulate a bucket policy."""

    def __init__(self, connect, log_path: str, may_list: bool):
        self.client = connect()
        self.log = log_path
        self.may_list = may_list

    def _call(self, kind: str, func):
        started_at = time.monotonic()
        try:
            time.sleep(0.002 if self.may_list else 0)
            return func()
        finally:
            with open(self.log, "a") as log_file:
                log_file.write(
                    json.dumps(
                        {
                            "kind": kind,
                            "started_at": started_at,
                            "finished_at": time.monotonic(),
                        }
                    )
                    + "\n"
                )

    def head(self, bucket, key):
        return self._call("head", partial(self.client.head, bucket, key))

    def find_absent(self, bucket, keys):
        if not self.may_list:
            raise PermissionError
        return self._call("list", lambda: list(self.client.find_absent(bucket, keys)))


@pytest.mark.parametrize("plain_paths", [True, False])
def test_listing_probe_matches_head_probe_with_fewer_requests_within_concurrency_limit(
    spark, tmp_path, plain_paths
):
    store = FolderStore(spark, str(tmp_path / "store"), plain_paths)
    results = {}
    keys = [f"in/é{n % 7}/f{n}" for n in range(3000)]
    client, connect = store.connect(), store.connect
    for key in keys[:60]:
        client.put(Write("lake", key), [key.encode()])
    # Deliberately corrupt one metadata file to make its object unreadable.
    Path(client.paths("lake", keys[0])[1]).write_text("{")
    keys += ["in/../up", "in//x", "in/é0", f"{keys[1]}/a", f"{keys[1]}/b"]
    keys += ["in/é0/" + "x" * 300, "in/é0/\0", keys[5], ""]
    keys_df = frame(
        spark,
        KEY_SCHEMA,
        [(1, 3, "lake", key) for key in keys]
        + [(1, 3, "other", key) for key in keys[:30]],
    )

    for may_list in (False, True):
        store.connect = partial(
            RecordingClient, connect, str(tmp_path / f"{may_list}.log"), may_list
        )
        results[may_list] = collect_sorted_tuples(store.probe(keys_df))
    assert results[True] == results[False] and len(results[True]) == len(keys) + 30
    statuses = [row[4] for row in results[True]]
    assert statuses.count(200) == 60 and statuses.count(NO_RESPONSE_STATUS) >= (
        4 if plain_paths else 1
    )
    calls = [
        json.loads(line) for line in (tmp_path / "True.log").read_text().splitlines()
    ]
    assert len(calls) < len(keys) / 25 and get_peak_concurrency(calls) <= 3


def test_listing_stops_early_when_directory_is_far_larger_than_key_set(tmp_path):
    (tmp_path / "lake").mkdir()
    for n in range(2500):
        (tmp_path / "lake" / str(n)).touch()
    client = FolderClient(tmp_path.as_uri(), plain_paths=True)
    assert list(client.find_absent("lake", ["a", "b"])) == []
    assert list(client.find_absent("lake", ["7", "a", "b"])) == ["a", "b"]
