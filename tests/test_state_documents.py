"""Tests for chunked state documents against stdlib ``json``. The documents are synthetic, many deliberately malformed."""

from __future__ import annotations

import json
import random

import pyarrow.parquet as pq
import pytest
from tests.support import frame, collect_sorted_tuples
from treeferry.queries.state import export_state_document

STATE_DOCUMENT_SCHEMA = "state_path STRING, body STRING"
ENTRY_FIELDS = ("modified_time", "size", "s3_key", "etag")
EDGE_CASE_STRINGS = [
    '"',
    "\\",
    "\\" * 9,
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    "é",
    "😀",
    "～",
    "\n",
    "\b\f\r\t",
    "\0",
    "\x7f",
    "%s$1",
    "a",
]


def generate_edge_case_state(rng: random.Random, max_entries: int) -> list[tuple]:
    def random_text() -> str:
        return "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(5)))

    return [
        (file_id, random_text(), rng.choice([None, 0, 2**62]), random_text(), None)
        for file_id in {random_text(): 0 for _ in range(max_entries)}
    ]


def serialize_state(rows: list[tuple], **json_kwargs) -> str:
    return json.dumps(
        {
            "files": {
                file_id: dict(zip(ENTRY_FIELDS, values)) for file_id, *values in rows
            }
        },
        **json_kwargs,
    )


def parse_state_entries(body: str) -> list[tuple] | None:
    try:
        files = json.loads(body).get("files") or {}
    except (ValueError, AttributeError):
        return None
    rows = [
        (file_id, *map((entry or {}).get, ENTRY_FIELDS))
        for file_id, entry in files.items()
    ]
    return [row for row in rows if row[1:] != (None,) * 4]


def with_offsets(rows: list[tuple], document: str) -> list[tuple]:
    return sorted(
        ((*row, document.index(f"\n    {json.dumps(row[0])}: ") + 5) for row in rows),
        key=repr,
    )


def test_sample_state_round_trips(spark, datasets):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{datasets['sample']}/sync_state.parquet").to_pylist()
    ]
    document = serialize_state(rows, indent=2, sort_keys=True)
    expected = [(*row, len(document)) for row in with_offsets(rows, document)]
    assert (
        collect_sorted_tuples(export_state_document(spark, datasets["sample"]))
        == expected
    )
