"""Tests that invalid input is quarantined intact, once, with a reason. The data is synthetic and deliberately malformed."""

from __future__ import annotations

from datetime import date

from tests.support import frame, collect_sorted_tuples, utc
from treeferry.operators.events import load_events
from treeferry.streaming.ingest import ListingIngest

API_RESPONSES = [
    {
        "request_id": 1,
        "http_status": 200,
        "body": '{"files": [{"id": "a", "name": "a"}]}',
    },
    {
        "request_id": 2,
        "http_status": 200,
        "body": '{"files": [{"id": "b", "name": "b"}, {"id',
    },
    {
        "request_id": 3,
        "http_status": 429,
        "body": '{"files": [{"id": "c", "name": "c"}]}',
    },
    {"request_id": 4, "http_status": 200, "body": None},
]
EXPECTED_REJECTED_ROWS = [
    (2, API_RESPONSES[1]["body"], "not one complete JSON object"),
    (3, API_RESPONSES[2]["body"], "HTTP 429"),
    (4, None, "no body"),
]


def _make_listing_pages(spark):
    pages = [
        {**response, "folder_id": "d", "fetched_at": utc(2025, 3, 1)}
        for response in API_RESPONSES
    ]
    return frame(spark, "listing_pages", pages * 2)


def test_streaming_ingest_quarantines_invalid_pages(spark, tmp_path):
    job = ListingIngest(spark, str(tmp_path))
    job.publish(job.transform(_make_listing_pages(spark)), "batch-0")
    assert (
        collect_sorted_tuples(job.quarantine.read(), "request_id", "body", "problem")
        == EXPECTED_REJECTED_ROWS
    )
    assert collect_sorted_tuples(job.result(), "file_id") == [("a",)]


def test_load_events_partitions_by_day_and_quarantines_invalid_lines(spark, tmp_path):
    lines = [
        '{"event": "run_complete", "timestamp": "2025-03-02T01:00:00+02:00"}',
        '{"event": "run_complete", "timestamp": "2025-03-02T00:00:00Z"}',
        '{"event": "run_complete", "timestamp": "noon"}',
        '{"event": "heartbeat", "timestamp": "2025-03-02T00:00:00Z"}',
        "plain text",
    ]
    logs = [
        {"job_id": 1, "run_id": 1, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]
    events_df, quarantine_df = load_events(
        frame(spark, "run_logs", logs * 2), str(tmp_path / "logs")
    )

    assert collect_sorted_tuples(events_df, "line_no", "event_day") == [
        (0, date(2025, 3, 1)),
        (1, date(2025, 3, 2)),
    ]
    partitions = sorted(
        path.name for path in (tmp_path / "logs" / "table=events").iterdir()
    )
    assert partitions == ["event_day=2025-03-01", "event_day=2025-03-02"]
    assert collect_sorted_tuples(quarantine_df, "line_no", "line", "problem") == [
        (2, lines[2], "no valid timestamp"),
        (3, lines[3], "unknown event"),
        (4, lines[4], "not one complete JSON object"),
    ]
