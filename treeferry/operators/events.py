"""Serialize run results as JSON Lines events, and parse those events from logs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeferry.functions.text import (
    json_number_to_long,
    with_json_object,
    with_column_evaluated_once,
)
from treeferry.functions.times import parse_timestamp, to_utc_date
from treeferry.storage import save

RUN_EVENTS = ("discovered_files", "run_complete")
FILE_EVENTS = ("file_result", "file_failed")
ALL_EVENTS = RUN_EVENTS + FILE_EVENTS

# SQL sort keys for a job's events.
EVENT_ORDER = "event_time, run_id, line_no"

# Maps each typed event column to its source JSON keys.
_JSON_FIELDS = {
    "level": ("level",),
    "status": ("status",),
    "file_id": ("file_id",),
    "dest_key": ("s3_key",),
    "etag": ("etag",),
    "path": ("path",),
    "error": ("error",),
    "file_count": ("count", "discovered"),
    "failures": ("failures",),
}
EVENT_FIELDS = tuple(_JSON_FIELDS)
# Additional fields that appear only in a workspace's audit log.
AUDIT_FIELDS = ("run", "job_id", "listed_as")
_JSON_FIELDS |= {name: (name,) for name in AUDIT_FIELDS}

_NUMERIC_FIELD_EXPRS = {
    "file_count": "decode(json.event, 'discovered_files', json.count, 'run_complete', json.discovered)",
    "failures": "json.failures",
    "job_id": "json.job_id",
}


def parse_log_lines(
    lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse each ``line``, adding ``event``, ``event_time``, ``fields`` and ``problem`` (null for valid events)."""
    json_keys = [
        "event",
        "timestamp",
        *(key for name in fields for key in _JSON_FIELDS[name]),
    ]
    columns = {"event": F.col("json.event")}
    for name in fields:
        is_numeric = name in _NUMERIC_FIELD_EXPRS
        columns[name] = (
            json_number_to_long(F.expr(_NUMERIC_FIELD_EXPRS[name]))
            if is_numeric
            else F.col(f"json.{_JSON_FIELDS[name][0]}")
        )
    problem_expr = f"""CASE WHEN json IS NULL THEN 'not one complete JSON object'
                       WHEN event IS NULL OR event NOT IN {ALL_EVENTS} THEN 'unknown event'
                       WHEN event_time IS NULL THEN 'no valid timestamp' END"""
    parsed = with_json_object(
        lines, F.col("line"), ", ".join(f"`{key}` STRING" for key in json_keys), "json"
    )
    return (
        with_column_evaluated_once(
            parsed, "event_time", parse_timestamp(F.col("json.timestamp"))
        )
        .withColumns(columns)
        .withColumn("problem", F.expr(problem_expr))
        .drop("json")
    )


def load_events(logs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate log lines, write them as two tables under ``path``, and return (events, quarantine).

    ``table=events`` is partitioned by UTC ``event_day``. ``table=quarantine`` holds the raw invalid lines
    with their ``problem``. A single write populates both tables, so each line is parsed only once.
    """
    key_columns = ["run_id", "line_no", "job_id"]
    parsed = parse_log_lines(logs.select(*key_columns, "line"))
    is_event = F.col("problem").isNull()
    classified = parsed.withColumns(
        {
            "line": F.when(~is_event, F.col("line")),
            "table": F.when(is_event, "events").otherwise("quarantine"),
            "event_day": F.when(is_event, to_utc_date(F.col("event_time"))),
        }
    )
    saved = save(classified.distinct(), path, partition_by=["table", "event_day"])
    events = saved.where("table = 'events'").select(
        *key_columns, "event", "event_time", *EVENT_FIELDS, "event_day"
    )
    return events, saved.where("table = 'quarantine'").select(
        *key_columns, "line", "problem"
    )


def prefilter_log_lines(logs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Use a substring filter to drop most lines that can't be events of the given ``kinds`` before parsing."""
    if set(FILE_EVENTS) <= set(kinds):
        return logs
    # Most lines are file events. A matching line must contain its event type or a Unicode escape, so skip parsing the rest.
    return logs.where(reduce(or_, map(F.col("line").contains, [*kinds, "\\u"])))


def extract_log_events(
    logs: DataFrame, fields: Sequence[str] = (), kinds: Sequence[str] = ALL_EVENTS
) -> DataFrame:
    """Extract events of the given ``kinds`` from a batch or stream of log lines, without deduplicating.

    Request only the ``fields`` you need, to keep rows narrow for ``distinct`` and shuffles.
    """
    return (
        parse_log_lines(prefilter_log_lines(logs, kinds), fields)
        .where(F.col("event").isin(*kinds) & F.col("event_time").isNotNull())
        .select("job_id", "run_id", "line_no", "event", "event_time", *fields)
    )


def _format_event_json(
    run_id: str,
    event: str,
    level: str,
    field_exprs: str,
    time_expr: str = "current_timestamp()",
) -> Column:
    """Serialize an event as JSON, in the format read by :func:`parse_log_lines`."""
    timestamp = F.date_format(F.expr(time_expr), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    header = {
        "event": F.lit(event),
        "level": F.lit(level),
        "timestamp": timestamp,
        "run": F.lit(run_id),
    }
    header_columns = [value.alias(name) for name, value in header.items()]
    return F.to_json(
        F.struct(*header_columns, "job_id", *map(F.expr, field_exprs.split(", ")))
    )


def format_file_events(results: DataFrame, run_id: str) -> DataFrame:
    """Return one event ``line`` per file, timestamped when its copy finished, or now if no copy was needed."""
    time_expr = "coalesce(finished_at, current_timestamp())"
    failed_event = _format_event_json(
        run_id, "file_failed", "error", "file_id, path, error", time_expr
    )
    result_event = _format_event_json(
        run_id,
        "file_result",
        "info",
        "status, file_id, dest_key AS s3_key, etag, path AS listed_as",
        time_expr,
    )
    return results.select(
        F.when(F.col("status") == "failed", failed_event)
        .otherwise(result_event)
        .alias("line")
    )


def format_discovery_events(summary: DataFrame, run_id: str) -> DataFrame:
    """Return one ``discovered_files`` event line per job in ``summary``."""
    return summary.select(
        _format_event_json(
            run_id, "discovered_files", "info", "discovered AS count"
        ).alias("line")
    )


def format_completion_events(summary: DataFrame, run_id: str) -> DataFrame:
    """Return one ``run_complete`` event line per job in ``summary``."""
    return summary.select(
        _format_event_json(
            run_id, "run_complete", "info", "discovered, failures"
        ).alias("line")
    )
