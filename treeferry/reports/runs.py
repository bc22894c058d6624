"""Reports on past runs, computed from their logs. Log lines may be duplicated, late or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeferry.functions.times import to_utc_date
from treeferry.operators.events import EVENT_ORDER, FILE_EVENTS, extract_log_events
from treeferry.operators.skew import (
    with_row_numbers,
    with_running_total,
    with_group_aggregates,
)
from treeferry.storage import checkpoint, save

# 2 ** 14 registers per HyperLogLog sketch give a standard error below one percent.
_SKETCH_BITS = 14
_POSITIONS_PER_BLOCK = 1000


def run_history(logs: DataFrame) -> DataFrame:
    """Return one row per run, reconciling its file events against the totals it reported on completion."""
    return (
        extract_log_events(logs, ["status", "file_count", "failures"])
        .distinct()
        .groupBy("job_id", "run_id")
        .agg(
            F.expr("min(event_time) AS started_at"),
            F.expr("max(event_time) AS ended_at"),
            F.expr(
                "min_by(file_count, if(event = 'discovered_files', line_no, NULL)) AS discovered"
            ),
            F.expr(
                "count_if(event = 'file_result' AND status = 'uploaded') AS uploaded"
            ),
            F.expr(
                "count_if(event = 'file_result' AND NOT status <=> 'uploaded') AS other_results"
            ),
            F.expr("count_if(event = 'file_failed') AS failed"),
            F.expr("bool_or(event = 'run_complete') AS finished"),
            F.expr(
                "max_by(file_count, if(event = 'run_complete', line_no, NULL)) AS reported_files"
            ),
            F.expr(
                "max_by(failures, if(event = 'run_complete', line_no, NULL)) AS reported_failures"
            ),
        )
        .selectExpr(
            "* EXCEPT (finished, reported_files, reported_failures)",
            """CASE WHEN NOT finished THEN 'unfinished'
                    WHEN reported_files = uploaded + other_results + failed AND reported_failures = failed
                         THEN 'consistent'
                    ELSE 'lines_missing' END AS outcome""",
        )
    )


def find_persistent_failures(logs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Return the files that failed in at least ``min_runs`` runs of a job since their last ``file_result`` event."""
    events = save(
        extract_log_events(logs, ["file_id", "path", "error"], FILE_EVENTS).where(
            "file_id IS NOT NULL"
        )
    )
    last_result = F.expr(
        f"max(if(event = 'file_result', struct({EVENT_ORDER}), NULL)) AS last_result"
    )
    failures = with_group_aggregates(
        events,
        ["job_id", "file_id"],
        [last_result],
        ["run_id", "line_no"],
        keep="event = 'file_failed'",
    )
    return (
        failures.where(f"last_result IS NULL OR struct({EVENT_ORDER}) > last_result")
        .groupBy("job_id", "file_id")
        .agg(
            F.expr("count(DISTINCT run_id) AS failed_runs"),
            F.expr("min(event_time) AS failing_since"),
            F.expr(f"max(struct({EVENT_ORDER}, path, error)) AS last"),
        )
        .where(F.col("failed_runs") >= min_runs)
        .selectExpr(
            "* EXCEPT (last)",
            "last.event_time AS last_failed_at",
            "last.path",
            "last.error AS last_error",
        )
    )


def summarise_failure_causes(logs: DataFrame) -> DataFrame:
    """Count failures per UTC day and ``cause``, with their share of that day's file events.

    The cause is the HTTP status, ``other`` or ``unknown``.
    """
    cause_sql = r"""CASE WHEN event <> 'file_failed' THEN NULL
                     WHEN error RLIKE '^HTTP [0-9]{3}' THEN left(error, 8)
                     WHEN error <> '' THEN 'other' ELSE 'unknown' END AS cause"""
    events = (
        extract_log_events(logs, ["file_id", "error"], FILE_EVENTS)
        .select(
            "*", to_utc_date(F.col("event_time")).alias("event_day"), F.expr(cause_sql)
        )
        # Non-failure events only count towards the daily total, so null out their IDs to reduce shuffle size.
        .selectExpr(
            "run_id",
            "line_no",
            "event_day",
            "cause",
            "if(cause IS NULL, NULL, file_id) AS file_id",
            "if(cause IS NULL, NULL, job_id) AS job_id",
        )
        .distinct()
    )
    return (
        events.groupBy("event_day", "cause")
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("count(DISTINCT file_id) AS files"),
            F.expr("count(DISTINCT job_id) AS jobs"),
        )
        .withColumn(
            "share_of_day",
            F.col("failures") / F.sum("failures").over(Window.partitionBy("event_day")),
        )
        .where("cause IS NOT NULL")
    )


def _get_run_intervals(logs: DataFrame) -> DataFrame:
    return (
        extract_log_events(logs, ["status"])
        .groupBy("job_id", "run_id")
        .agg(
            F.expr("min(event_time) AS started_at"),
            F.expr("max(event_time) AS ended_at"),
            F.expr(
                "bool_or(event = 'file_result' AND status <=> 'uploaded') AS uploaded"
            ),
            F.expr("max(if(event = 'run_complete', event_time, NULL)) AS completed_at"),
        )
    )


def find_run_overlap_periods(logs: DataFrame) -> DataFrame:
    """Return one row per period in which runs of the same job overlapped, directly or transitively.

    ``peak_runs`` is the maximum number of concurrent runs. ``last_saver`` is the run that completed last, so its
    state was the one retained. A sweep line over all start and end times counts the active runs, and a new period
    begins when that count goes from 0 to 1.
    """
    endpoints = save(_get_run_intervals(logs)).selectExpr(
        "*", "posexplode(array(started_at, ended_at)) AS (is_end, instant)"
    )
    sort_keys = ["job_id", "instant", "is_end", "run_id"]
    run_starts = save(
        with_running_total(endpoints, sort_keys, "1 - 2 * is_end", "active").where(
            "is_end = 0"
        )
    )
    return (
        with_running_total(run_starts, sort_keys, "int(active = 1)", "pileup")
        .groupBy("job_id", "pileup")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("count(*) AS runs"),
            F.expr("max(active) AS peak_runs"),
            F.expr("count_if(uploaded) AS uploading_runs"),
            F.expr(
                "max(if(completed_at IS NULL, NULL, struct(completed_at, run_id))).run_id AS last_saver"
            ),
        )
        .where("runs > 1")
        .drop("pileup")
    )


def find_overlapping_runs(logs: DataFrame) -> DataFrame:
    """Return pairs of concurrent runs of the same job, which could have overwritten each other's state.

    All start and end times are sorted and numbered. Each run is joined to the runs that start between its own
    start and end positions, so the join scales with the number of overlaps rather than all pairs of runs.
    """
    runs = _get_run_intervals(logs).drop("completed_at")
    endpoints = runs.selectExpr(
        "*", "posexplode(array(started_at, ended_at)) AS (is_end, instant)"
    )
    position_ranges = checkpoint(
        with_row_numbers(endpoints, ["job_id", "instant", "is_end", "run_id"])
        .groupBy(*runs.columns)
        .agg(F.expr("min(position) AS opens"), F.expr("max(position) AS closes"))
    )
    block_size = _POSITIONS_PER_BLOCK
    covered_positions = (
        position_ranges.where("closes - opens > 1")
        .selectExpr(
            "*", f"explode(sequence(opens + 1, closes - 1, {block_size})) AS block"
        )
        .repartition("opens", "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {block_size - 1}, closes - 1))) AS position",
        )
    )
    later_runs = position_ranges.selectExpr(
        "opens AS position", "struct(run_id, started_at, ended_at, uploaded) AS later"
    )
    return covered_positions.join(later_runs, "position").selectExpr(
        "job_id",
        "least(run_id, later.run_id) AS run_a",
        "greatest(run_id, later.run_id) AS run_b",
        "later.started_at AS overlap_start",
        "least(ended_at, later.ended_at) AS overlap_end",
        "uploaded AND later.uploaded AS both_uploaded",
    )


def find_overwritten_keys(logs: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the keys that more than one file was uploaded to, and how often one file overwrote another."""
    key_columns = ["bucket", "dest_key"]
    # Prefilter so most lines skip parsing: an upload line contains either the literal status or a Unicode escape.
    candidate_lines = logs.where(F.col("line").rlike(r"uploaded|\\u"))
    uploads = save(
        extract_log_events(
            candidate_lines, ["status", "file_id", "dest_key"], ["file_result"]
        )
        .where("status = 'uploaded' AND file_id IS NOT NULL AND dest_key IS NOT NULL")
        .join(configs.where("bucket IS NOT NULL").select("job_id", "bucket"), "job_id")
        .select(*key_columns, "job_id", "file_id", "event_time", "run_id", "line_no")
    )
    conflicting_uploads = with_group_aggregates(
        uploads,
        key_columns,
        [F.expr("min(file_id) <> max(file_id) AS contested")],
        ["run_id", "line_no"],
        refine=lambda keys: keys.where("contested"),
    )
    ordered_uploads = with_row_numbers(
        conflicting_uploads.distinct(), ["event_time", "run_id", "line_no"], key_columns
    )
    previous_uploads = ordered_uploads.selectExpr(
        *key_columns, "position + 1 AS position", "file_id AS previous_file_id"
    )
    return (
        ordered_uploads.join(previous_uploads, [*key_columns, "position"], "left")
        .groupBy(*key_columns)
        .agg(
            F.expr("count(*) AS uploads"),
            F.expr("count(DISTINCT file_id) AS files"),
            F.expr("count(DISTINCT job_id) AS jobs"),
            F.expr("count_if(file_id <> previous_file_id) AS takeovers"),
            F.expr("max_by(file_id, position) AS last_file_id"),
            F.expr("max(event_time) AS last_upload_at"),
        )
    )


def estimate_daily_distinct_files(logs: DataFrame) -> DataFrame:
    """Estimate, per UTC day, the distinct files processed that day and in the trailing week, and uploaded that day.

    Each day is aggregated once into a HyperLogLog sketch, and a week is the union of seven daily sketches.
    """
    daily_sketches = (
        extract_log_events(logs, ["file_id", "status"], FILE_EVENTS)
        .where("file_id IS NOT NULL")
        .select(
            to_utc_date(F.col("event_time")).alias("event_day"),
            F.expr("xxhash64(file_id) AS file"),
            F.expr("event = 'file_result' AND status = 'uploaded' AS uploaded"),
        )
        .groupBy("event_day")
        .agg(
            F.expr(f"hll_sketch_agg(file, {_SKETCH_BITS}) AS files"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(if(uploaded, file, NULL), {_SKETCH_BITS})) AS uploaded_files"
            ),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(F.expr("date_add(event_day, age) AS event_day"))
        .agg(
            F.expr("max(if(age = 0, hll_sketch_estimate(files), NULL)) AS day_files"),
            F.expr("hll_sketch_estimate(hll_union_agg(files)) AS week_files"),
            F.expr("max(if(age = 0, uploaded_files, NULL)) AS uploaded_files"),
        )
        .where("day_files IS NOT NULL")
    )
