"""DuckDB reference queries for the jobs in :mod:`treeferry.queries.history`."""

from treeferry.queries.shared_sql import EVENTS, SCANNED_FILES, build_query, to_utc_date

PARSE_RUN_LOGS = build_query(EVENTS, "SELECT * FROM events_read")

RUN_HISTORY = build_query(
    EVENTS,
    """runs AS (
        SELECT job_id, run_id, min(event_time) AS started_at, max(event_time) AS ended_at,
               first(file_count ORDER BY line_no) FILTER (event = 'discovered_files') AS discovered,
               count(*) FILTER (event = 'file_result' AND status = 'uploaded') AS uploaded,
               count(*) FILTER (event = 'file_result' AND status IS DISTINCT FROM 'uploaded') AS other_results,
               count(*) FILTER (event = 'file_failed') AS failed,
               last({'files': file_count, 'failures': failures} ORDER BY line_no) FILTER (event = 'run_complete')
                   AS report
        FROM events_read GROUP BY job_id, run_id)""",
    """SELECT * EXCLUDE (report),
              CASE WHEN report IS NULL THEN 'unfinished'
                   WHEN report.files = uploaded + other_results + failed AND report.failures = failed THEN 'consistent'
                   ELSE 'lines_missing' END AS outcome
       FROM runs""",
)

PERSISTENT_FAILURES = build_query(
    EVENTS,
    """streaks AS (
        SELECT * FROM file_events WHERE file_id IS NOT NULL
        QUALIFY bool_and(event = 'file_failed') OVER (
            PARTITION BY job_id, file_id ORDER BY event_time DESC, run_id DESC, line_no DESC))""",
    """SELECT job_id, file_id, count(DISTINCT run_id) AS failed_runs, min(event_time) AS failing_since,
              max(event_time) AS last_failed_at, last(path ORDER BY event_time, run_id, line_no) AS path,
              last(error ORDER BY event_time, run_id, line_no) AS last_error
       FROM streaks GROUP BY job_id, file_id HAVING failed_runs >= 3""",
)

FAILURE_CAUSES = build_query(
    EVENTS,
    f"""dated AS (
        SELECT *, {to_utc_date("event_time")} AS event_day, count(*) OVER (PARTITION BY event_day) AS day_events
        FROM file_events)""",
    """SELECT event_day,
              CASE WHEN regexp_matches(error, '^HTTP [0-9]{3}') THEN error[1:8]
                   WHEN coalesce(error, '') = '' THEN 'unknown' ELSE 'other' END AS cause,
              count(*) AS failures, count(DISTINCT file_id) AS files, count(DISTINCT job_id) AS jobs,
              count(*) / max(day_events) AS share_of_day
       FROM dated WHERE event = 'file_failed' GROUP BY ALL""",
)

OVERLAPPING_RUNS = build_query(
    EVENTS,
    """runs AS (
        SELECT job_id, run_id, min(event_time) AS started_at, max(event_time) AS ended_at,
               count(*) FILTER (event = 'file_result' AND status = 'uploaded') > 0 AS uploaded
        FROM events_read GROUP BY job_id, run_id)""",
    """SELECT a.job_id, a.run_id AS run_a, b.run_id AS run_b, greatest(a.started_at, b.started_at) AS overlap_start,
              least(a.ended_at, b.ended_at) AS overlap_end, a.uploaded AND b.uploaded AS both_uploaded
       FROM runs a JOIN runs b ON a.job_id = b.job_id AND a.run_id < b.run_id WHERE overlap_start <= overlap_end""",
)

OVERWRITTEN_KEYS = build_query(
    EVENTS,
    """uploads AS (
        SELECT bucket, e.*, lag(file_id) OVER (PARTITION BY bucket, dest_key ORDER BY event_time, run_id, line_no)
               AS previous
        FROM file_events e JOIN sync_configs USING (job_id)
        WHERE event = 'file_result' AND status = 'uploaded' AND file_id IS NOT NULL AND dest_key IS NOT NULL
          AND bucket IS NOT NULL)""",
    """SELECT bucket, dest_key, count(*) AS uploads, count(DISTINCT file_id) AS files, count(DISTINCT job_id) AS jobs,
              count(*) FILTER (file_id <> previous) AS takeovers,
              last(file_id ORDER BY event_time, run_id, line_no) AS last_file_id, max(event_time) AS last_upload_at
       FROM uploads GROUP BY bucket, dest_key HAVING files > 1""",
)

# Exact counts for validating the approximate results of estimate_daily_distinct_files.
EXACT_DISTINCT_FILES = build_query(
    EVENTS,
    f"seen AS (SELECT *, {to_utc_date('event_time')} AS event_day FROM file_events WHERE file_id IS NOT NULL)",
    """SELECT event_day, count(DISTINCT file_id) AS day_files,
              (SELECT count(DISTINCT file_id) FROM seen w WHERE d.event_day - w.event_day BETWEEN 0 AND 6) week_files,
              count(DISTINCT file_id) FILTER (event = 'file_result' AND status = 'uploaded') AS uploaded_files
       FROM seen d GROUP BY event_day""",
)

JOB_FRESHNESS = build_query(
    EVENTS,
    """logged AS (
        SELECT job_id, count(DISTINCT run_id) AS runs, max(event_time) FILTER (event = 'run_complete') AS last_complete,
               max(event_time) FILTER (event = 'run_complete' AND failures = 0) AS last_clean
        FROM sync_configs LEFT JOIN events_read USING (job_id) GROUP BY job_id)""",
    """SELECT *,
              CASE WHEN runs = 0 THEN 'never_ran' WHEN last_complete IS NULL THEN 'never_completed'
                   WHEN last_complete + INTERVAL 168 HOURS < (SELECT max(event_time) FROM events_read) THEN 'silent'
                   WHEN last_clean IS NULL OR last_clean < last_complete THEN 'failing' ELSE 'healthy' END AS health
       FROM logged""",
)

SCAN_CHANGES = build_query(
    """steps AS (
        SELECT scanned_at AS later, lag(scanned_at) OVER (ORDER BY scanned_at) AS earlier
        FROM (SELECT DISTINCT scanned_at FROM listing_scans) QUALIFY earlier IS NOT NULL)""",
    "old_rows AS (SELECT DISTINCT later, s.* FROM steps JOIN listing_scans s ON scanned_at = earlier)",
    "new_rows AS (SELECT DISTINCT later, s.* FROM steps JOIN listing_scans s ON scanned_at = later)",
    """compared AS (
        SELECT later AS scanned_at, file_id,
               CASE WHEN o.scanned_at IS NULL THEN 'added' WHEN n.scanned_at IS NULL THEN 'removed'
                    ELSE 'updated' END AS change,
               change = 'updated'
                   AND (o.modified_time IS DISTINCT FROM n.modified_time OR o.size IS DISTINCT FROM n.size) AS edited,
               change = 'updated' AND o.name <> n.name AS renamed,
               change = 'updated' AND o.folder_id <> n.folder_id AS moved
        FROM old_rows o FULL JOIN new_rows n USING (later, file_id))""",
    "SELECT * FROM compared WHERE change <> 'updated' OR edited OR renamed OR moved",
)

FILE_VERSION_HISTORY = build_query(
    SCANNED_FILES,
    """islands AS (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY scanned_at)
                  - row_number() OVER (PARTITION BY file_id, modified_time, size ORDER BY scanned_at) AS island
        FROM scanned)""",
    """SELECT file_id, CAST(row_number() OVER in_order AS INT) AS version_no, modified_time, size,
              min(scanned_at) AS valid_from, lead(min(scanned_at)) OVER in_order AS valid_to,
              max(scanned_at) AS last_seen, count(*) AS scans
       FROM islands GROUP BY file_id, modified_time, size, island
       WINDOW in_order AS (PARTITION BY file_id ORDER BY min(scanned_at))""",
)
