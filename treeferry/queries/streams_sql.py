"""DuckDB reference queries for the final output of the jobs in :mod:`treeferry.queries.streams`."""

from treeferry.queries.shared_sql import (
    EVENTS,
    LATEST_RECEIPTS,
    PAGES,
    SCANNED_FILES,
    fingerprints_match,
    build_query,
    parse_timestamp,
)

STREAMING_SYNC = build_query(
    SCANNED_FILES,
    """numbered AS (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY scanned_at) AS step,
               file_id IN (SELECT file_id FROM file_bodies) AS has_body
        FROM scanned)""",
    f"""replay AS (
        SELECT n.file_id AS id, 0 AS step, CAST(NULL AS VARCHAR) AS status, s.file_id, s.modified_time, s.size
        FROM numbered n LEFT JOIN sync_state s ON s.file_id = n.file_id WHERE n.step = 1
        UNION ALL
        SELECT r.id, CAST(n.step AS INT),
               CASE WHEN {fingerprints_match("n", "r")} THEN 'skipped_unchanged' WHEN has_body THEN 'uploaded'
                    ELSE 'failed' END,
               if(has_body, n.file_id, r.file_id), if(has_body, n.modified_time, r.modified_time),
               if(has_body, n.size, r.size)
        FROM replay r JOIN numbered n ON n.file_id = r.id AND n.step = r.step + 1)""",
    """SELECT scanned_at, n.file_id, 'raw/watch/' || folder_id || '/' || name AS dest_key, status
       FROM numbered n JOIN replay r ON r.id = n.file_id AND r.step = n.step""",
)

STREAMING_STATE_UPSERT = build_query(
    LATEST_RECEIPTS,
    """SELECT file_id, modified_time, size, dest_key, etag, uploaded_at FROM newest_receipts
       UNION ALL
       SELECT file_id, modified_time, size, dest_key, etag, NULL FROM sync_state
       ANTI JOIN upload_receipts USING (file_id)""",
)

STREAMING_LISTING_INGEST = build_query(
    PAGES,
    """SELECT folder_id, file_id, name, mime_type, modified_time, size, fetched_at
       FROM page_entries WHERE file_id IS NOT NULL
       QUALIFY row_number() OVER (
           PARTITION BY folder_id, file_id ORDER BY fetched_at DESC, request_id DESC, entry_no DESC) = 1""",
)

STREAMING_EDIT_BURSTS = build_query(
    SCANNED_FILES,
    f"""edits_seen AS (SELECT DISTINCT file_id, {parse_timestamp("modified_time")} AS edit FROM scanned)""",
    """gaps AS (
        SELECT *, edit > lag(edit) OVER (PARTITION BY file_id ORDER BY edit) + INTERVAL 48 HOURS AS after_gap
        FROM edits_seen WHERE edit IS NOT NULL)""",
    """SELECT file_id, min(edit) AS first_edit, max(edit) AS last_edit, count(*) AS edits
       FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY file_id ORDER BY edit) AS burst FROM gaps)
       GROUP BY file_id, burst""",
)

STREAMING_STATUS_COUNTS = build_query(
    EVENTS,
    """SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
              if(event = 'file_failed', 'failed', coalesce(status, 'unknown')) AS outcome,
              count(*) AS events, max(event_time) AS last_event_at
       FROM file_events GROUP BY ALL""",
)

STREAMING_FAILURE_ALERTS = build_query(
    EVENTS,
    """counted AS (
        SELECT job_id, to_timestamp((floor(epoch(event_time) / 900) - quarters) * 900) AS window_start,
               count(*) FILTER (event = 'file_failed' OR status IS DISTINCT FROM 'skipped_unchanged') AS attempts,
               count(*) FILTER (event = 'file_failed') AS failures
        FROM file_events, range(4) r(quarters) GROUP BY ALL)""",
    "SELECT *, failures / attempts AS failure_share FROM counted WHERE failures >= 5 AND 2 * failures >= attempts",
)

STREAMING_RUN_MONITOR = build_query(
    EVENTS,
    """SELECT job_id, run_id, min(event_time) FILTER (event = 'discovered_files') AS started_at,
              max(event_time) FILTER (event = 'run_complete') AS completed_at,
              CASE WHEN started_at IS NULL THEN 'start_missing' WHEN completed_at IS NULL THEN 'unfinished'
                   WHEN completed_at > started_at + INTERVAL 30 SECONDS THEN 'slow' ELSE 'on_time' END AS verdict
       FROM events_read WHERE event IN ('discovered_files', 'run_complete') GROUP BY job_id, run_id""",
)
