"""DuckDB reference queries for the jobs in :mod:`treeferry.queries.state`."""

from treeferry.queries.shared_sql import (
    STATE_DOCUMENTS,
    IS_FILE,
    JOBS,
    MAIN_FILES,
    MAIN_OBJECTS,
    MAIN_RUN,
    LATEST_RECEIPTS,
    parse_bigint,
    build_dest_key,
    build_plan_cte,
    build_query,
)

IMPORT_STATE_FILES = build_query(STATE_DOCUMENTS, "SELECT * FROM entries")

READ_JOB_STATES = build_query(
    JOBS,
    STATE_DOCUMENTS,
    "SELECT job_id, e.* EXCLUDE (state_path) FROM jobs j JOIN entries e ON e.state_path = j.state_path",
)

PUBLISH_STATE = "SELECT file_id, modified_time, size, dest_key, etag FROM sync_state"

UPSERT_STATE = build_query(
    LATEST_RECEIPTS,
    """SELECT file_id, modified_time, size, dest_key, etag,
              if(file_id IN (SELECT file_id FROM sync_state), 'replaced', 'inserted') AS change
       FROM newest_receipts
       UNION ALL
       SELECT file_id, modified_time, size, dest_key, etag, 'kept' FROM sync_state
       ANTI JOIN upload_receipts USING (file_id)""",
)

STATE_CHANGES = build_query(
    LATEST_RECEIPTS,
    """SELECT r.file_id, s.file_id IS NULL AS is_new, s.modified_time AS old_modified_time, s.size AS old_size,
              s.dest_key AS old_dest_key, s.etag AS old_etag, r.modified_time AS new_modified_time,
              r.size AS new_size, r.dest_key AS new_dest_key, r.etag AS new_etag
       FROM newest_receipts r LEFT JOIN sync_state s ON s.file_id = r.file_id""",
)

REBUILD_STATE = build_query(
    MAIN_OBJECTS,
    f"""SELECT metadata['drive_file_id'] AS file_id, metadata['drive_modified_time'] AS modified_time,
               {parse_bigint("metadata['drive_size']")} AS size, dest_key, etag,
               count(*) OVER (PARTITION BY metadata['drive_file_id']) AS objects
        FROM objects WHERE starts_with(dest_key, 'raw/drive/') AND head_status = 200 AND metadata['drive_file_id'] <> ''
        QUALIFY row_number() OVER (PARTITION BY metadata['drive_file_id'] ORDER BY last_modified DESC, dest_key) = 1""",
)

DETECT_CHANGES = f"""
    SELECT c.file_id,
           CASE WHEN s.file_id IS NULL THEN 'new'
                WHEN c.modified_time IS DISTINCT FROM s.modified_time AND c.size IS DISTINCT FROM s.size
                    THEN 'both_changed'
                WHEN c.modified_time IS DISTINCT FROM s.modified_time THEN 'time_changed'
                WHEN c.size IS DISTINCT FROM s.size THEN 'size_changed'
                ELSE 'unchanged' END AS change,
           c.modified_time, c.size, s.modified_time AS old_modified_time, s.size AS old_size
    FROM source_catalog c LEFT JOIN sync_state s ON s.file_id = c.file_id WHERE NOT trashed AND {IS_FILE}"""

PROBE_DESTINATION = build_query(
    MAIN_OBJECTS,
    """SELECT dest_key,
              CASE WHEN head_status IS NULL THEN 'absent' WHEN head_status = 200 THEN 'present'
                  ELSE 'error' END AS answer,
              if(head_status = 200, etag, NULL) AS etag, if(head_status = 200, size, NULL) AS size,
              if(head_status <> 200, head_status, NULL) AS error_status
       FROM (SELECT dest_key FROM sync_state UNION SELECT dest_key FROM upload_receipts)
       LEFT JOIN objects USING (dest_key)""",
)

# Ground truth for existence_prefilter, which may return false positives but never false negatives.
KEY_PRESENCE = build_query(
    MAIN_RUN, "SELECT DISTINCT dest_key, head_status IS NOT NULL AS present FROM run"
)

SKIP_EXISTING = build_query(
    MAIN_RUN, "SELECT file_id, path, dest_key FROM run WHERE head_status IS NULL"
)

RESOLVE_KEY_COLLISIONS = build_query(
    MAIN_FILES,
    MAIN_OBJECTS,
    f"""flat AS (SELECT * REPLACE ({build_dest_key("'raw/drive/'", "path", "false")} AS dest_key) FROM files)""",
    build_plan_cte("run", files="flat"),
    "SELECT file_id, path, dest_key, is_first AS owns_when_keeping, is_last AS owns_when_overwriting FROM run",
)

PLAN_SYNC = build_query(
    MAIN_RUN,
    """SELECT skip_if_unchanged, keep_existing, file_id, path, dest_key,
              CASE WHEN skip_if_unchanged AND unchanged THEN 'skipped_unchanged'
                   WHEN keep_existing AND head_status <> 200 THEN 'failed'
                   WHEN keep_existing AND head_status IS NOT NULL THEN 'skipped_exists'
                   WHEN NOT if(keep_existing, is_first, is_last) THEN 'skipped_collision'
                   ELSE 'copy' END AS action
       FROM run, (VALUES (true), (false)) s(skip_if_unchanged), (VALUES (true), (false)) k(keep_existing)""",
)
