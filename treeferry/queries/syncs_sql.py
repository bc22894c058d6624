"""DuckDB reference queries that compute the expected output of the jobs in :mod:`treeferry.queries.syncs`."""

from treeferry.queries.health_sql import PLAN_MOVED_FILES
from treeferry.queries.shared_sql import (
    STATE_DOCUMENTS,
    EVENTS,
    IS_FILE,
    JOBS,
    MAIN_FILES,
    MAIN_OBJECTS,
    MAIN_RUN,
    QUOTED_MD5,
    SELECTED_FILES,
    build_dest_key,
    build_plan_cte,
    fingerprints_match,
    build_query,
)

_EMPTY_STATE_AND_OBJECTS = """no_state AS (SELECT * FROM sync_state WHERE false),
                  no_objects AS (SELECT * FROM dest_objects WHERE false)"""

_SUMMARY_COUNTS = """count(*) AS discovered, count(*) FILTER (status = 'failed') AS failures,
             count(*) FILTER (status = 'uploaded') AS uploaded,
             count(*) FILTER (status = 'skipped_unchanged') AS skipped_unchanged,
             count(*) FILTER (status = 'skipped_exists') AS skipped_exists,
             count(*) FILTER (status = 'skipped_collision') AS skipped_collision"""

_RECEIPT_COLUMNS = f"""if(status = 'uploaded', octet_length(content), NULL) AS bytes_copied,
               if(status = 'uploaded', {QUOTED_MD5}, NULL) AS etag"""

INCREMENTAL_SYNC = build_query(
    MAIN_RUN,
    f"""SELECT file_id, path, dest_key, status, {_RECEIPT_COLUMNS},
               CASE WHEN action = 'failed' THEN 'probing the key failed: HTTP ' || head_status
                    WHEN status = 'failed' THEN 'the source has no content for this file' END AS error
        FROM run""",
)

RUN_SUMMARY = build_query(MAIN_RUN, f"SELECT {_SUMMARY_COUNTS} FROM run")

FIRST_SYNC = build_query(
    MAIN_FILES,
    _EMPTY_STATE_AND_OBJECTS,
    build_plan_cte("run", state="no_state", objects="no_objects"),
    """SELECT dest_key, octet_length(content) AS stored_bytes, sha256(content) AS sha256, file_id AS meta_file_id,
              nullif(modified_time, '') AS meta_modified_time, CAST(size AS VARCHAR) AS meta_size,
              'aws:kms' AS sse_mode, 'alias/ingest' AS kms_key_id
       FROM run WHERE status = 'uploaded'""",
)

REFRESH_SYNC = build_query(
    MAIN_RUN,
    f"""uploads AS (
        SELECT file_id, modified_time, size, dest_key, {QUOTED_MD5} AS etag
        FROM run WHERE NOT unchanged AND is_last AND content IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY depth, path) = 1)""",
    """SELECT *, if(file_id IN (SELECT file_id FROM sync_state), 'replaced', 'inserted') AS change FROM uploads
       UNION ALL
       SELECT file_id, modified_time, size, dest_key, etag, 'kept' FROM sync_state ANTI JOIN uploads USING (file_id)""",
)

FLAT_FILTERED_SYNC = build_query(
    MAIN_FILES,
    _EMPTY_STATE_AND_OBJECTS,
    f"""flat AS (
        SELECT * REPLACE ({build_dest_key("'raw/flat/'", "path", "false")} AS dest_key) FROM files
        WHERE (ends_with(name, '.csv') OR ends_with(name, '.txt')) AND NOT starts_with(name, '_'))""",
    build_plan_cte("run", "flat", "no_state", "no_objects"),
    """SELECT file_id, path, dest_key,
              first_value(file_id) OVER (PARTITION BY dest_key ORDER BY depth, path, file_id) AS owner_id,
              status, if(status = 'uploaded', octet_length(content), NULL) AS bytes_copied
       FROM run""",
)

CAPPED_SYNC = build_query(
    MAIN_FILES,
    MAIN_OBJECTS,
    "kept AS (SELECT * FROM files WHERE ends_with(name, '.csv') ORDER BY depth, path, file_id LIMIT 250)",
    build_plan_cte("run", "kept"),
    """SELECT CAST(row_number() OVER (ORDER BY depth, path, file_id) AS INT) AS position, file_id, path, dest_key,
              status
       FROM run""",
)

_DRY_RUN = "dry AS (SELECT file_id, path, dest_key, size, if(action = 'copy', 'dry_run', action) AS status FROM run)"

DRY_RUN_SYNC = build_query(MAIN_RUN, _DRY_RUN, "SELECT * FROM dry")

DRY_RUN_SUMMARY = build_query(
    MAIN_RUN,
    _DRY_RUN,
    "SELECT status, count(*) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes FROM dry GROUP BY status",
)

# Expected result for each file if the run continued after a failure.
OUTCOMES_WITHOUT_FAIL_FAST = build_query(
    MAIN_RUN, "SELECT file_id, path, action, status FROM run"
)

FAIL_FAST_BULK_SYNC = build_query(
    MAIN_RUN,
    """SELECT file_id, path, dest_key, action,
              if(action = 'copy' AND bool_or(run.status = 'failed') OVER earlier, 'not_attempted', run.status)
                  AS status,
              bool_or(run.status = 'failed') OVER () AS run_failed
       FROM run WINDOW earlier AS (ORDER BY depth, path, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
)

REPEAT_SYNC = build_query(
    MAIN_RUN,
    """next_state AS (
        SELECT file_id, modified_time, size FROM run WHERE status = 'uploaded'
        UNION SELECT file_id, modified_time, size FROM sync_state
              WHERE file_id NOT IN (SELECT file_id FROM run WHERE status = 'uploaded'))""",
    """next_objects AS (
        SELECT dest_key, head_status FROM objects UNION SELECT dest_key, 200 FROM run WHERE status = 'uploaded')""",
    build_plan_cte("rerun", state="next_state", objects="next_objects"),
    f"SELECT 1 AS run_no, {_SUMMARY_COUNTS} FROM run UNION ALL SELECT 2, {_SUMMARY_COUNTS} FROM rerun",
)

_AUDIT = """audit AS (
    SELECT 'file_result' AS event, 'info' AS level, file_id, CAST(NULL AS VARCHAR) AS path, dest_key, status,
           CAST(NULL AS BIGINT) AS file_count, CAST(NULL AS BIGINT) AS failures
    FROM run WHERE status <> 'failed'
    UNION ALL SELECT 'file_failed', 'error', file_id, path, NULL, NULL, NULL, NULL FROM run WHERE status = 'failed'
    UNION ALL SELECT 'discovered_files', 'info', NULL, NULL, NULL, NULL, count(*), NULL FROM run
    UNION ALL SELECT 'run_complete', 'info', NULL, NULL, NULL, NULL, count(*), count(*) FILTER (status = 'failed')
    FROM run)"""

AUDIT_TRAIL = build_query(MAIN_RUN, _AUDIT, "SELECT * FROM audit")

AUDIT_SUMMARY = build_query(
    MAIN_RUN,
    _AUDIT,
    """SELECT event, level, status, count(*) AS events, count(*) FILTER (status = 'uploaded') AS etags,
              count(*) FILTER (event = 'file_failed') AS errors
       FROM audit GROUP BY event, level, status""",
)

TRANSFER_FILES = build_query(
    MAIN_RUN,
    f"SELECT file_id, path, dest_key, status, {_RECEIPT_COLUMNS} FROM run WHERE action = 'copy'",
)

WRITE_OBJECTS = f"""
    SELECT 'lake-raw' AS bucket, 'by-id/' || file_id AS dest_key, {QUOTED_MD5} AS etag,
           octet_length(content) AS stored_bytes, 'aws:kms' AS sse_mode, 'alias/ingest' AS kms_key_id
    FROM source_catalog JOIN file_bodies USING (file_id) WHERE NOT trashed AND {IS_FILE}"""

FLEET_SYNC = build_query(
    SELECTED_FILES,
    STATE_DOCUMENTS,
    f"""SELECT job_id, f.file_id, path, f.bucket, f.dest_key,
               CASE WHEN skip_if_unchanged AND {fingerprints_match("f", "e")} THEN 'skipped_unchanged'
                    WHEN keep_existing AND head_status <> 200 THEN 'failed'
                    WHEN keep_existing AND head_status = 200 THEN 'skipped_exists'
                    WHEN row_number() OVER (PARTITION BY job_id, f.dest_key ORDER BY depth, path, f.file_id)
                         <> if(keep_existing, 1, count(*) OVER (PARTITION BY job_id, f.dest_key))
                             THEN 'skipped_collision'
                    WHEN dry_run THEN 'dry_run' WHEN content IS NULL THEN 'failed' ELSE 'uploaded' END AS status
        FROM selected f
        LEFT JOIN entries e ON e.state_path = f.state_path AND e.file_id = f.file_id
        LEFT JOIN dest_objects o ON o.bucket = f.bucket AND o.dest_key = f.dest_key
        LEFT JOIN file_bodies b ON b.file_id = f.file_id
        WHERE NOT EXISTS (SELECT 1 FROM documents d WHERE d.state_path = f.state_path AND document IS NULL)""",
)

# Expected rows of request_trace, excluding the timings because they are non-deterministic.
SIMULATED_REQUESTS = build_query(
    SELECTED_FILES,
    """opened AS (
        SELECT job_id, page_size, folder_id AS target FROM jobs
        UNION
        SELECT job_id, page_size, file_id FROM jobs JOIN listed ON start_id = folder_id
        WHERE is_recursive AND is_folder)""",
    """paged AS (
        SELECT *, unnest(range(0, greatest(children, 1), page_size)) AS skipped
        FROM (SELECT *, (SELECT count(*) FROM links WHERE parent_id = target) AS children FROM opened))""",
    """SELECT job_id, 'list' AS kind, target, CAST(skipped // page_size + 1 AS INT) AS page_no,
              least(page_size, children - skipped) AS amount
       FROM paged
       UNION ALL
       SELECT job_id, 'copy', dest_key, 0, octet_length(content) FROM matching LEFT JOIN file_bodies USING (file_id)
       QUALIFY row_number() OVER (PARTITION BY job_id, dest_key ORDER BY depth, path, file_id)
               = if(keep_existing, 1, count(*) OVER (PARTITION BY job_id, dest_key))""",
)

RESTORE_MISSING_OBJECTS = build_query(
    MAIN_OBJECTS,
    f"""missing AS (
        SELECT dest_key, min(c.file_id) AS file_id
        FROM sync_state s LEFT JOIN source_catalog c ON c.file_id = s.file_id AND NOT trashed
            AND {fingerprints_match("s", "c")}
        WHERE dest_key NOT IN (SELECT dest_key FROM objects) GROUP BY dest_key)""",
    """SELECT dest_key, file_id,
              CASE WHEN file_id IS NULL THEN 'source_changed' WHEN content IS NULL THEN 'failed'
                   ELSE 'restored' END AS status,
              octet_length(content) AS stored_bytes, sha256(content) AS sha256
       FROM missing LEFT JOIN file_bodies USING (file_id)""",
)

REFRESH_STALE_OBJECTS = build_query(
    MAIN_RUN,
    """SELECT DISTINCT r.dest_key, file_id, if(content IS NULL, 'failed', 'uploaded') AS status,
              sha256(content) AS sha256, if(content IS NULL, NULL, nullif(modified_time, '')) AS stored_time
       FROM run r JOIN objects o ON o.dest_key = r.dest_key AND metadata['drive_file_id'] = file_id
       WHERE o.head_status = 200
         AND (metadata['drive_modified_time'] IS DISTINCT FROM nullif(modified_time, '')
              OR metadata['drive_size'] IS DISTINCT FROM CAST(r.size AS VARCHAR))""",
)

COPY_MOVED_FILES = f"""
    SELECT file_id, new_key,
           CASE WHEN action = 'blocked' THEN 'blocked' WHEN content IS NULL THEN 'failed' ELSE 'uploaded' END AS status,
           if(status = 'uploaded', new_key, old_key) AS state_key
    FROM ({PLAN_MOVED_FILES}) LEFT JOIN file_bodies USING (file_id)"""

RETRY_FAILED_FILES = build_query(
    JOBS,
    EVENTS,
    """latest AS (
        SELECT job_id, file_id, event, path FROM file_events WHERE file_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY job_id, file_id ORDER BY event_time DESC, run_id DESC, line_no DESC) = 1)""",
    f"""retries AS (
        SELECT *, {build_dest_key("normal_prefix", "path", "preserve_path")} AS dest_key
        FROM latest JOIN jobs USING (job_id) WHERE event = 'file_failed' AND path IS NOT NULL)""",
    """SELECT job_id, r.file_id, r.dest_key,
              CASE WHEN coalesce(trashed, true) THEN 'gone'
                   WHEN keep_existing AND head_status <> 200 THEN 'failed'
                   WHEN keep_existing AND head_status = 200 THEN 'skipped_exists'
                   WHEN r.file_id > min(r.file_id) OVER (PARTITION BY job_id, r.dest_key) THEN 'skipped_collision'
                   WHEN dry_run THEN 'dry_run' WHEN content IS NULL THEN 'failed' ELSE 'uploaded' END AS status
       FROM retries r LEFT JOIN source_catalog c ON c.file_id = r.file_id
       LEFT JOIN dest_objects o ON o.bucket = r.bucket AND o.dest_key = r.dest_key
       LEFT JOIN file_bodies b ON b.file_id = r.file_id""",
)

MIRROR_DELETIONS = build_query(
    MAIN_FILES,
    MAIN_OBJECTS,
    """claims AS (
           SELECT file_id, dest_key FROM sync_state
           UNION
           SELECT metadata['drive_file_id'], dest_key FROM objects
           WHERE head_status = 200 AND starts_with(dest_key, 'raw/drive/')
             AND metadata['drive_file_id'] IS NOT NULL)""",
    """decided AS (
           SELECT c.file_id, c.dest_key, head_status,
                  CASE WHEN NOT starts_with(c.dest_key, 'raw/drive/') THEN 'outside'
                       WHEN head_status IS NULL THEN 'missing' WHEN head_status <> 200 THEN 'unreadable'
                       WHEN metadata['drive_file_id'] IS DISTINCT FROM c.file_id THEN 'not_ours'
                       ELSE 'deleted' END AS status
           FROM claims c ANTI JOIN files f ON f.file_id = c.file_id LEFT JOIN objects o ON o.dest_key = c.dest_key)""",
    """kept AS (
           SELECT file_id FROM sync_state
           ANTI JOIN (FROM decided WHERE status IN ('missing', 'not_ours', 'deleted')) USING (file_id, dest_key))""",
    """SELECT file_id, dest_key, status,
              head_status IS NOT NULL AND bool_and(status <> 'deleted') OVER (PARTITION BY dest_key) AS object_left,
              file_id IN (FROM kept) AS state_left
       FROM decided""",
)
