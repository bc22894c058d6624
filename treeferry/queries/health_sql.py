"""DuckDB reference SQL for the queries in :mod:`treeferry.queries.health`."""

from treeferry.queries.shared_sql import (
    IS_FILE,
    IS_FOLDER,
    JOBS,
    LISTED,
    MAIN_FILES,
    MAIN_OBJECTS,
    MAIN_RUN,
    build_dest_key,
    build_listing_cte,
    fingerprints_match,
    build_query,
    to_utc_date,
    parse_timestamp,
)

_FOLDERS_SQL = f"SELECT file_id FROM source_catalog WHERE NOT trashed AND {IS_FOLDER}"

FOLDER_SIZES = build_query(
    build_listing_cte(_FOLDERS_SQL),
    f"""SELECT f.file_id AS folder_id, count(*) FILTER (NOT is_folder) AS files,
               count(*) FILTER (is_folder) AS subfolders,
               CAST(coalesce(sum(size) FILTER (NOT is_folder), 0) AS BIGINT) AS total_bytes,
               count(*) FILTER (NOT is_folder AND size IS NULL) AS unsized_files
        FROM ({_FOLDERS_SQL}) f
        LEFT JOIN (SELECT DISTINCT start_id, file_id, is_folder, size FROM listed) l ON l.start_id = f.file_id
        GROUP BY f.file_id""",
)

UNREACHABLE_ITEMS = build_query(
    LISTED,
    f"edges AS (SELECT file_id, unnest(parents) AS parent_id, {IS_FOLDER} AS is_folder FROM source_catalog)",
    """untrashed AS (
        SELECT 'root' AS file_id, true AS is_folder
        UNION SELECT e.file_id, e.is_folder FROM untrashed u JOIN edges e ON e.parent_id = u.file_id
        WHERE u.is_folder)""",
    f"""SELECT file_id, name, {IS_FOLDER} AS is_folder,
               CASE WHEN trashed THEN 'trashed'
                    WHEN file_id IN (SELECT file_id FROM untrashed) THEN 'under_trash'
                    WHEN file_id NOT IN (SELECT file_id FROM edges WHERE parent_id IS NOT NULL) THEN 'no_parent'
                    WHEN file_id NOT IN (
                        SELECT file_id FROM edges
                        WHERE parent_id IN (SELECT file_id FROM source_catalog WHERE {IS_FOLDER})) THEN 'lost_parent'
                    ELSE 'cut_off' END AS reason
        FROM source_catalog WHERE file_id NOT IN (SELECT file_id FROM listed)""",
)

FOLDER_CYCLES = build_query(
    LISTED,
    """leads AS (
        SELECT parent_id AS a, file_id AS b FROM links WHERE is_folder
        UNION SELECT a, file_id FROM leads JOIN links ON parent_id = b WHERE is_folder)""",
    """SELECT x.a AS folder_id, min(x.b) AS group_id, count(*) AS group_size,
              x.a IN (SELECT file_id FROM listed) AS reachable
       FROM leads x JOIN leads y ON y.a = x.b AND y.b = x.a GROUP BY x.a""",
)

DUPLICATE_FOLDERS = build_query(
    build_listing_cte(_FOLDERS_SQL),
    """contents AS (
        SELECT start_id AS folder_id, list((path, md5_checksum) ORDER BY path, md5_checksum) AS members
        FROM (SELECT DISTINCT start_id, path, md5_checksum FROM listed WHERE NOT is_folder)
        GROUP BY start_id HAVING count(md5_checksum) = count(*))""",
    """SELECT folder_id, min(folder_id) OVER same AS group_id, count(*) OVER same AS copies, len(members) AS files
       FROM contents WINDOW same AS (PARTITION BY members) QUALIFY copies > 1""",
)

CROWDED_FOLDERS = build_query(
    LISTED,
    """SELECT parent_id AS folder_id, count(*) AS children, (SELECT count(*) FROM links) AS total_links
       FROM links GROUP BY parent_id HAVING 500 * children >= total_links""",
)

KEY_COLLISIONS = build_query(
    LISTED,
    f"""SELECT layout, {build_dest_key("'raw/drive/'", "path", "layout = 'preserved'")} AS dest_key, count(*) AS claims,
               count(DISTINCT file_id) AS files, first(file_id ORDER BY depth, path, file_id) AS first_file_id,
               last(file_id ORDER BY depth, path, file_id) AS last_file_id
        FROM listed, (VALUES ('preserved'), ('flattened')) l(layout) WHERE NOT is_folder
        GROUP BY ALL HAVING claims > 1""",
)

UNSAFE_KEYS = build_query(
    MAIN_FILES,
    "keys AS (SELECT DISTINCT dest_key FROM files)",
    r"""flagged AS (
        SELECT dest_key, strlen(dest_key) > 1024 AS too_long,
               list_has_any(string_split(dest_key, '/'), ['.', '..']) AS dot_segment,
               contains(dest_key, '//') OR ends_with(dest_key, '/') AS empty_segment,
               regexp_matches(dest_key, '[\x00-\x1f\x7f]') AS control_char,
               EXISTS (SELECT 1 FROM keys o WHERE o.dest_key >= k.dest_key || '/' AND o.dest_key < k.dest_key || '0')
                   AS is_parent,
               count(*) OVER (PARTITION BY translate(
                   dest_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) > 1 AS case_clash
        FROM keys k)""",
    "SELECT * FROM flagged WHERE too_long OR dot_segment OR empty_segment OR control_char OR is_parent OR case_clash",
)

RECONCILE_DESTINATION = build_query(
    MAIN_FILES,
    MAIN_OBJECTS,
    f"""SELECT s.file_id, s.dest_key,
               CASE WHEN c.file_id IS NULL THEN 'deleted'
                    WHEN s.file_id NOT IN (SELECT file_id FROM files) THEN 'unlisted'
                    WHEN NOT {fingerprints_match("s", "c")} THEN 'edited'
                    WHEN NOT EXISTS (SELECT 1 FROM files f WHERE f.file_id = s.file_id AND f.dest_key = s.dest_key)
                         THEN 'moved'
                    ELSE 'current' END AS source_status,
               CASE WHEN o.dest_key IS NULL THEN 'missing' WHEN head_status <> 200 THEN 'unreadable'
                    WHEN s.etag IS NULL OR o.etag IS NULL THEN 'unknown' WHEN s.etag <> o.etag THEN 'replaced'
                    ELSE 'intact' END AS object_status
        FROM sync_state s LEFT JOIN source_catalog c ON c.file_id = s.file_id
        LEFT JOIN objects o ON o.dest_key = s.dest_key""",
)

STALE_OBJECTS = build_query(
    MAIN_FILES,
    MAIN_OBJECTS,
    """copies AS (
        SELECT DISTINCT o.dest_key, file_id, metadata['drive_modified_time'] AS stored_time,
               nullif(modified_time, '') AS source_time, metadata['drive_size'] AS stored_size, f.size AS source_size
        FROM objects o JOIN files f ON f.dest_key = o.dest_key AND f.file_id = metadata['drive_file_id']
        WHERE head_status = 200)""",
    f"""SELECT *, (epoch_us({parse_timestamp("source_time")}) - epoch_us({parse_timestamp("stored_time")})) / 1e6
               AS behind_seconds
        FROM copies
        WHERE stored_time IS DISTINCT FROM source_time OR stored_size IS DISTINCT FROM CAST(source_size AS VARCHAR)""",
)

ORPHAN_OBJECTS = build_query(
    MAIN_FILES,
    MAIN_OBJECTS,
    """SELECT dest_key, file_id,
              CASE WHEN file_id IS NULL THEN 'foreign'
                   WHEN file_id NOT IN (SELECT file_id FROM source_catalog) THEN 'deleted'
                   WHEN file_id IN (SELECT file_id FROM files) THEN 'moved' ELSE 'unlisted' END AS reason,
              size, last_modified
       FROM (SELECT *, metadata['drive_file_id'] AS file_id FROM objects)
       WHERE starts_with(dest_key, 'raw/drive/') AND dest_key NOT IN (SELECT dest_key FROM files)""",
)

PLAN_MOVED_FILES = build_query(
    MAIN_RUN,
    """SELECT r.file_id, s.dest_key AS old_key, r.dest_key AS new_key,
              CASE WHEN r.head_status IS NOT NULL OR NOT is_first THEN 'blocked'
                   WHEN o.head_status = 200 AND o.etag = s.etag THEN 'copy_object' ELSE 'download' END AS action
       FROM run r JOIN sync_state s ON s.file_id = r.file_id LEFT JOIN objects o ON o.dest_key = s.dest_key
       WHERE unchanged
       QUALIFY row_number() OVER (PARTITION BY r.file_id ORDER BY depth, path) = 1
           AND NOT bool_or(r.dest_key = s.dest_key) OVER (PARTITION BY r.file_id)""",
)

REQUEST_ESTIMATE = build_query(
    MAIN_RUN,
    """SELECT 'list' AS call_kind, CAST(sum(greatest(ceil(children / 1000), 1)) AS BIGINT) AS calls
       FROM (SELECT (SELECT count(*) FROM links WHERE parent_id = f.file_id) AS children
             FROM (SELECT 'root' AS file_id UNION ALL SELECT file_id FROM listed WHERE is_folder) f)
       UNION ALL SELECT 'probe', count(*) FROM run WHERE NOT unchanged
       UNION ALL SELECT 'upload', count(*) FROM run WHERE action = 'copy'
       UNION ALL SELECT 'confirm', count(*) FROM run WHERE action = 'copy'
       UNION ALL SELECT 'download_chunk', CAST(coalesce(sum(greatest((size - 1) // 8388608 + 1, 1)), 0) AS BIGINT)
                 FROM run WHERE action = 'copy'""",
)

SYNC_BACKLOG = build_query(
    MAIN_RUN,
    """SELECT if(contains(path, '/'), string_split(path, '/')[1], '') AS top_folder, count(*) AS files,
              count(*) FILTER (unchanged) AS synced, count(*) FILTER (known AND NOT unchanged) AS edited,
              count(*) FILTER (NOT known) AS never_copied, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes,
              CAST(coalesce(sum(size) FILTER (NOT unchanged), 0) AS BIGINT) AS waiting_bytes,
              count(*) FILTER (unchanged) / count(*) AS synced_share
       FROM (SELECT *, file_id IN (SELECT file_id FROM sync_state) AS known FROM run) GROUP BY top_folder""",
)

BALANCED_TRANSFER_BATCHES = build_query(
    MAIN_RUN,
    """SELECT file_id, cost_bytes,
              CAST((row_number() OVER (ORDER BY cost_bytes DESC, file_id) - 1) % 32 AS INT) AS batch_no
       FROM (SELECT DISTINCT file_id, greatest(coalesce(size, 1), 1) AS cost_bytes FROM run WHERE NOT unchanged)""",
)

# File sizes per type in ascending order: the values whose percentiles the size_quantiles query estimates.
SORTED_FILE_SIZES = f"""
    SELECT coalesce(mime_type, 'unknown') AS file_type, list(size ORDER BY size) AS sizes
    FROM source_catalog WHERE NOT trashed AND {IS_FILE} AND size IS NOT NULL GROUP BY file_type"""

DESTINATION_USAGE = """
    SELECT bucket, if(depth = 0, '', array_to_string(parts[1:depth], '/') || '/') AS prefix,
           CAST(depth AS INT) AS depth,
           count(*) AS objects, count(*) FILTER (depth = len(parts) - 1) AS direct_objects,
           CAST(sum(size) AS BIGINT) AS total_bytes, max(last_modified) AS newest
    FROM (SELECT *, string_split(dest_key, '/') AS parts, unnest(range(len(parts))) AS depth FROM dest_objects)
    GROUP BY ALL"""

ENCRYPTION_AUDIT = build_query(
    JOBS,
    """judged AS (
        SELECT job_id, dest_key, size, head_status,
               head_status = 200 AND o.sse_mode IS DISTINCT FROM j.sse_mode AS bad_mode,
               head_status = 200 AND o.sse_mode = j.sse_mode AND j.kms_key_id IS NOT NULL
                   AND o.kms_key_id IS DISTINCT FROM j.kms_key_id AS bad_key
        FROM jobs j LEFT JOIN dest_objects o ON o.bucket = j.bucket AND starts_with(dest_key, normal_prefix)
        WHERE j.sse_mode IS NOT NULL)""",
    """SELECT job_id, count(dest_key) AS objects, count(*) FILTER (head_status <> 200) AS unreadable,
              count(*) FILTER (bad_mode) AS wrong_mode, count(*) FILTER (bad_key) AS wrong_key,
              CAST(coalesce(sum(size) FILTER (bad_mode OR bad_key), 0) AS BIGINT) AS bytes_to_rewrite
       FROM judged GROUP BY job_id""",
)

SYNC_LAG = build_query(
    f"""lags AS (
        SELECT bucket, CAST(date_trunc('month', {to_utc_date("last_modified")}) AS DATE) AS landed_month,
               (epoch_us(last_modified) - epoch_us({parse_timestamp("metadata['drive_modified_time']")})) / 1e6 AS lag
        FROM dest_objects WHERE head_status = 200)""",
    """SELECT bucket, landed_month, count(*) AS objects, list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_seconds,
              list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_seconds, max(lag) AS max_seconds,
              count(*) FILTER (lag > 86400) AS over_one_day
       FROM lags WHERE lag IS NOT NULL GROUP BY bucket, landed_month""",
)

SPOT_CHECK_SAMPLE = """
    SELECT bucket, dest_key, size, etag, count(*) OVER (PARTITION BY bucket) AS bucket_objects,
           bucket_objects / ceil(bucket_objects / 50) AS weight
    FROM dest_objects WHERE head_status = 200
    QUALIFY row_number() OVER (PARTITION BY bucket ORDER BY sha256(dest_key)) <= ceil(bucket_objects / 50)"""

CONFIG_CONFLICTS = build_query(
    JOBS,
    """SELECT a.job_id AS job_a, b.job_id AS job_b,
              if(a.normal_prefix = b.normal_prefix, 'same_prefix', 'nested_prefix') AS kind,
              least(a.normal_prefix, b.normal_prefix) AS shared
       FROM jobs a JOIN jobs b ON a.job_id < b.job_id AND a.bucket = b.bucket
       WHERE starts_with(a.normal_prefix, b.normal_prefix) OR starts_with(b.normal_prefix, a.normal_prefix)
       UNION ALL
       SELECT a.job_id, b.job_id, 'shared_state', a.state_path
       FROM jobs a JOIN jobs b ON a.job_id < b.job_id AND a.state_path = b.state_path""",
)

CONFLICTING_LOCATIONS = build_query(
    JOBS,
    """SELECT 'prefix' AS kind, a.bucket, a.normal_prefix AS shared, count(DISTINCT a.job_id) AS jobs,
              count(DISTINCT b.job_id) FILTER (b.normal_prefix <> a.normal_prefix) AS nested_jobs,
              min(a.job_id) AS first_job
       FROM jobs a JOIN jobs b ON b.bucket = a.bucket AND starts_with(b.normal_prefix, a.normal_prefix)
       GROUP BY ALL HAVING count(DISTINCT b.job_id) > 1
       UNION ALL
       SELECT 'state', NULL, state_path, count(*), 0, min(job_id)
       FROM jobs WHERE state_path IS NOT NULL GROUP BY state_path HAVING count(*) > 1""",
)

NESTED_JOBS = build_query(
    JOBS,
    build_listing_cte("SELECT DISTINCT folder_id FROM jobs"),
    """SELECT a.job_id AS outer_job, b.job_id AS inner_job, 0 AS levels
       FROM jobs a JOIN jobs b ON a.folder_id = b.folder_id AND a.job_id <> b.job_id
       UNION ALL
       SELECT a.job_id, b.job_id, min(depth)
       FROM jobs a JOIN listed l ON l.start_id = a.folder_id JOIN jobs b ON b.folder_id = l.file_id
       WHERE a.is_recursive AND is_folder GROUP BY a.job_id, b.job_id""",
)
