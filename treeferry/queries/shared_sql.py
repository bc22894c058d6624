"""Shared common table expressions (CTEs) for the DuckDB reference queries in this package.

The queries define each job's expected output and favor readability, using recursion, window functions
and cross joins where those are simplest. They are intended for validating results on small datasets.
"""

IS_FOLDER = "mime_type IS NOT DISTINCT FROM 'application/vnd.google-apps.folder'"
IS_FILE = f"NOT ({IS_FOLDER})"


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one statement."""
    *ctes, final_select = parts
    return f"WITH RECURSIVE {', '.join(ctes)} {final_select}" if ctes else final_select


def fingerprints_match(left: str, right: str) -> str:
    return (
        f"({right}.file_id IS NOT NULL AND {left}.modified_time IS NOT DISTINCT FROM {right}.modified_time "
        f"AND {left}.size IS NOT DISTINCT FROM {right}.size)"
    )


def parse_timestamp(expr: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    )
    return f"try_cast(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {expr} END AS TIMESTAMPTZ)"


def to_utc_date(timestamp_expr: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


def parse_bigint(expr: str) -> str:
    return f"try_cast(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN {expr} END AS BIGINT)"


def parse_json_object(expr: str) -> str:
    return f"CAST(CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\\s*\\{{') THEN {expr} END AS JSON)"


def build_dest_key(prefix: str, path: str, preserve_path: str = "true") -> str:
    return f"{prefix} || CASE WHEN {preserve_path} THEN ltrim({path}, '/') ELSE string_split({path}, '/')[-1] END"


def matches_any_glob(name: str, globs: str) -> str:
    """Return a SQL predicate that checks whether a name matches any glob in a list."""
    class_chars = (
        r"""regexp_replace(t[if(t[2] = '!', 3, 2):-2], '([\\\[\]^])', '\\\1', 'g')"""
    )
    token_regex = f"""CASE WHEN t = '*' THEN '.*' WHEN t = '?' THEN '.' WHEN length(t) = 1 THEN regexp_escape(t)
                     ELSE '[' || if(t[2] = '!', '^', '') || {class_chars} || ']' END"""
    tokens = r"regexp_extract_all(g, '(?s)\[(?:!.|[^!])[^\]]*\]|.')"
    regex = f"'(?s)' || coalesce(array_to_string(list_transform({tokens}, lambda t: {token_regex}), ''), '')"
    is_match = f"g IS NOT NULL AND regexp_full_match({name}, {regex})"
    return f"coalesce(len(list_filter({globs}, lambda g: {is_match})) > 0, false)"


def passes_glob_filters(name: str, include: str, exclude: str) -> str:
    """Return a SQL predicate that checks whether a name passes the include and exclude glob filters."""
    no_includes = (
        f"coalesce(len(list_filter({include}, lambda g: g IS NOT NULL)), 0) = 0"
    )
    return f"(({no_includes} OR {matches_any_glob(name, include)}) AND NOT {matches_any_glob(name, exclude)})"


LINKS = f"""links AS (
    SELECT DISTINCT parent_id, file_id, name, {IS_FOLDER} AS is_folder
    FROM (SELECT *, unnest(parents) AS parent_id FROM source_catalog WHERE NOT trashed)
    WHERE parent_id IS NOT NULL)"""


def build_listing_cte(start_ids_query: str) -> str:
    """Build the ``listed`` CTE, with one row per (start_id, file_id, path) under the IDs from ``start_ids_query``."""
    return f"""{LINKS},
    routes AS (
        SELECT start_id, start_id AS file_id, '' AS path, 0 AS depth, [start_id] AS seen, true AS is_folder
        FROM ({start_ids_query}) AS starts(start_id)
        UNION ALL
        SELECT start_id, l.file_id, if(depth = 0, '', path || '/') || l.name, depth + 1,
               list_append(seen, l.file_id), l.is_folder
        FROM routes r JOIN links l ON l.parent_id = r.file_id
        WHERE r.is_folder AND NOT list_contains(seen, l.file_id)),
    listed AS (
        SELECT start_id, file_id, path, min(depth) AS depth, is_folder, name, mime_type, modified_time, size,
               md5_checksum
        FROM routes JOIN source_catalog USING (file_id) WHERE depth > 0 GROUP BY ALL)"""


LISTED = build_listing_cte("SELECT 'root'")

MAIN_FILES = f"""{LISTED},
    files AS (SELECT *, {build_dest_key("'raw/drive/'", "path")} AS dest_key FROM listed WHERE NOT is_folder)"""

MAIN_OBJECTS = "objects AS (SELECT * FROM dest_objects WHERE bucket = 'lake-raw')"


def build_plan_cte(
    cte_name: str,
    files: str = "files",
    state: str = "sync_state",
    objects: str = "objects",
) -> str:
    """Build a CTE with each file's planning inputs, ``action`` under default options and post-copy ``status``."""
    return f"""{cte_name} AS (
    SELECT *, CASE WHEN action <> 'copy' THEN action WHEN content IS NULL THEN 'failed' ELSE 'uploaded' END AS status
    FROM (
        SELECT f.*, {fingerprints_match("f", "s")} AS unchanged, o.head_status, b.content,
               row_number() OVER (PARTITION BY f.dest_key ORDER BY depth, path, f.file_id) = 1 AS is_first,
               row_number() OVER (PARTITION BY f.dest_key ORDER BY depth DESC, path DESC, f.file_id DESC) = 1
                   AS is_last,
               CASE WHEN unchanged THEN 'skipped_unchanged' WHEN o.head_status <> 200 THEN 'failed'
                    WHEN o.head_status = 200 THEN 'skipped_exists' WHEN NOT is_first THEN 'skipped_collision'
                    ELSE 'copy' END AS action
        FROM {files} f LEFT JOIN {state} s ON s.file_id = f.file_id LEFT JOIN {objects} o ON o.dest_key = f.dest_key
        LEFT JOIN file_bodies b ON b.file_id = f.file_id))"""


MAIN_RUN = f"{MAIN_FILES}, {MAIN_OBJECTS}, {build_plan_cte('run')}"

CHECKED_JOBS = """checked_jobs AS (
    SELECT * REPLACE (
               coalesce(page_size, 1000) AS page_size, coalesce(concurrency, 4) AS concurrency,
               coalesce(chunk_size_bytes, 8388608) AS chunk_size_bytes, nullif(max_files, 0) AS max_files,
               coalesce(is_recursive, true) AS is_recursive, coalesce(preserve_path, true) AS preserve_path,
               coalesce(keep_existing, true) AS keep_existing, coalesce(skip_if_unchanged, true) AS skip_if_unchanged,
               coalesce(dry_run, false) AS dry_run, coalesce(metadata_prefix, 'drive_') AS metadata_prefix),
           if(trim(coalesce(prefix, ''), '/') = '', '', trim(prefix, '/') || '/') AS normal_prefix,
           concat_ws(',', if(folder_id IS NULL, 'folder_id', NULL), if(bucket IS NULL, 'bucket', NULL),
                     if(page_size NOT BETWEEN 1 AND 1000, 'page_size', NULL),
                     if(concurrency NOT BETWEEN 1 AND 32, 'concurrency', NULL),
                     if(chunk_size_bytes < 1, 'chunk_size_bytes', NULL), if(max_files < 0, 'max_files', NULL))
                         AS problems
    FROM sync_configs)"""

JOBS = f"{CHECKED_JOBS}, jobs AS (SELECT * FROM checked_jobs WHERE problems = '')"

SELECTED_FILES = f"""{JOBS}, {build_listing_cte("SELECT DISTINCT folder_id FROM jobs")},
    matching AS (
        SELECT j.*, l.file_id, l.path, l.depth, l.modified_time, l.size,
               {build_dest_key("normal_prefix", "path", "preserve_path")} AS dest_key
        FROM jobs j JOIN listed l ON l.start_id = j.folder_id
        WHERE NOT is_folder AND (is_recursive OR depth = 1) AND {passes_glob_filters("l.name", "include_globs", "exclude_globs")}),
    selected AS (
        SELECT * FROM matching
        QUALIFY max_files IS NULL
             OR row_number() OVER (PARTITION BY job_id ORDER BY depth, path, file_id) <= max_files)"""

STATE_DOCUMENTS = f"""documents AS (SELECT state_path, {parse_json_object("body")} AS document FROM state_files),
    members AS (
        SELECT state_path, m.key AS file_id, m.value AS entry
        FROM documents, json_each(document, '$.files') m WHERE json_type(document, '$.files') = 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY state_path, m.key ORDER BY m.id DESC) = 1),
    entries AS (
        SELECT * FROM (
            SELECT state_path, file_id, entry ->> 'modified_time' AS modified_time,
                   CAST(entry ->> 'size' AS BIGINT) AS size, entry ->> 's3_key' AS dest_key, entry ->> 'etag' AS etag
            FROM members)
        WHERE coalesce(modified_time, dest_key, etag) IS NOT NULL OR size IS NOT NULL)"""

PAGES = f"""pages_read AS (
        SELECT *, page IS NOT NULL AS good, nullif(page ->> 'nextPageToken', '') AS next_token
        FROM (SELECT DISTINCT *, if(http_status = 200, {parse_json_object("body")}, NULL) AS page FROM listing_pages)),
    page_entries AS (
        SELECT request_id, folder_id, fetched_at, CAST(position - 1 AS INT) AS entry_no, entry ->> 'id' AS file_id,
               entry ->> 'name' AS name, entry ->> 'mimeType' AS mime_type, entry ->> 'modifiedTime' AS modified_time,
               {parse_bigint("(entry ->> 'size')")} AS size, entry ->> '$.parents[*]' AS parents
        FROM (SELECT *, unnest(listing) AS entry, generate_subscripts(listing, 1) AS position
              FROM (SELECT request_id, folder_id, fetched_at, page -> '$.files[*]' AS listing FROM pages_read)))"""

REACHABLE_PAGES = f"""{PAGES},
    reached AS (
        SELECT request_id, folder_id, next_token FROM pages_read WHERE good AND page_token IS NULL
        UNION
        SELECT p.request_id, p.folder_id, p.next_token
        FROM reached r JOIN pages_read p ON p.folder_id = r.folder_id AND p.page_token = r.next_token WHERE good)"""

EVENTS = f"""events_read AS (
    SELECT * FROM (
        SELECT run_id, line_no, job_id, j ->> 'event' AS event, {parse_timestamp("(j ->> 'timestamp')")} AS event_time,
               j ->> 'level' AS level, j ->> 'status' AS status, j ->> 'file_id' AS file_id, j ->> 's3_key' AS dest_key,
               j ->> 'etag' AS etag, j ->> 'path' AS path, j ->> 'error' AS error,
               try_cast(CASE event WHEN 'discovered_files' THEN j ->> 'count'
                                   WHEN 'run_complete' THEN j ->> 'discovered' END AS BIGINT) AS file_count,
               try_cast(j ->> 'failures' AS BIGINT) AS failures
        FROM (SELECT DISTINCT job_id, run_id, line_no, {parse_json_object("line")} AS j FROM run_logs))
    WHERE event_time IS NOT NULL AND event IN ('discovered_files', 'file_result', 'file_failed', 'run_complete')),
    file_events AS (SELECT * FROM events_read WHERE event IN ('file_result', 'file_failed'))"""

LATEST_RECEIPTS = """newest_receipts AS (
    SELECT * FROM upload_receipts
    QUALIFY row_number() OVER (
        PARTITION BY file_id
        ORDER BY uploaded_at DESC, dest_key, modified_time NULLS FIRST, size NULLS FIRST, etag NULLS FIRST) = 1)"""

SCANNED_FILES = f"scanned AS (SELECT DISTINCT * EXCLUDE (received_at) FROM listing_scans WHERE {IS_FILE})"

QUOTED_MD5 = "chr(34) || md5(content) || chr(34)"
