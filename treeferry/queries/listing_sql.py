"""DuckDB reference queries for the jobs in :mod:`treeferry.queries.listing`."""

from treeferry.queries.shared_sql import (
    CHECKED_JOBS,
    IS_FILE,
    IS_FOLDER,
    LISTED,
    MAIN_FILES,
    PAGES,
    REACHABLE_PAGES,
    SELECTED_FILES,
    build_dest_key,
    passes_glob_filters,
    build_query,
)

VALIDATE_CONFIGS = build_query(
    CHECKED_JOBS,
    """SELECT job_id, problems = '' AS is_valid, problems, normal_prefix, page_size, concurrency, chunk_size_bytes,
              max_files
       FROM checked_jobs""",
)

LIST_CHILDREN = f"""
    SELECT folder_id, file_id, name, mime_type, modified_time, size, {IS_FOLDER} AS is_folder
    FROM (SELECT DISTINCT folder_id FROM sync_configs) JOIN source_catalog ON list_contains(parents, folder_id)
    WHERE NOT trashed"""

WALK_TREE = build_query(
    LISTED,
    "SELECT file_id, path, depth, name, mime_type, modified_time, size FROM listed",
)

DROP_FOLDERS = f"SELECT file_id, name, mime_type, modified_time, size, trashed FROM source_catalog WHERE {IS_FILE}"

LOOKUP_METADATA = """
    SELECT i.file_id, c.file_id IS NOT NULL AS found, name, mime_type, modified_time, size, md5_checksum
    FROM (SELECT file_id FROM sync_state UNION SELECT file_id FROM upload_receipts) i
    LEFT JOIN source_catalog c ON c.file_id = i.file_id"""

DECODE_LISTING_PAGES = build_query(
    PAGES,
    """SELECT request_id, entry_no, folder_id, file_id, name, mime_type, modified_time, size,
              coalesce(list_aggregate(parents, 'string_agg', ','), '') AS parent_ids
       FROM page_entries""",
)

_LATEST_FIRST_ORDER = "fetched_at DESC, request_id DESC, entry_no DESC"

RECORDED_LINKS = build_query(
    PAGES,
    f"""SELECT folder_id AS parent_id, file_id, name, mime_type, modified_time, size
        FROM page_entries WHERE file_id IS NOT NULL AND name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY folder_id, file_id ORDER BY {_LATEST_FIRST_ORDER}) = 1""",
)

CRAWL_LISTING_PAGES = build_query(
    REACHABLE_PAGES,
    f"""children AS (
        SELECT * EXCLUDE (parents) FROM page_entries
        WHERE request_id IN (SELECT request_id FROM reached) AND file_id IS NOT NULL AND name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY folder_id, file_id ORDER BY {_LATEST_FIRST_ORDER}) = 1)""",
    """crawl AS (
        SELECT *, name AS path, 1 AS depth, ['root', file_id] AS seen
        FROM children WHERE folder_id = 'root' AND file_id <> 'root'
        UNION ALL
        SELECT c.*, path || '/' || c.name, depth + 1, list_append(seen, c.file_id)
        FROM crawl r JOIN children c ON c.folder_id = r.file_id
        WHERE r.mime_type = 'application/vnd.google-apps.folder' AND NOT list_contains(seen, c.file_id))""",
    f"""SELECT file_id, path, depth, mime_type, modified_time, size FROM crawl
        QUALIFY row_number() OVER (PARTITION BY file_id, path ORDER BY depth, {_LATEST_FIRST_ORDER}) = 1""",
)

LISTING_GAPS = build_query(
    REACHABLE_PAGES,
    """counted AS (
        SELECT folder_id, count(*) AS requests, count(*) FILTER (NOT good) AS bad_requests,
               (SELECT count(*) FROM reached r WHERE r.folder_id = p.folder_id) AS reached_pages,
               (SELECT count(DISTINCT next_token) FROM reached r
                WHERE r.folder_id = p.folder_id AND NOT EXISTS (
                    SELECT 1 FROM pages_read g
                    WHERE g.good AND g.folder_id = r.folder_id AND g.page_token = r.next_token)) AS open_tokens
        FROM pages_read p GROUP BY folder_id)""",
    """SELECT folder_id,
              CASE WHEN reached_pages = 0 THEN 'not_started' WHEN open_tokens > 0 THEN 'broken'
                   ELSE 'complete' END AS status,
              requests, bad_requests, reached_pages, open_tokens
       FROM counted""",
)

GLOB_FILTER = build_query(
    r"""rules(rule_name, include_globs, exclude_globs) AS (VALUES
        ('tables', ['*.csv', '*.json'], ['_*', '.*']),
        ('dated', ['*_20[0-9][0-9]-??-*'], []),
        ('clean', [], ['~$*', '*.tmp', '*[[]final]*', '*\*']),
        ('odd', ['[!a-zA-Z]*', '[^r]?port*', '*.{csv,txt}'], ['a[']))""",
    f"""SELECT rule_name, file_id, name FROM source_catalog, rules
        WHERE {IS_FILE} AND {passes_glob_filters("name", "include_globs", "exclude_globs")}""",
)

LIMIT_FILES = build_query(
    MAIN_FILES,
    "SELECT file_id, path, depth, modified_time, size, dest_key FROM files ORDER BY depth, path, file_id LIMIT 100",
)

PRESERVED_KEYS = build_query(MAIN_FILES, "SELECT file_id, path, dest_key FROM files")

FLATTENED_KEYS = build_query(
    MAIN_FILES,
    f"""SELECT file_id, path, {build_dest_key("'raw/drive/'", "path", "false")} AS dest_key FROM files""",
)

FLEET_MANIFEST = build_query(
    SELECTED_FILES,
    "SELECT job_id, file_id, path, depth, bucket, dest_key FROM selected",
)

PROVENANCE_METADATA = build_query(
    SELECTED_FILES,
    """SELECT job_id, file_id, metadata_prefix || 'file_id' AS meta_key, file_id AS meta_value FROM selected
       UNION SELECT job_id, file_id, metadata_prefix || 'modified_time', modified_time FROM selected
             WHERE modified_time <> ''
       UNION SELECT job_id, file_id, metadata_prefix || 'size', CAST(size AS VARCHAR) FROM selected
             WHERE size IS NOT NULL""",
)

EARLY_STOP_LISTING = build_query(
    SELECTED_FILES,
    """reach AS (
           SELECT j.job_id, j.folder_id, j.is_recursive, count(s.file_id) AS files,
                  coalesce(files = j.max_files, false) AS limit_reached,
                  max({'depth': s.depth, 'path': s.path, 'file_id': s.file_id}) AS final
           FROM jobs j LEFT JOIN selected s ON s.job_id = j.job_id
           GROUP BY j.job_id, j.folder_id, j.is_recursive, j.max_files)""",
    """opened AS (
           SELECT job_id, folder_id FROM reach
           UNION
           SELECT job_id, l.file_id FROM reach JOIN listed l ON l.start_id = folder_id
           WHERE is_recursive AND is_folder AND (NOT limit_reached OR l.depth < final.depth))""",
    """effort AS (
           SELECT job_id, count(DISTINCT folder_id) AS folders_opened, count(file_id) AS entries_read
           FROM opened LEFT JOIN links ON parent_id = folder_id GROUP BY job_id)""",
    """SELECT job_id, files, limit_reached, final.file_id AS last_file_id, final.path AS last_path,
              final.depth AS last_depth, folders_opened, entries_read
       FROM reach JOIN effort USING (job_id)""",
)
