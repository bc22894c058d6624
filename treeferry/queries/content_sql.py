"""DuckDB reference SQL for the queries in :mod:`treeferry.queries.content`."""

from treeferry.queries.shared_sql import IS_FILE, MAIN_FILES, build_query

_LIVE_FILES_CTE = f"live AS (SELECT * FROM source_catalog LEFT JOIN file_bodies USING (file_id) WHERE NOT trashed AND {IS_FILE})"

FETCH_CONTENT = build_query(
    MAIN_FILES,
    """SELECT file_id, if(content IS NULL, 'failed', 'fetched') AS status, content
       FROM (SELECT DISTINCT file_id FROM files) LEFT JOIN file_bodies USING (file_id)""",
)

CHUNKED_FETCH = build_query(
    _LIVE_FILES_CTE,
    """chunks AS (
        SELECT file_id, first_byte, content[first_byte + 1:first_byte + 65536] AS chunk
        FROM (SELECT *, unnest(range(0, greatest(octet_length(content), 1), 65536)) AS first_byte
              FROM live WHERE content IS NOT NULL))""",
    """SELECT file_id, CAST(first_byte // 65536 AS INT) AS chunk_no, 'fetched' AS status, first_byte,
              octet_length(chunk) AS chunk_bytes, sha256(chunk) AS sha256
       FROM chunks
       UNION ALL SELECT file_id, 0, 'failed', NULL, NULL, NULL FROM live WHERE content IS NULL""",
)

CONTENT_CHECKSUMS = "SELECT file_id, octet_length(content) AS body_bytes, sha256(content) AS sha256 FROM file_bodies"

EXPECTED_CHECKSUMS = build_query(
    MAIN_FILES,
    "SELECT file_id, path, dest_key, sha256(content) AS sha256 FROM files JOIN file_bodies USING (file_id)",
)

VERIFY_DOWNLOADS = build_query(
    _LIVE_FILES_CTE,
    """SELECT file_id,
              CASE WHEN content IS NULL THEN 'no_body' WHEN size <> octet_length(content) THEN 'size_mismatch'
                   WHEN lower(md5_checksum) <> md5(content) THEN 'checksum_mismatch'
                   WHEN md5_checksum IS NOT NULL THEN 'verified' WHEN size IS NOT NULL THEN 'size_only'
                   ELSE 'unverifiable' END AS verdict,
              size AS reported_size, octet_length(content) AS body_bytes
       FROM live""",
)

DUPLICATE_CONTENT = build_query(
    _LIVE_FILES_CTE,
    """SELECT sha256(content) AS sha256, octet_length(content) AS body_bytes, count(*) AS files,
              min(file_id) AS first_file_id, octet_length(content) * (count(*) - 1) AS wasted_bytes
       FROM live WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) > 1""",
)
