"""Checksums of file bodies stored in a table. Bodies are hashed map-side and never shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DIGEST_EXPRS = (
    "CAST(octet_length(content) AS BIGINT) AS body_bytes",
    "sha2(content, 256) AS sha256",
)


def content_checksums(bodies: DataFrame) -> DataFrame:
    """Return each body's length as ``body_bytes`` and its SHA-256 digest in lowercase hex."""
    return bodies.selectExpr("file_id", *_DIGEST_EXPRS)


def chunk_checksums(
    files: DataFrame, bodies: DataFrame, chunk_size_bytes: int
) -> DataFrame:
    """Split each file's body into chunks and return one row per chunk with its checksum.

    An empty body yields one empty chunk. A missing body yields a single ``failed`` row and doesn't affect other files.
    """
    if chunk_size_bytes < 1:
        raise ValueError("chunk_size_bytes must be at least 1")
    # Cap the chunk size at the maximum length of a binary column value.
    size = min(chunk_size_bytes, 2**31 - 1)
    chunks = (
        bodies.selectExpr(
            "file_id",
            "content",
            f"explode(sequence(0L, greatest(octet_length(content) - 1, 0) DIV {size})) AS chunk",
        )
        .selectExpr(
            "file_id",
            "chunk",
            f"substring(content, CAST(chunk * {size} + 1 AS INT), {size}) AS content",
        )
        .selectExpr("file_id", "chunk", *_DIGEST_EXPRS)
    )
    return (
        files.select("file_id")
        .join(chunks, "file_id", "left")
        .selectExpr(
            "file_id",
            "CAST(coalesce(chunk, 0) AS INT) AS chunk_no",
            "if(chunk IS NULL, 'failed', 'fetched') AS status",
            f"chunk * {size} AS first_byte",
            "body_bytes AS chunk_bytes",
            "sha256",
        )
    )


def verify_bodies(files: DataFrame, bodies: DataFrame) -> DataFrame:
    """Validate each file's body against the size and MD5 checksum reported by the source."""
    digests = bodies.selectExpr("file_id", _DIGEST_EXPRS[0], "md5(content) AS body_md5")
    return files.join(digests, "file_id", "left").selectExpr(
        "file_id",
        """CASE WHEN body_bytes IS NULL THEN 'no_body'
                WHEN size <> body_bytes THEN 'size_mismatch'
                WHEN translate(md5_checksum, 'ABCDEF', 'abcdef') <> body_md5 THEN 'checksum_mismatch'
                WHEN md5_checksum IS NOT NULL THEN 'verified'
                WHEN size IS NOT NULL THEN 'size_only'
                ELSE 'unverifiable' END AS verdict""",
        "size AS reported_size",
        "body_bytes",
    )


def find_duplicate_content(files: DataFrame, bodies: DataFrame) -> DataFrame:
    """Return one row per group of files with identical non-empty content, with the bytes wasted by duplicates."""
    return (
        content_checksums(bodies.where("octet_length(content) > 0"))
        .join(files.select("file_id"), "file_id", "left_semi")
        .groupBy("sha256", "body_bytes")
        .agg(F.expr("count(*) AS files"), F.expr("min(file_id) AS first_file_id"))
        .where("files > 1")
        .selectExpr("*", "body_bytes * (files - 1) AS wasted_bytes")
    )
