"""Queries that download and verify file content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treeferry.operators import content
from treeferry.operators.tree import select_live_files
from treeferry.queries.dataset import Dataset
from treeferry.storage import save

FETCH_CHUNK_BYTES = 65536


def fetch_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the content of each listed file, marking files that can't be downloaded as ``failed``."""
    data = Dataset(spark, data_dir)
    fetched = data.source().stage(save(data.manifest().select("file_id").distinct()))
    return fetched.selectExpr(
        "file_id", "if(content IS NULL, 'failed', 'fetched') AS status", "content"
    )


def chunked_fetch(
    spark: SparkSession, data_dir: str, chunk_size_bytes: int = FETCH_CHUNK_BYTES
) -> DataFrame:
    """Split each untrashed file's content into fixed-size chunks and return a checksum per chunk."""
    data = Dataset(spark, data_dir)
    return content.chunk_checksums(
        select_live_files(data["source_catalog"]), data["file_bodies"], chunk_size_bytes
    )


def content_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length and SHA-256 of every file body and save them as a table."""
    data = Dataset(spark, data_dir)
    return data.publish("checksums", content.content_checksums(data["file_bodies"]))


def expected_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed file's destination key and expected SHA-256, for validating a destination."""
    data = Dataset(spark, data_dir)
    checksums = content.content_checksums(data["file_bodies"])
    return (
        data.manifest()
        .join(checksums, "file_id")
        .select("file_id", "path", "dest_key", "sha256")
    )


def verify_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each untrashed file's content against its reported size and checksum, and quarantine mismatches."""
    data = Dataset(spark, data_dir)
    verdicts = data.publish(
        "verdicts",
        content.verify_bodies(
            select_live_files(data["source_catalog"]), data["file_bodies"]
        ),
    )
    data.publish(
        "quarantined_files",
        verdicts.where("verdict IN ('size_mismatch', 'checksum_mismatch')"),
    )
    return verdicts


def duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate content among untrashed files, and the storage wasted by copying every duplicate."""
    data = Dataset(spark, data_dir)
    return content.find_duplicate_content(
        select_live_files(data["source_catalog"]), data["file_bodies"]
    )
