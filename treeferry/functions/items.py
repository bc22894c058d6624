"""Column expressions for source files and folders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDER_MIME_TYPE = "application/vnd.google-apps.folder"
ROOT_ID = "root"

# SQL predicates. Any non-folder MIME type, including null, is treated as a file.
IS_FOLDER = f"(mime_type <=> '{FOLDER_MIME_TYPE}')"
IS_FILE = f"(NOT {IS_FOLDER})"

# Sort order of a job's files. Determines which files fall within a limit and which wins a key collision.
LISTING_ORDER = ("depth", "path", "file_id")


def build_provenance_metadata(
    metadata_prefix: Column, file_id: Column, modified_time: Column, size: Column
) -> Column:
    """Build an object's metadata map: the source file ID, plus modified time and size when available."""
    metadata = F.create_map(
        F.concat(metadata_prefix, F.lit("file_id")),
        file_id,
        F.concat(metadata_prefix, F.lit("modified_time")),
        F.nullif(modified_time, F.lit("")),
        F.concat(metadata_prefix, F.lit("size")),
        size.cast("string"),
    )
    return F.map_filter(metadata, lambda _, value: value.isNotNull())


def get_provenance_value(metadata: Column, metadata_prefix: str, name: str) -> Column:
    """Return the provenance field ``name`` from an object's metadata, or null if it is missing."""
    return F.try_element_at(metadata, F.lit(metadata_prefix + name))
