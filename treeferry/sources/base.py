"""Interfaces and schemas shared by all sync sources."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import count
from typing import Protocol

from pyspark.sql import DataFrame

from treeferry.storage import SizedDataFrame

NO_CONTENT_ERROR = "the source has no content for this file"

BODY_SCHEMA = "file_id STRING, part INT, content BINARY, body_bytes BIGINT, body_md5 STRING, fetch_error STRING"

PAGE_ENTRIES_TYPE = "ARRAY<STRUCT<file_id STRING, name STRING, mime_type STRING, modified_time STRING, size BIGINT>>"
_PAGE_REQUEST_SCHEMA = "job_id BIGINT, folder_id STRING, page_no INT, started_at TIMESTAMP, finished_at TIMESTAMP"
PAGE_SCHEMA = f"{_PAGE_REQUEST_SCHEMA}, entries {PAGE_ENTRIES_TYPE}"
RAW_PAGE_SCHEMA = f"{_PAGE_REQUEST_SCHEMA}, entries STRING"


def fetch_timed_pages(
    job_id: int, folder_id: str, pages: Iterator[str]
) -> Iterator[dict[str, object]]:
    """Fetch a folder's pages (JSON arrays) as ``RAW_PAGE_SCHEMA`` rows. Yield one empty page if there are none."""
    for page_no in count(1):
        started_at = datetime.now(timezone.utc)
        entries = next(pages, None)
        if entries is None and page_no > 1:
            return
        request = {
            "job_id": job_id,
            "folder_id": folder_id,
            "page_no": page_no,
            "started_at": started_at,
        }
        yield request | {
            "finished_at": datetime.now(timezone.utc),
            "entries": entries or "[]",
        }


class BodyReader(Protocol):
    def read(self, piece: Mapping[str, object]) -> Iterator[bytes]:
        """Stream a staged row's content: the whole file or, for a ``part``, ``piece_bytes`` from ``first_byte``."""

    def is_as_listed(self, file: Mapping[str, object]) -> bool:
        """Return whether the file's current size equals ``body_bytes`` and it is unmodified since it was listed."""


class Source(Protocol):
    is_remote: bool
    """Whether each folder listing and file download needs its own requests, rather than being part of a scan."""

    task_bytes: int
    """Maximum number of bytes that one task should copy."""

    max_tasks: int | None
    """Maximum number of tasks that may call the source concurrently, or None for no limit."""

    open_reader: Callable[[], BodyReader]
    """Reader factory, called once in each thread that streams file content. Must be picklable."""

    def links(self, starts: DataFrame) -> DataFrame:
        """Return distinct parent-child links covering each ``start_id``, and its subfolders if ``descend`` is set.

        ``starts`` may also specify a ``page_size``, and a ``concurrency`` limit across all of its listing requests.
        Output columns: parent_id, file_id, name, mime_type, modified_time, size.
        """

    def list_folders(
        self, folders: DataFrame, concurrency: int | None = None
    ) -> DataFrame:
        """Return links to the direct children of each distinct ``folder_id``, using its ``page_size`` if given."""

    def pages(self, folders: SizedDataFrame) -> DataFrame:
        """List each ``folder_id`` for its ``job_id``, using that job's ``page_size`` and ``concurrency`` limit.

        Returns rows of ``PAGE_SCHEMA``. A folder's pages are fetched in order, and an empty folder has one page.
        """

    def sized(self, files: DataFrame) -> DataFrame:
        """Add ``body_bytes``, each file's best known size without making a request, or null if unknown."""

    def stage(self, files: DataFrame) -> DataFrame:
        """Add the columns the reader needs for each file or part, beyond ``file_id`` and ``chunk_size_bytes``.

        ``files`` may be evaluated more than once.
        """

    def bodies(self, files: SizedDataFrame) -> DataFrame:
        """Return file content as rows of ``BODY_SCHEMA``, omitting files that have none.

        Content is split into parts numbered from 0, so file size isn't bound by the size limit of a column value.
        Only the last part has the whole file's ``body_bytes`` and, if there are several parts, ``body_md5``.
        A failed download produces one row with a ``fetch_error``.
        """
