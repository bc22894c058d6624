"""A source backed by two tables: an item catalog and the file contents."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.operators.key_filter import prefilter
from treeferry.operators.skew import with_prefix_sums
from treeferry.operators.tasks import Record, map_records
from treeferry.operators.tree import ITEM_COLUMNS, catalog_links
from treeferry.sources.base import (
    NO_CONTENT_ERROR,
    PAGE_ENTRIES_TYPE,
    RAW_PAGE_SCHEMA,
    fetch_timed_pages,
)
from treeferry.storage import SizedDataFrame, checkpoint_with_size, measure


class _StagedReader:
    """Reads content from the staged row itself. The source table is assumed not to change during a job."""

    def read(self, piece: Mapping[str, object]) -> Iterator[bytes]:
        if piece["content"] is None:
            raise FileNotFoundError(NO_CONTENT_ERROR)
        yield piece["content"]

    def is_as_listed(self, file: Mapping[str, object]) -> bool:
        return True


def _read_pages(pages: Iterator[Record]) -> Iterator[Record]:
    for folder_key, folder_pages in groupby(pages, itemgetter("job_id", "folder_id")):
        yield from fetch_timed_pages(
            *folder_key, map(itemgetter("entries"), folder_pages)
        )


class TableSource:
    """Reads items from ``catalog`` (one row per item, with ``parents``) and data from ``contents`` (file_id, content).

    Without ``contents`` the source can only be listed, which is enough for a dry run. Without
    ``catalog`` it can only be read by ID.
    """

    is_remote = False
    # Each task holds its file contents in memory.
    task_bytes = 256 << 20
    max_tasks = None
    open_reader = _StagedReader

    def __init__(self, catalog: DataFrame | None, contents: DataFrame | None = None):
        self.catalog = catalog
        self.contents = contents

    def links(self, starts: DataFrame) -> DataFrame:
        return catalog_links(self.catalog).select("parent_id", "file_id", *ITEM_COLUMNS)

    def list_folders(
        self, folders: DataFrame, concurrency: int | None = None
    ) -> DataFrame:
        return self.links(folders).join(
            folders.selectExpr("folder_id AS parent_id"), "parent_id", "left_semi"
        )

    def pages(self, folders: SizedDataFrame) -> DataFrame:
        """Paginate folders across the cluster in ``file_id`` order. Timestamps come from reading the pages sequentially."""
        children = checkpoint_with_size(self.list_folders(folders.lookup_side()))
        pagination_keys = ["folder_id", "page_size"]
        page_sizes = replace(
            folders, frame=folders.frame.select(*pagination_keys).distinct()
        )
        paginated = (
            with_prefix_sums(children, ["file_id"], "1L", ["parent_id"])
            .withColumnRenamed("parent_id", "folder_id")
            .join(page_sizes.lookup_side(), "folder_id")
            .groupBy(*pagination_keys, F.expr("before DIV page_size").alias("place"))
            .agg(
                F.to_json(
                    F.sort_array(F.collect_list(F.struct("file_id", *ITEM_COLUMNS)))
                ).alias("entries")
            )
        )
        job_pages = folders.frame.join(paginated, pagination_keys, "left").repartition(
            "job_id", "folder_id"
        )
        pages = map_records(
            job_pages.sortWithinPartitions("job_id", "folder_id", "place"),
            _read_pages,
            RAW_PAGE_SCHEMA,
        )
        return pages.withColumn("entries", F.from_json("entries", PAGE_ENTRIES_TYPE))

    def sized(self, files: DataFrame) -> DataFrame:
        file_sizes = self._contents().selectExpr(
            "file_id", "CAST(octet_length(content) AS BIGINT) AS body_bytes"
        )
        return files.join(file_sizes, "file_id", "left")

    def stage(self, files: DataFrame) -> DataFrame:
        sized_files = measure(files)
        bodies = self.bodies(sized_files).select("file_id", "content")
        # A shuffle left join keeps files without content. A left join can't broadcast its left side, so
        # small inputs use an inner join and add those files back below.
        staged = sized_files.build_side().join(
            bodies, "file_id", "inner" if sized_files.is_small else "left"
        )
        if "first_byte" in files.columns:
            staged = staged.withColumn(
                "content",
                F.expr("substring(content, int(first_byte) + 1, int(piece_bytes))"),
            )
        if not sized_files.is_small:
            return staged
        unmatched = files.join(self.contents.select("file_id"), "file_id", "left_anti")
        return staged.unionByName(unmatched, allowMissingColumns=True)

    def _contents(self) -> DataFrame:
        if self.contents is None:
            raise ValueError("this source has no table of contents to copy from")
        return self.contents

    def bodies(self, files: SizedDataFrame) -> DataFrame:
        # An incremental run needs only a few files, so filter out the rest before any shuffle.
        candidates = prefilter(self._contents(), files, "file_id")
        return candidates.selectExpr(
            "file_id",
            "0 AS part",
            "content",
            "CAST(octet_length(content) AS BIGINT) AS body_bytes",
            "CAST(NULL AS STRING) AS body_md5",
            "CAST(NULL AS STRING) AS fetch_error",
        )
