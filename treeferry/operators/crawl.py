"""Paginated folder listing, run independently for each job, with every page persisted to a batch log.

Remote sources are crawled breadth-first. Each level is committed before the next begins, so an interrupted run
resumes without refetching completed levels. Table sources resolve all folders in one traversal and use a single level.
"""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.items import IS_FOLDER
from treeferry.operators.tree import ITEM_COLUMNS, find_descendant_folders
from treeferry.sinks.versioned import BatchLog
from treeferry.sources.base import Source
from treeferry.storage import (
    SizedDataFrame,
    checkpoint_with_size,
    checkpoint_subsets,
    save,
)

LISTING_OPTIONS = ("job_id", "folder_id", "page_size", "concurrency", "is_recursive")

_FOLDER_KEY = ["job_id", "folder_id"]


def _level_label(run_id: str, level: int) -> str:
    return f"{run_id}-level{level}"


def read_recorded_pages(log: BatchLog, run_id: str) -> DataFrame:
    """Read the pages from all completed levels of a run."""
    return log.read(
        list(
            takewhile(
                bool, (log.find(_level_label(run_id, level)) for level in count(1))
            )
        )
    )


def _extract_valid_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into entries, dropping those without an id or a name since they can't be listed or copied."""
    entries = pages.selectExpr(
        "job_id", "folder_id AS parent_id", "finished_at", "inline(entries)"
    )
    return entries.dropna(subset=["file_id", "name"])


def _collect_folders_to_list(
    source: Source, jobs: SizedDataFrame, recursive_jobs: SizedDataFrame
) -> SizedDataFrame:
    roots = recursive_jobs.frame.selectExpr(
        "folder_id AS start_id", "true AS descend"
    ).distinct()
    descendants = find_descendant_folders(source.links(roots), roots).frame.where(
        "depth > 0"
    )
    job_folders = descendants.join(
        recursive_jobs.lookup_side().withColumnRenamed("folder_id", "start_id"),
        "start_id",
    )
    return checkpoint_with_size(jobs.frame.union(job_folders.select(*LISTING_OPTIONS)))


def _crawl_levels(
    source: Source,
    jobs: SizedDataFrame,
    recursive_jobs: SizedDataFrame,
    log: BatchLog,
    run_id: str,
) -> None:
    frontier, visited, level = jobs, jobs.select(*_FOLDER_KEY), 1
    while frontier.rows:
        pages = log.once(_level_label(run_id, level), lambda: source.pages(frontier))
        subfolders = _extract_valid_entries(pages).where(IS_FOLDER)
        unvisited = subfolders.selectExpr("job_id", "file_id AS folder_id").join(
            visited.lookup_side(), _FOLDER_KEY, "left_anti"
        )
        frontier = checkpoint_with_size(
            unvisited.distinct().join(
                recursive_jobs.lookup_side().drop("folder_id"), "job_id"
            )
        )
        visited = visited + frontier.select(*_FOLDER_KEY)
        level = level + 1


def crawl_jobs(
    source: Source, jobs: DataFrame, log: BatchLog, run_id: str
) -> DataFrame:
    """List each job's folder and, for recursive jobs, each descendant folder once. Return the parent-child links.

    ``jobs`` must have the ``LISTING_OPTIONS`` columns, and pages are persisted to ``log``. If an item changed
    between two jobs' requests and their pages conflict, the latest record is kept.
    """
    subsets = checkpoint_subsets(
        jobs.select(*LISTING_OPTIONS), all="true", deep="is_recursive"
    )
    if source.is_remote:
        _crawl_levels(source, subsets["all"], subsets["deep"], log, run_id)
    else:
        log.once(
            _level_label(run_id, 1),
            lambda: source.pages(
                _collect_folders_to_list(source, subsets["all"], subsets["deep"])
            ),
        )
    entries = _extract_valid_entries(read_recorded_pages(log, run_id))
    latest = entries.groupBy("parent_id", "file_id").agg(
        F.max(F.struct("finished_at", *ITEM_COLUMNS)).alias("latest")
    )
    return save(
        latest.select(
            "parent_id", "file_id", *(f"latest.{name}" for name in ITEM_COLUMNS)
        )
    )
