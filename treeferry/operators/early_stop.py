"""Breadth-first listing that stops early at ``max_files``, so that a trial run doesn't crawl the whole tree.

Depth is the primary sort key of a listing. Once the levels read so far contain enough matching files, no deeper
file can fall within the limit, and the job stops. All jobs advance together, one folder level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeferry.functions.globs import (
    matches_selection,
    build_selection_regex,
    build_selection_regex_column,
)
from treeferry.functions.items import IS_FILE, IS_FOLDER, LISTING_ORDER
from treeferry.functions.keys import dest_key
from treeferry.operators.manifest import (
    FLEET_COLUMNS,
    MANIFEST_COLUMNS,
    list_fleet_candidates,
    get_start_folders,
    limit_files_per_job,
    limit_files,
    with_dest_key,
)
from treeferry.operators.tree import (
    ROUTE_JOIN_CONDITION,
    find_descendant_folders,
    find_routes,
    create_starts_table,
)
from treeferry.options import SyncOptions
from treeferry.sources.base import Source
from treeferry.storage import (
    SizedDataFrame,
    checkpoint_with_size,
    checkpoint_subsets,
    save,
)

# SQL predicate for the jobs that can benefit from stopping early.
IS_LIMITED = "(max_files IS NOT NULL AND is_recursive)"

# If more routes than this reach one folder with the same path, routes are recomputed and merged instead of extended.
_MAX_WAYS = 64
_JOB = ("job_id", "start_id", "max_files", "name_regex", "page_size")
_FILE = ("job_id", "file_id", "path")


@dataclass(frozen=True)
class Listing:
    """Listing result: the matching ``files`` from every level each job read, and the folders it listed (``opened``).

    ``opened`` has one row per ``job_id`` and ``folder_id``, with the number of ``entries`` returned.
    """

    files: DataFrame
    opened: DataFrame


def _union_by_name(tables: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _aggregate_for_join(rows: SizedDataFrame, key: str, agg_expr: str) -> DataFrame:
    """Aggregate by ``key`` for use as the lookup side of a join. Small inputs are aggregated without a shuffle."""
    return replace(
        rows, frame=rows.compacted().groupBy(key).agg(F.expr(agg_expr))
    ).lookup_side()


def _read_level(
    links: DataFrame, frontier: SizedDataFrame, found: list[DataFrame], depth: int
) -> dict[str, SizedDataFrame]:
    """Return the files matched so far, each path at its minimum depth, and the routes to this level's subfolders."""
    children = links.join(
        frontier.lookup_side(), F.expr(ROUTE_JOIN_CONDITION)
    ).withColumn("path", F.concat("prefix", "name"))
    matches = children.where(
        F.expr(IS_FILE) & matches_selection(F.col("name"), F.col("name_regex"))
    )
    matches = matches.selectExpr(
        *_FILE, f"struct({depth} AS depth, modified_time, size) AS listed"
    )
    files = (
        _union_by_name([matches, *found])
        .groupBy(*_FILE)
        .agg(F.min("listed").alias("listed"))
    )
    routes = children.where(IS_FOLDER).selectExpr(
        *_JOB,
        "file_id AS folder_id",
        "concat(path, '/') AS prefix",
        "array_append(route, file_id) AS route",
    )
    subsets = checkpoint_subsets(
        _union_by_name([files, routes]),
        as_table=True,
        files="route IS NULL",
        routes="route IS NOT NULL",
    )
    return {
        "files": subsets["files"].select(*files.columns),
        "routes": subsets["routes"].select(*routes.columns),
    }


def list_until_limit(
    source: Source, jobs: DataFrame, concurrency: int | None = None
) -> Listing:
    """List each job level by level from its ``start_id`` until ``max_files`` files have matched ``name_regex``.

    ``jobs`` must also have ``job_id`` and ``page_size``. A folder that several jobs reach at the same level is listed once.
    """
    starts = checkpoint_with_size(
        jobs.selectExpr(
            *_JOB,
            "start_id AS folder_id",
            "'' AS prefix",
            "CAST(array() AS ARRAY<STRING>) AS route",
        )
    )
    frontier = starts
    should_merge_routes = False
    found = []
    levels = []
    visited = []
    while frontier.rows or not levels:
        folders = _aggregate_for_join(
            frontier, "folder_id", "min(page_size) AS page_size"
        )
        levels.append(save(source.list_folders(folders, concurrency)))
        visited.append(
            frontier.frame.selectExpr("job_id", "folder_id", f"{len(levels)} AS level")
        )
        level_result = _read_level(levels[-1], frontier, found, len(levels))
        found = [level_result["files"].frame]
        routes = level_result["routes"].compacted()
        if should_merge_routes:
            known_links = _union_by_name(levels).dropDuplicates(
                ["parent_id", "file_id"]
            )
            merged = find_routes(
                known_links, routes.select("start_id").distinct()
            ).frame.where(f"depth = {len(levels)}")
            routes = merged.join(routes.select(*_JOB).distinct(), "start_id").select(
                *routes.columns
            )
        file_counts = _aggregate_for_join(
            level_result["files"], "job_id", "count(*) AS count"
        )
        active_routes = routes.join(file_counts, "job_id", "left").where(
            "coalesce(count, 0) < max_files"
        )
        route_count = F.count("*").over(
            Window.partitionBy("job_id", "folder_id", "prefix")
        )
        next_level = checkpoint_subsets(
            active_routes.withColumn("ways", route_count),
            all="true",
            tangled=f"ways > {_MAX_WAYS}",
        )
        frontier = next_level["all"].select(*routes.columns)
        should_merge_routes = should_merge_routes or next_level["tangled"].rows > 0
    entries = _union_by_name(
        [
            links.selectExpr("parent_id AS folder_id", f"{n} AS level")
            for n, links in enumerate(levels, 1)
        ]
    )
    entry_counts = _union_by_name(visited).join(
        entries.groupBy("folder_id", "level").count(), ["folder_id", "level"], "left"
    )
    return Listing(
        found[0].select(*_FILE, "listed.*"),
        entry_counts.groupBy("job_id", "folder_id").agg(
            F.expr("coalesce(max(count), 0) AS entries")
        ),
    )


def build_limited_manifest(
    spark: SparkSession, source: Source, options: SyncOptions
) -> DataFrame:
    """Build the manifest for one recursive job with ``max_files`` set. The rows match those from a full listing."""
    job_columns = {
        "job_id": F.lit(options.job_id),
        "max_files": F.lit(options.max_files),
        "name_regex": F.lit(
            build_selection_regex(options.include_globs, options.exclude_globs)
        ).cast("string"),
        "page_size": F.lit(options.page_size),
    }
    listing = list_until_limit(
        source,
        create_starts_table(spark, options.folder_id).withColumns(job_columns),
        options.concurrency,
    )
    selected = limit_files(listing.files, options.max_files)
    return with_dest_key(selected, options.prefix, options.preserve_path).select(
        *MANIFEST_COLUMNS
    )


def _full_listing_cost(links: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count the folders and entries each job reads in a full listing, aggregating once per distinct start."""
    starts = jobs.selectExpr("folder_id AS start_id", "is_recursive").distinct()
    descendants = find_descendant_folders(
        links, starts.where("is_recursive")
    ).frame.selectExpr("start_id", "true", "folder_id")
    return (
        starts.where("NOT is_recursive")
        .withColumn("parent_id", F.col("start_id"))
        .union(descendants)
        .join(links.groupBy("parent_id").count(), "parent_id", "left")
        .groupBy(F.col("start_id").alias("folder_id"), "is_recursive")
        .agg(
            F.expr("count(*) AS folders_opened"),
            F.expr("coalesce(sum(count), 0) AS entries_read"),
        )
        .join(jobs, ["folder_id", "is_recursive"])
        .select("job_id", "folders_opened", "entries_read")
    )


def _list_fleet(
    source: Source, jobs: DataFrame
) -> tuple[DataFrame, Listing, DataFrame]:
    """Return the manifest for the given valid jobs, the listing of the limited jobs, and the links of the rest."""
    limited_jobs = jobs.where(IS_LIMITED)
    other_jobs = jobs.where(f"NOT {IS_LIMITED}")
    name_regex = build_selection_regex_column(
        F.col("include_globs"), F.col("exclude_globs")
    )
    listing = list_until_limit(
        source,
        limited_jobs.withColumns(
            {"start_id": F.col("folder_id"), "name_regex": name_regex}
        ),
    )
    key = dest_key(F.col("prefix"), F.col("path"), F.col("preserve_path"))
    candidates = (
        listing.files.join(limited_jobs, "job_id")
        .withColumn("dest_key", key)
        .select(*FLEET_COLUMNS)
    )
    links = source.links(get_start_folders(other_jobs))
    return (
        limit_files_per_job(list_fleet_candidates(links, other_jobs).union(candidates)),
        listing,
        links,
    )


def build_early_stop_manifest(source: Source, jobs: DataFrame) -> DataFrame:
    """Build the manifest for a table of valid jobs, listing only the folders that at least one job needs."""
    return _list_fleet(source, jobs)[0]


def compute_listing_cost(source: Source, jobs: DataFrame) -> DataFrame:
    """List each valid job and report its selected file count, last selected file, and folders and entries read."""
    jobs = save(jobs)
    manifest, listing, links = _list_fleet(source, jobs)
    early_stop_costs = listing.opened.groupBy("job_id").agg(
        F.expr("count(*)"), F.expr("sum(entries)")
    )
    costs = _full_listing_cost(links, jobs.where(f"NOT {IS_LIMITED}")).union(
        early_stop_costs
    )
    file_stats = manifest.groupBy("job_id").agg(
        F.expr("count(*) files"), F.max(F.struct(*LISTING_ORDER)).alias("last")
    )
    return (
        jobs.join(costs, "job_id")
        .join(file_stats, "job_id", "left")
        .selectExpr(
            "job_id",
            "coalesce(files, 0) AS files",
            "coalesce(files = max_files, false) AS limit_reached",
            *(f"last.{name} AS last_{name}" for name in ("file_id", "path", "depth")),
            "folders_opened",
            "entries_read",
        )
    )
