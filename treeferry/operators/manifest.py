"""Build the manifest: the files that a job selects and their destination keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.globs import (
    matches_selection,
    matches_glob_filters,
    build_selection_regex_column,
)
from treeferry.functions.items import LISTING_ORDER, build_provenance_metadata
from treeferry.functions.keys import dest_key
from treeferry.operators.skew import with_row_numbers
from treeferry.operators.tree import list_direct_files, list_files, create_starts_table
from treeferry.options import ROW_OPTIONS, SyncOptions
from treeferry.storage import checkpoint_subsets, save

MANIFEST_COLUMNS = ("file_id", "path", "depth", "modified_time", "size", "dest_key")
_JOB_COLUMNS = (*ROW_OPTIONS, "state_path", "max_files")
FLEET_COLUMNS = (*_JOB_COLUMNS, *MANIFEST_COLUMNS)

_LISTED_COLUMNS = ("name", "modified_time", "size")

# Up to this limit, take the top N per partition and merge them in one task. Larger limits use a distributed sort.
_TOP_ROWS_LIMIT = 10_000


def filter_names(
    files: DataFrame, include: Iterable[str] | None, exclude: Iterable[str] | None
) -> DataFrame:
    """Keep the files whose name matches an include glob (if any are given) and no exclude glob."""
    return files.where(matches_glob_filters(F.col("name"), include, exclude))


def match_rules(
    files: DataFrame, rules: Mapping[str, tuple[Iterable[str], Iterable[str]]]
) -> DataFrame:
    """Return one row per file and matching named (include, exclude) rule, in a single pass over the files."""
    match_exprs = [
        F.when(matches_glob_filters(F.col("name"), *globs), F.lit(rule))
        for rule, globs in rules.items()
    ]
    return files.withColumn("rule_name", F.explode(F.array(*match_exprs))).where(
        "rule_name IS NOT NULL"
    )


def limit_files(files: DataFrame, max_files: int | None) -> DataFrame:
    """Return the first ``max_files`` rows in listing order. None or 0 means no limit."""
    if not max_files:
        return files
    if max_files < 0:
        raise ValueError("max_files must not be negative")
    if max_files <= _TOP_ROWS_LIMIT:
        return files.orderBy(*LISTING_ORDER).limit(max_files)
    return (
        with_row_numbers(files, LISTING_ORDER)
        .where(F.col("position") <= max_files)
        .select(*files.columns)
    )


def with_dest_key(
    files: DataFrame, prefix: str, preserve_path: bool = True
) -> DataFrame:
    """Add each file's ``dest_key`` under a prefix."""
    return files.withColumn(
        "dest_key", dest_key(F.lit(prefix), F.col("path"), preserve_path)
    )


def with_provenance(files: DataFrame) -> DataFrame:
    """Add a provenance ``metadata`` map using each row's ``metadata_prefix``, unless the column already exists."""
    if "metadata" in files.columns:
        return files
    input_cols = map(F.col, ("metadata_prefix", "file_id", "modified_time", "size"))
    return files.withColumn("metadata", build_provenance_metadata(*input_cols))


def build_job_manifest(links: DataFrame, options: SyncOptions) -> DataFrame:
    """Build the manifest for one job. The file limit applies after glob filtering and before any files are skipped."""
    list_fn = list_files if options.is_recursive else list_direct_files
    files = list_fn(
        links,
        create_starts_table(links.sparkSession, options.folder_id),
        _LISTED_COLUMNS,
    )
    selected = limit_files(
        filter_names(files, options.include_globs, options.exclude_globs),
        options.max_files,
    )
    return with_dest_key(selected, options.prefix, options.preserve_path).select(
        *MANIFEST_COLUMNS
    )


def get_start_folders(jobs: DataFrame) -> DataFrame:
    """Return each distinct job folder as ``start_id``, whether any job recurses into it, and the minimum page size."""
    return jobs.groupBy(F.col("folder_id").alias("start_id")).agg(
        F.expr("bool_or(is_recursive) AS descend"),
        F.expr("min(page_size) AS page_size"),
    )


def list_fleet_candidates(links: DataFrame, jobs: DataFrame) -> DataFrame:
    """List the files that match each job, with the job's row options, state path and ``max_files``.

    ``jobs`` must be valid. All folders are traversed together, and a folder shared by several jobs is traversed once.
    """
    name_regex = build_selection_regex_column(
        F.col("include_globs"), F.col("exclude_globs")
    ).alias("name_regex")
    job_configs = jobs.select(
        "folder_id",
        "is_recursive",
        "prefix",
        "preserve_path",
        name_regex,
        *_JOB_COLUMNS,
    )
    # Union the jobs with their distinct folders so that one pass computes the size of both.
    jobs_and_folders = job_configs.unionByName(
        get_start_folders(jobs).drop("page_size"), allowMissingColumns=True
    )
    subsets = checkpoint_subsets(
        jobs_and_folders, jobs="descend IS NULL", deep="descend", shallow="NOT descend"
    )
    files = list_direct_files(
        links, subsets["shallow"].select("start_id").lookup_side(), _LISTED_COLUMNS
    )
    if subsets["deep"].rows:
        files = files.unionByName(
            list_files(links, subsets["deep"].frame.select("start_id"), _LISTED_COLUMNS)
        )
    job_lookup = subsets["jobs"].select(*job_configs.columns).lookup_side()
    return (
        files.join(
            job_lookup, F.expr("start_id = folder_id AND (is_recursive OR depth = 1)")
        )
        .where(matches_selection(F.col("name"), F.col("name_regex")))
        .withColumn(
            "dest_key", dest_key(F.col("prefix"), F.col("path"), F.col("preserve_path"))
        )
        .select(*FLEET_COLUMNS)
    )


def limit_files_per_job(candidates: DataFrame) -> DataFrame:
    """Keep each job's first ``max_files`` rows in listing order. The result is cheap to read repeatedly."""
    materialized = save(candidates)
    ranked = with_row_numbers(
        materialized.where("max_files IS NOT NULL"), LISTING_ORDER, ["job_id"]
    )
    within_limit = ranked.where("position <= max_files").select(*materialized.columns)
    return materialized.where("max_files IS NULL").union(within_limit).drop("max_files")


def build_fleet_manifest(links: DataFrame, jobs: DataFrame) -> DataFrame:
    """Build the combined manifest for a table of valid jobs."""
    return limit_files_per_job(list_fleet_candidates(links, jobs))
