"""Jobs that list the source, select files and build destination keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from treeferry.functions.items import IS_FOLDER
from treeferry.operators import early_stop, manifest, pages, tree
from treeferry.operators.jobs import validate_jobs
from treeferry.queries.dataset import MAIN_SYNC, Dataset
from treeferry.storage import checkpoint_with_size

# Maps each rule name to its (include, exclude) glob lists.
GLOB_RULES = {
    "tables": (["*.csv", "*.json"], ["_*", ".*"]),
    "dated": (["*_20[0-9][0-9]-??-*"], []),
    "clean": ([], ["~$*", "*.tmp", "*[[]final]*", "*\\*"]),
    "odd": (["[!a-zA-Z]*", "[^r]?port*", "*.{csv,txt}"], ["a["]),
}

PREVIEW_FILES = 100


def validate_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job configs with defaults and validation errors, writing valid and rejected jobs to separate tables."""
    dataset = Dataset(spark, data_dir)
    validated_df = validate_jobs(dataset["sync_configs"])
    valid_df = dataset.publish("valid_jobs", validated_df.where("is_valid"))
    rejected_df = dataset.publish("rejected_jobs", validated_df.where("NOT is_valid"))
    return valid_df.union(rejected_df).select(
        "job_id",
        "is_valid",
        "problems",
        "normal_prefix",
        "page_size",
        "concurrency",
        "chunk_size_bytes",
        "max_files",
    )


def list_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct children of every configured folder, as in a non-recursive run."""
    dataset = Dataset(spark, data_dir)
    folders = checkpoint_with_size(
        dataset["sync_configs"].selectExpr("folder_id AS start_id").distinct()
    )
    return tree.list_children(dataset.links(), folders.lookup_side()).selectExpr(
        "start_id AS folder_id",
        "file_id",
        *tree.ITEM_COLUMNS,
        f"{IS_FOLDER} AS is_folder",
    )


def walk_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list all items under the root, with one row per item and relative path."""
    items_df = tree.list_items(
        Dataset(spark, data_dir).links(), tree.create_starts_table(spark)
    )
    return items_df.select("file_id", "path", "depth", *tree.ITEM_COLUMNS)


def drop_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter folders out of the catalog, keeping files with an unknown MIME type."""
    files_df = tree.drop_folders(Dataset(spark, data_dir)["source_catalog"])
    return files_df.select("file_id", *tree.ITEM_COLUMNS, "trashed")


def lookup_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current source metadata for every file the main sync has ever copied."""
    dataset = Dataset(spark, data_dir)
    file_ids_df = (
        dataset["sync_state"]
        .select("file_id")
        .union(dataset["upload_receipts"].select("file_id"))
    )
    return tree.lookup_metadata(file_ids_df, dataset["source_catalog"])


def decode_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid listing pages into one typed row per entry, and quarantine invalid pages with a reason."""
    dataset = Dataset(spark, data_dir)
    decoded_df = pages.decode_pages(dataset["listing_pages"])
    dataset.publish("quarantined_pages", pages.rejected_pages(decoded_df))
    entries_df = pages.page_entries(decoded_df).selectExpr(
        "*", "array_join(parents, ',') AS parent_ids"
    )
    return entries_df.select(
        "request_id",
        "entry_no",
        "folder_id",
        "file_id",
        *tree.ITEM_COLUMNS,
        "parent_ids",
    ).distinct()


def recorded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog from the listing pages, keeping the latest record for each parent-child link."""
    links_df = pages.entry_links(
        pages.decode_pages(Dataset(spark, data_dir)["listing_pages"])
    )
    return links_df.select("parent_id", "file_id", *tree.ITEM_COLUMNS)


def crawl_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all items under the root by following pagination tokens and subfolders in the listing pages."""
    items_df = pages.crawl_pages(
        Dataset(spark, data_dir)["listing_pages"], tree.create_starts_table(spark)
    )
    return items_df.select(
        "file_id", "path", "depth", "mime_type", "modified_time", "size"
    )


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each folder's recorded listing is complete."""
    return pages.listing_gaps(Dataset(spark, data_dir)["listing_pages"])


def glob_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files matching each rule in ``GLOB_RULES``, including trashed files."""
    files_df = tree.drop_folders(Dataset(spark, data_dir)["source_catalog"])
    return manifest.match_rules(files_df, GLOB_RULES).select(
        "rule_name", "file_id", "name"
    )


def limit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files the main sync would select with ``max_files`` set, prioritizing the lowest depth."""
    preview_config = replace(MAIN_SYNC, max_files=PREVIEW_FILES)
    return early_stop.build_limited_manifest(
        spark, Dataset(spark, data_dir).source(), preview_config
    )


def early_stop_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each valid job's folder only to the depth needed to reach ``max_files``, and report the listing cost."""
    dataset = Dataset(spark, data_dir)
    return early_stop.compute_listing_cost(dataset.source(), dataset.jobs())


def preserved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed file's destination key, preserving its relative path."""
    return Dataset(spark, data_dir).manifest().select("file_id", "path", "dest_key")


def flattened_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed file's destination key, using only the basename of its path."""
    flattened_df = Dataset(spark, data_dir).manifest(
        replace(MAIN_SYNC, preserve_path=False)
    )
    return flattened_df.select("file_id", "path", "dest_key")


def fleet_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a manifest table of the selected files and destination keys for every valid job."""
    dataset = Dataset(spark, data_dir)
    manifest_df = manifest.build_fleet_manifest(dataset.links(), dataset.jobs())
    return dataset.publish(
        "manifest",
        manifest_df.select("job_id", "file_id", "path", "depth", "bucket", "dest_key"),
    )


def provenance_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provenance metadata entries that each valid job would store with each of its files."""
    dataset = Dataset(spark, data_dir)
    manifest_df = manifest.build_fleet_manifest(dataset.links(), dataset.jobs())
    files_df = manifest_df.select(
        "job_id", "file_id", "metadata_prefix", "modified_time", "size"
    ).distinct()
    provenance_df = manifest.with_provenance(files_df)
    return provenance_df.selectExpr(
        "job_id", "file_id", "explode(metadata) AS (meta_key, meta_value)"
    )
