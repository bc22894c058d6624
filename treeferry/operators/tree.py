"""List a folder tree stored as a table of parent-to-child links.

The iterative traversal covers folders only. Files, which make up most of the rows, are joined once at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeferry.functions.items import IS_FILE, IS_FOLDER, ROOT_ID
from treeferry.operators.graph import find_folder_routes, reachable
from treeferry.storage import SizedDataFrame

ITEM_COLUMNS = ("name", "mime_type", "modified_time", "size")

# A link extends a route if its parent is the route's last folder and it doesn't create a cycle.
ROUTE_JOIN_CONDITION = "parent_id = folder_id AND NOT (file_id IN (start_id, folder_id) OR array_contains(route, file_id))"


def explode_parent_links(items: DataFrame) -> DataFrame:
    """Explode ``parents`` into one row per item and distinct non-null ``parent_id``."""
    return (
        items.withColumn("parent_id", F.explode(F.array_distinct("parents")))
        .where("parent_id IS NOT NULL")
        .drop("parents")
    )


def catalog_links(catalog: DataFrame) -> DataFrame:
    """Return the links to untrashed items, which are the only ones visible to a listing."""
    return explode_parent_links(catalog.where("NOT trashed")).drop("trashed")


def drop_folders(items: DataFrame) -> DataFrame:
    """Filter out folders. Items of any other type count as files."""
    return items.where(IS_FILE)


def select_live_files(catalog: DataFrame) -> DataFrame:
    """Return all untrashed files in the catalog, regardless of parent folder."""
    return drop_folders(catalog.where("NOT trashed"))


def create_starts_table(spark: SparkSession, folder_id: str = ROOT_ID) -> DataFrame:
    """Create a single-row DataFrame with ``folder_id`` as its ``start_id``."""
    return spark.range(0, 1, 1, 1).select(F.lit(folder_id).alias("start_id"))


def list_children(links: DataFrame, start_folders: DataFrame) -> DataFrame:
    """Return the direct children of the given folders, as ``start_id`` plus the child's columns."""
    return links.withColumnRenamed("parent_id", "start_id").join(
        start_folders, "start_id", "left_semi"
    )


def find_routes(links: DataFrame, start_folders: DataFrame) -> SizedDataFrame:
    """Find the routes from distinct start folders to their descendant folders; see :func:`find_folder_routes`."""
    return find_folder_routes(
        links.where(IS_FOLDER).selectExpr("parent_id", "file_id AS folder_id", "name"),
        start_folders,
    )


def folder_edges(links: DataFrame) -> DataFrame:
    """Return the links to folders as (source, target) edges."""
    return links.where(IS_FOLDER).selectExpr("parent_id AS source", "file_id AS target")


def find_descendant_folders(
    links: DataFrame, start_folders: DataFrame
) -> SizedDataFrame:
    """Return every ``folder_id`` at or below each ``start_id``, with its minimum ``depth``."""
    descendants = reachable(
        folder_edges(links),
        start_folders.selectExpr("start_id AS origin", "start_id AS node"),
    )
    return descendants.select("origin AS start_id", "node AS folder_id", "depth")


def extend_routes_to_items(links: DataFrame, routes: DataFrame) -> DataFrame:
    """Extend each route by every link that doesn't create a cycle, adding ``path`` and ``depth``."""
    passthrough_cols = [name for name in links.columns if name != "parent_id"]
    return links.join(routes, F.expr(ROUTE_JOIN_CONDITION)).selectExpr(
        "start_id",
        "concat(prefix, name) AS path",
        "depth + 1 AS depth",
        *passthrough_cols,
    )


def _deduplicate_by_min_depth(
    item_paths: DataFrame, columns: Sequence[str]
) -> DataFrame:
    # Partition by file_id alone so the next join, usually with the state table, can reuse the partitioning.
    repartitioned = item_paths.repartition("file_id")
    return repartitioned.groupBy("start_id", "file_id", "path", *columns).agg(
        F.expr("min(depth) AS depth")
    )


def list_items(
    links: DataFrame, start_folders: DataFrame, columns: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """List files and folders recursively, with one row per (start_id, file_id, path) at its minimum depth.

    An item with multiple parents appears once per path. To break cycles, a route stops before revisiting an id.
    """
    return _deduplicate_by_min_depth(
        extend_routes_to_items(links, find_routes(links, start_folders).lookup_side()),
        columns,
    )


def list_files(
    links: DataFrame, start_folders: DataFrame, columns: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """Like :func:`list_items`, for files only."""
    routes = find_routes(links, start_folders).lookup_side()
    # Routes contain only folders, so files need no cycle check. Empty the id array before the large join.
    routes = routes.withColumn("route", F.expr("CAST(array() AS ARRAY<STRING>)"))
    return _deduplicate_by_min_depth(
        extend_routes_to_items(drop_folders(links), routes), columns
    )


def list_direct_files(
    links: DataFrame, start_folders: DataFrame, columns: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """Like :func:`list_files`, without recursing into subfolders."""
    files = list_children(drop_folders(links), start_folders).where(
        "file_id <> start_id"
    )
    return files.selectExpr(
        "start_id", "file_id", "name AS path", *columns, "1 AS depth"
    )


def lookup_metadata(file_ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Look up catalog metadata for each distinct ``file_id``. ``found`` is false for unmatched ids."""
    metadata = catalog.selectExpr(
        "file_id", "true AS found", *ITEM_COLUMNS, "md5_checksum"
    )
    return (
        file_ids.select("file_id")
        .distinct()
        .join(metadata, "file_id", "left")
        .fillna({"found": False})
    )
