"""Reports on the source folder hierarchy: sizes, unreachable items, cycles and duplicates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeferry.functions.items import IS_FOLDER, ROOT_ID
from treeferry.operators.graph import (
    TraversalLimitExceeded,
    find_cycle_groups,
    propagate_min_labels,
    reachable,
    subtree_sums,
)
from treeferry.operators.skew import with_group_aggregates
from treeferry.operators.tree import (
    catalog_links,
    drop_folders,
    folder_edges,
    select_live_files,
    explode_parent_links,
    find_routes,
    create_starts_table,
)
from treeferry.storage import checkpoint_with_size, save

# Summing two 60-bit slices of each element's hash gives an order-independent signature for a set.
_HASH_PIECE_DIGITS = 15

_SIZES = ("folders", "files", "total_bytes", "unsized_files")
_MOST_ANCESTORS_ON_AVERAGE = 16


def _get_untrashed_folders(catalog: DataFrame) -> DataFrame:
    return catalog.where(f"NOT trashed AND {IS_FOLDER}").selectExpr(
        "file_id AS start_id"
    )


def compute_folder_sizes(catalog: DataFrame) -> DataFrame:
    """Compute recursive file, subfolder and byte totals for each non-trashed folder, counting each item once.

    Files are pre-aggregated by their set of parents. In a tree of typical depth, each aggregate is joined directly
    to its ancestors. If the average ancestor count exceeds the limit, this falls back to a bottom-up rollup.
    """
    folders = catalog.where(f"NOT trashed AND {IS_FOLDER}").selectExpr(
        "struct(true AS is_folder, file_id AS id) AS node",
        "array_remove(parents, file_id) AS parents",
        "1L AS folders",
    )
    file_totals = (
        select_live_files(catalog)
        .groupBy(F.expr("sort_array(parents) AS parents"))
        .agg(
            F.expr("count(*) AS files"),
            F.expr("coalesce(sum(size), 0) AS total_bytes"),
            F.expr("count_if(size IS NULL) AS unsized_files"),
        )
        .selectExpr(
            "struct(false AS is_folder, to_json(struct(parents)) AS id) AS node", "*"
        )
    )
    nodes = save(folders.unionByName(file_totals, allowMissingColumns=True).fillna(0))
    edges = checkpoint_with_size(
        nodes.selectExpr("node AS target", "explode(array_distinct(parents)) AS id")
        .selectExpr("struct(true AS is_folder, id) AS source", "target")
        .join(nodes.selectExpr("node AS source"), "source", "left_semi")
    ).frame
    try:
        partial_sums = _propagate_to_ancestors(nodes, edges, _MOST_ANCESTORS_ON_AVERAGE)
    except TraversalLimitExceeded:
        partial_sums = _roll_up_sizes(nodes, edges)
    return (
        partial_sums.where("node.is_folder")
        .groupBy(F.col("node.id").alias("folder_id"))
        .agg(*(F.sum(name).alias(name) for name in _SIZES))
        .selectExpr(
            "folder_id",
            "files",
            "folders - 1 AS subfolders",
            "total_bytes",
            "unsized_files",
        )
    )


def _propagate_to_ancestors(
    node_sizes: DataFrame, edges: DataFrame, max_avg_ancestors: float = math.inf
) -> DataFrame:
    """Emit each node's size metrics once for the node itself and once for each ancestor, keyed by ``node``."""
    reversed_edges = edges.selectExpr("target AS source", "source AS target")
    start_nodes = node_sizes.selectExpr("node origin", "node")
    ancestors = reachable(reversed_edges, start_nodes, max_avg_ancestors).frame
    return ancestors.join(
        node_sizes.withColumnRenamed("node", "origin"), "origin"
    ).select("node", *_SIZES)


def _roll_up_sizes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return partial sums of each node's size metrics, avoiding row explosion on deep chains and long cycles.

    Cutting the parent edges of multi-parent nodes and of one folder per cycle leaves a forest, which is
    aggregated bottom-up. Only the subtree roots created by these cuts are joined to their ancestors.
    """
    parent_stats = edges.groupBy(F.col("target").alias("node")).agg(
        F.expr("count(*) AS parent_count"), F.expr("min(source) AS only_parent")
    )
    with_parents = save(nodes.join(parent_stats, "node", "left"))
    cycles = find_cycle_groups(
        edges.where("target.is_folder"),
        with_parents.where("only_parent IS NULL").select("node"),
    )
    flagged_nodes = save(
        with_parents.join(cycles.select("node", "group_id"), "node", "left").withColumn(
            "is_cut", F.expr("coalesce(parent_count > 1 OR node = group_id, false)")
        )
    )
    subtree_totals = subtree_sums(
        flagged_nodes.withColumn("parent", F.expr("if(is_cut, NULL, only_parent)")),
        _SIZES,
    )
    propagated_totals = _propagate_to_ancestors(
        subtree_totals.join(flagged_nodes.where("is_cut").select("node"), "node"), edges
    )
    # Exclude folders in a cycle: they reach the root of their own subtree, so its propagated total already covers them.
    local_totals = subtree_totals.join(
        flagged_nodes.where("NOT is_cut AND group_id IS NULL").select("node"), "node"
    )
    return propagated_totals.unionByName(local_totals)


def find_unreachable_items(catalog: DataFrame, root_id: str = ROOT_ID) -> DataFrame:
    """Return the items that a sync starting at ``root_id`` cannot reach, each with a ``reason``."""
    # Traverse two versions of the graph in one pass: one that excludes trashed folders and one that includes them.
    edges = (
        explode_parent_links(catalog.where(IS_FOLDER))
        .selectExpr(
            "*", "explode(if(trashed, array(false), array(false, true))) AS live"
        )
        .selectExpr(
            "struct(live, parent_id AS id) AS source",
            "struct(live, file_id AS id) AS target",
        )
    )
    start_nodes = (
        create_starts_table(catalog.sparkSession, root_id)
        .selectExpr("start_id AS id", "explode(array(false, true)) AS live")
        .selectExpr("struct(live, id) AS origin", "struct(live, id) AS node")
    )
    visited = reachable(edges, start_nodes).frame.selectExpr(
        "node.id AS parent_id", "if(node.live, 2, 1) AS standing"
    )
    folders = catalog.where(IS_FOLDER).selectExpr("file_id", "0")
    # standing: 2 = reachable from the root, 1 = reachable only if trashed folders are included, 0 = unreachable.
    reachability = checkpoint_with_size(
        visited.union(folders)
        .groupBy("parent_id")
        .agg(F.expr("max(standing) standing"))
    )
    return (
        catalog.selectExpr(
            "*", f"{IS_FOLDER} AS is_folder", "explode_outer(parents) AS parent_id"
        )
        .join(reachability.lookup_side(), "parent_id", "left")
        .where("trashed OR size(parents) > 1 OR NOT standing <=> 2")
        .groupBy("file_id", "name", "is_folder", "trashed")
        .agg(F.expr("count(parent_id) AS parents"), F.expr("max(standing) AS standing"))
        .where("trashed OR NOT standing <=> 2")
        .selectExpr(
            "file_id",
            "name",
            "is_folder",
            """CASE WHEN trashed THEN 'trashed'
                    WHEN standing = 1 THEN 'under_trash'
                    WHEN parents = 0 THEN 'no_parent'
                    WHEN standing IS NULL THEN 'lost_parent'
                    ELSE 'cut_off' END AS reason""",
        )
    )


def find_folder_cycles(catalog: DataFrame, root_id: str = ROOT_ID) -> DataFrame:
    """Return the non-trashed folders that are part of a cycle, grouped by strongly connected component."""
    root = create_starts_table(catalog.sparkSession, root_id).toDF("node")
    cycle_nodes = find_cycle_groups(folder_edges(catalog_links(catalog)), root)
    with_group_size = with_group_aggregates(
        cycle_nodes, ["group_id"], [F.expr("count(*) AS group_size")], ["node"]
    )
    return with_group_size.selectExpr(
        "node AS folder_id", "group_id", "group_size", "reachable"
    )


def _find_duplicate_candidates(catalog: DataFrame) -> DataFrame:
    """Return the folders (as ``start_id``) that share their minimum file hash and its path length with another folder.

    Files are ordered by a hash of their checksum and basename, with null checksums first. Duplicate folders
    always match, while a folder and its parent rarely do. This prefilter avoids enumerating any paths.
    """
    links = catalog_links(catalog)
    labels = drop_folders(links).selectExpr(
        "parent_id AS node",
        "if(md5_checksum IS NULL, NULL, xxhash64(md5_checksum, substring_index(name, '/', -1))) AS label",
        "bigint(length(name)) AS distance",
    )
    parent_edges = links.where(IS_FOLDER).selectExpr(
        "file_id AS source", "parent_id AS target", "length(name) + 1L AS distance"
    )
    min_labels = (
        propagate_min_labels(parent_edges, labels)
        .where("label IS NOT NULL")
        .withColumnRenamed("node", "start_id")
    )
    return with_group_aggregates(
        min_labels.join(_get_untrashed_folders(catalog), "start_id", "left_semi"),
        ["label", "distance"],
        [F.expr("count(*) AS folders")],
        ["start_id"],
        refine=lambda groups: groups.where("folders > 1"),
    ).select("start_id")


def find_duplicate_folders(catalog: DataFrame) -> DataFrame:
    """Return the folders that have the same set of (relative path, checksum) pairs as another folder.

    Folders with no files, or with a file whose checksum is null, are excluded. Only candidate duplicates
    are traversed and expanded to file level; every other folder costs a single row.
    """
    links = catalog_links(catalog)
    folder_paths = find_routes(links, _find_duplicate_candidates(catalog)).select(
        "start_id", "folder_id", "prefix"
    )
    files = drop_folders(links).selectExpr(
        "parent_id AS folder_id", "name", "md5_checksum"
    )
    hash_slices = [
        f"conv(substr(element, {start}, {_HASH_PIECE_DIGITS}), 16, 10)"
        for start in (1, 1 + _HASH_PIECE_DIGITS)
    ]
    signatures = save(
        files.join(folder_paths.lookup_side(), "folder_id")
        .selectExpr(
            "start_id",
            "sha2(concat(length(md5_checksum), ':', md5_checksum, prefix, name), 256) AS element",
        )
        .distinct()
        .groupBy(F.col("start_id").alias("folder_id"))
        .agg(
            F.expr("count(*) AS files"),
            *(
                F.expr(f"sum(CAST({hash_slice} AS DECIMAL(28, 0))) AS sum_{i}")
                for i, hash_slice in enumerate(hash_slices)
            ),
        )
    )
    return with_group_aggregates(
        signatures,
        ["files", "sum_0", "sum_1"],
        [F.expr("min(folder_id) AS group_id"), F.expr("count(*) AS copies")],
        ["folder_id"],
        refine=lambda groups: groups.where("copies > 1"),
    ).select("folder_id", "group_id", "copies", "files")


def find_heavy_hitter_folders(catalog: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the folders with at least ``1 / one_in`` of all non-trashed parent-child links, with exact counts."""
    counts = (
        catalog_links(catalog)
        .groupBy(F.col("parent_id").alias("folder_id"))
        .agg(F.expr("count(*) AS children"))
    )
    return counts.withColumn(
        "total_links", counts.agg(F.sum("children")).scalar()
    ).where(F.col("children") * one_in >= F.col("total_links"))
