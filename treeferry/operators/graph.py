"""Graph traversals based on path doubling, so reaching depth ``d`` takes about ``log2(d)`` joins.

Each traversal keeps two kinds of row in one table: paths from the start nodes (``rooted``), and spans,
which are paths of the current stride length between any two nodes. A single join extends the rooted
paths by one stride and doubles the length of the spans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeferry.storage import SizedDataFrame, checkpoint_with_size, checkpoint_subsets

# A tree has at most one span per link. Above this ratio, the graph is too dense and the stride stops doubling.
_MAX_SPANS_PER_LINK = 4

# Above this many possible routes to one folder, the traversal deduplicates routes that produce the same path.
_MAX_WAYS = 64

# Beyond this depth, or when the data is too large to broadcast, each iteration is checkpointed as a table.
_SHALLOW_REACH = 32


class TraversalLimitExceeded(Exception):
    """Raised when a traversal reaches more nodes than the caller's limit allows."""


def find_folder_routes(links: DataFrame, starts: DataFrame) -> SizedDataFrame:
    """Return the acyclic routes from each start folder to its descendants, including the zero-length route.

    ``links`` has distinct rows of (parent_id, folder_id, name) and ``starts`` has distinct ``start_id``
    values. The result has ``start_id``, the ``folder_id`` reached, the ``prefix`` of its children's
    paths, its ``depth``, and a ``route`` that contains at least the visited folders that lie on a cycle.

    Folders with multiple parents multiply the number of routes, even when duplicate names make their paths
    identical. The product of the parent counts along a route is an upper bound on that number. If it grows
    too large, the traversal restarts, tracking only folders on cycles and deduplicating at every iteration,
    so the cost stays linear in the number of paths.
    """
    links = links.where("parent_id <> folder_id")
    parent_count = F.count("*").over(Window.partitionBy("folder_id")).cast("double")
    routes = _expand_routes(
        links.withColumns({"ways": parent_count, "route": F.array("folder_id")}),
        starts,
        merge=False,
    )
    if routes is not None:
        return routes
    edges = links.selectExpr("parent_id AS source", "folder_id AS target")
    cycle_nodes = find_cycle_groups(edges, starts.selectExpr("start_id AS node"))
    annotated_links = links.join(
        cycle_nodes, F.expr("folder_id = node"), "left"
    ).selectExpr(*links.columns, "1D AS ways", "array_compact(array(node)) AS route")
    return _expand_routes(annotated_links, starts, merge=True)


def _expand_routes(
    links: DataFrame, starts: DataFrame, merge: bool
) -> SizedDataFrame | None:
    """Expand routes by path doubling until none grows. Return None if the route count may exceed ``_MAX_WAYS``."""
    seeds = starts.selectExpr(
        "true AS rooted",
        "start_id",
        "start_id AS folder_id",
        "'' AS prefix",
        "0 AS depth",
        "array() AS route",
    ).withColumn("ways", F.lit(1.0))
    initial_spans = links.selectExpr(
        "false", "parent_id", "folder_id", "concat(name, '/')", "1", "route", "ways"
    )
    subsets = checkpoint_subsets(
        seeds.union(initial_spans), routes="rooted", spans="NOT rooted"
    )
    routes = frontier = subsets["routes"]
    spans = subsets["spans"]
    max_spans = _MAX_SPANS_PER_LINK * spans.rows
    stride, search_depth = 1, 0
    while spans.rows:
        should_double = spans.rows <= max_spans
        search_depth += stride
        extended = _extend_routes(
            frontier + spans if should_double else frontier, spans
        )
        subsets = checkpoint_subsets(
            (
                extended.withColumn("route", F.sort_array("route")).distinct()
                if merge
                else extended
            ),
            as_table=search_depth > _SHALLOW_REACH or not spans.is_small,
            routes="rooted",
            spans="NOT rooted",
            deepest=f"rooted AND depth = {search_depth}",
            tangled=f"ways > {_MAX_WAYS}",
        )
        routes += subsets["routes"]
        if not subsets["deepest"].rows:
            break
        if subsets["tangled"].rows:
            return None
        if should_double:
            frontier = routes
            spans = subsets["spans"]
            stride = 2 * stride
        else:
            frontier = subsets["routes"]
    return replace(routes, frame=routes.compacted().drop("rooted", "ways"))


def _extend_routes(routes: SizedDataFrame, spans: SizedDataFrame) -> DataFrame:
    next_spans = spans.lookup_side().selectExpr(
        "start_id AS top",
        "folder_id AS bottom",
        "prefix AS suffix",
        "depth AS length",
        "route AS rest",
        "ways AS more",
    )
    join_condition = "folder_id = top AND NOT array_contains(rest, start_id) AND NOT arrays_overlap(route, rest)"
    return (
        routes.compacted()
        .join(next_spans, F.expr(join_condition))
        .selectExpr(
            "rooted",
            "start_id",
            "bottom AS folder_id",
            "concat(prefix, suffix) AS prefix",
            "depth + length AS depth",
            "concat(route, rest) AS route",
            "ways * more AS ways",
        )
    )


def _traverse(
    edges: DataFrame,
    starts: DataFrame,
    least_origin_only: bool = False,
    most_per_start: float = math.inf,
) -> tuple[SizedDataFrame, SizedDataFrame]:
    """Return the nodes reachable from each origin and the spans of the final stride, both as (origin, node, depth)."""
    seeds = starts.selectExpr("true AS rooted", "origin", "node", "0 AS depth")
    initial_spans = edges.selectExpr("false", "source", "target", "1")
    subsets = checkpoint_subsets(
        seeds.union(initial_spans), found="rooted", spans="NOT rooted"
    )
    visited = subsets["found"]
    spans = subsets["spans"]
    max_spans = _MAX_SPANS_PER_LINK * spans.rows
    max_rows = most_per_start * max(visited.rows, 1)
    stride, search_depth = 1, 0
    while visited.rows <= max_rows:
        should_double = spans.rows <= max_spans
        search_depth += stride
        next_spans = spans.lookup_side().selectExpr(
            "origin AS top", "node AS bottom", "depth AS length"
        )
        extended = (
            (visited + spans if should_double else visited)
            .compacted()
            .join(next_spans, F.expr("node = top"))
            .selectExpr("rooted", "origin", "bottom", "depth + length")
        )
        subsets = checkpoint_subsets(
            _keep_min_depth(visited.frame.union(extended), least_origin_only),
            as_table=search_depth > _SHALLOW_REACH or not (visited + spans).is_small,
            found="rooted",
            spans="NOT rooted",
            deepest=f"rooted AND depth = {search_depth}",
        )
        visited = subsets["found"]
        if should_double:
            spans, stride = subsets["spans"], 2 * stride
        if not (subsets["deepest"].rows and spans.rows):
            return visited.select("origin", "node", "depth"), spans.select(
                "origin", "node", "depth"
            )
    raise TraversalLimitExceeded


def _keep_min_depth(df: DataFrame, least_origin_only: bool) -> DataFrame:
    if not least_origin_only:
        return df.groupBy("rooted", "origin", "node").agg(F.expr("min(depth) AS depth"))
    return (
        df.groupBy("rooted", "node", F.expr("if(rooted, NULL, origin)"))
        .agg(F.expr("min(struct(origin, depth)) AS least"))
        .select("rooted", "least.origin", "node", "least.depth")
    )


def reachable(
    edges: DataFrame, starts: DataFrame, most_per_start: float = math.inf
) -> SizedDataFrame:
    """Return the nodes reachable from each origin with their minimum ``depth``; start nodes have depth 0.

    ``edges`` has (source, target) and ``starts`` has distinct (origin, node); nodes may be of any single
    type. Routes are not enumerated, so cycles and duplicate edges add no rows. Raises
    :class:`TraversalLimitExceeded` instead of continuing once the average number of nodes reached per
    start exceeds ``most_per_start``.
    """
    return _traverse(edges, starts, most_per_start=most_per_start)[0]


def subtree_sums(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` over each ``node`` of a forest and all of its descendants.

    ``parent`` is null for a root. Uses pointer jumping: in each iteration, a node holds the partial sums
    within the current stride and adds them to its ancestor one stride above. Every iteration keeps exactly
    one row per node.
    """
    subsets = checkpoint_subsets(
        nodes.select("node", "parent", *value_cols),
        nodes="true",
        open="parent IS NOT NULL",
    )
    stride = 1
    while subsets["open"].rows:
        ancestors = (
            subsets["nodes"].select("node AS parent", "parent AS further").lookup_side()
        )
        relinked = (
            subsets["nodes"]
            .compacted()
            .join(ancestors, "parent", "left")
            .selectExpr("node", "further AS parent", *value_cols)
        )
        contributions = (
            subsets["open"]
            .compacted()
            .selectExpr("parent AS node", "NULL", *value_cols)
        )
        sum_exprs = [F.sum(name).alias(name) for name in value_cols]
        stride *= 2
        subsets = checkpoint_subsets(
            relinked.union(contributions)
            .groupBy("node")
            .agg(F.max("parent").alias("parent"), *sum_exprs),
            as_table=stride > _SHALLOW_REACH or not subsets["nodes"].is_small,
            nodes="true",
            open="parent IS NOT NULL",
        )
    return subsets["nodes"].frame.drop("parent")


def propagate_min_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum ``label`` (nulls first) that reaches each ``node``, with that label's shortest ``distance``.

    ``labels`` has (node, label, distance) and ``edges`` has (source, target, distance). Distances are
    positive and accumulate along a path. Every iteration keeps at most one rooted row per node.
    """
    seeds = labels.selectExpr(
        "true AS rooted", "node AS origin", "node", "label", "distance", "true AS fresh"
    )
    initial_spans = edges.selectExpr(
        "false", "source", "target", "NULL", "distance", "true"
    )

    def checkpoint_min_labels(
        df: DataFrame, as_table: bool
    ) -> dict[str, SizedDataFrame]:
        min_labels = df.groupBy("rooted", "origin", "node").agg(
            F.expr("min(struct(label, distance, fresh)) AS least")
        )
        predicates = {
            "found": "rooted",
            "spans": "NOT rooted",
            "improved": "rooted AND fresh",
        }
        return checkpoint_subsets(
            min_labels.select("rooted", "origin", "node", "least.*"),
            as_table,
            **predicates,
        )

    subsets = checkpoint_min_labels(seeds.union(initial_spans), as_table=False)
    spans = subsets["spans"]
    max_spans = _MAX_SPANS_PER_LINK * subsets["spans"].rows
    stride, search_depth = 1, 0
    while subsets["improved"].rows and spans.rows:
        visited = subsets["found"]
        should_double = spans.rows <= max_spans
        search_depth += stride
        next_spans = spans.lookup_side().selectExpr(
            "origin AS top", "node AS bottom", "distance AS further"
        )
        extended = (
            (visited + spans if should_double else visited)
            .compacted()
            .join(next_spans, F.expr("node = top"))
            .selectExpr(
                "rooted",
                "if(rooted, bottom, origin)",
                "bottom",
                "label",
                "distance + further",
                "true",
            )
        )
        previous = visited.compacted().withColumn("fresh", F.lit(False))
        subsets = checkpoint_min_labels(
            previous.union(extended),
            as_table=search_depth > _SHALLOW_REACH or not (visited + spans).is_small,
        )
        if should_double:
            spans, stride = subsets["spans"], 2 * stride
    return subsets["found"].frame.select("node", "label", "distance")


def _min_ancestor_and_descendant(edges: DataFrame) -> SizedDataFrame:
    """Return each node's minimum ancestor id (``above``) and descendant id (``below``), counting the node itself."""
    bidirectional_edges = edges.selectExpr("""inline(array(
             named_struct('source', struct(true AS down, source AS id), 'target', struct(true AS down, target AS id)),
             named_struct('source', struct(false AS down, target AS id), 'target', struct(false AS down, source AS id))
           ))""")
    nodes = bidirectional_edges.selectExpr(
        "explode(array(source, target)) AS node"
    ).selectExpr("node AS origin", "node")
    labels, _ = _traverse(bidirectional_edges, nodes, least_origin_only=True)
    min_ids = labels.frame.groupBy(F.col("node.id").alias("node")).agg(
        F.expr("min(if(node.down, origin.id, NULL)) AS above"),
        F.expr("min(if(node.down, NULL, origin.id)) AS below"),
    )
    return replace(labels, frame=min_ids)


def find_cycle_groups(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, its ``group_id``, and whether it is ``reachable`` from ``start_nodes``.

    A group is a strongly connected component, identified by its minimum node. All of its nodes share the
    same minimum ancestor and minimum descendant. An edge whose endpoints differ in either is on no cycle
    and is dropped. Where the minimum ancestor and descendant are the same node, that node's component is
    complete. Iterating resolves every edge without enumerating pairs of nodes within a component, so a
    long cycle costs no more than a tree of the same size.
    """
    visited, spans = _traverse(
        edges, start_nodes.selectExpr("nullif(node, node) AS origin", "node")
    )
    # A node on a cycle both starts and ends walks of any length, so this prunes nearly all of a tree in one pass.
    span_endpoints = spans.lookup_side()
    unresolved_edges = checkpoint_with_size(
        edges.join(span_endpoints.selectExpr("node AS source"), "source", "left_semi")
        .join(span_endpoints.selectExpr("origin AS target"), "target", "left_semi")
        .select("source", "target")
    )
    members = edges.selectExpr("target AS node", "target AS group_id").limit(0)
    while unresolved_edges.rows:
        min_ids = _min_ancestor_and_descendant(unresolved_edges.frame).lookup_side()
        candidate_edges = unresolved_edges.frame.join(
            min_ids.withColumnRenamed("node", "source"), "source"
        ).join(
            min_ids.withColumnRenamed("node", "target"),
            ["target", "above", "below"],
            "left_semi",
        )
        subsets = checkpoint_subsets(
            candidate_edges,
            as_table=True,
            settled="above = below",
            unsettled="above <> below",
        )
        members = members.union(subsets["settled"].frame.select("target", "above"))
        unresolved_edges = subsets["unsettled"].select("source", "target")
    reachable_nodes = visited.lookup_side().selectExpr("node", "true AS reachable")
    return (
        members.distinct()
        .join(reachable_nodes, "node", "left")
        .fillna({"reachable": False})
    )
