"""Test the path-doubling graph traversals against brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from tests.support import folder, frame, collect_records, collect_sorted_tuples
from treeferry.operators.graph import (
    find_cycle_groups,
    find_folder_routes,
    propagate_min_labels,
    reachable,
)
from treeferry.operators.tree import catalog_links, list_items, create_starts_table


def _generate_random_edges(
    seed: int, nodes: int = 14, edges: int = 20
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return sorted(
        {(f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}") for _ in range(edges)}
    )


def _enumerate_simple_paths(edges, path: tuple[str, ...]):
    yield path
    for parent, child in edges:
        if parent == path[-1] and child not in path:
            yield from _enumerate_simple_paths(edges, (*path, child))


def _assert_paths_match(spark, edges, start_nodes):
    named_edges = [(parent, child, child.upper()) for parent, child in edges]
    links_df = frame(
        spark, "parent_id STRING, folder_id STRING, name STRING", named_edges
    )
    actual = find_folder_routes(
        links_df, frame(spark, "start_id STRING", [(start,) for start in start_nodes])
    )
    expected = [
        (
            start,
            path[-1],
            "".join(f"{node.upper()}/" for node in path[1:]),
            len(path) - 1,
        )
        for start in start_nodes
        for path in _enumerate_simple_paths(edges, (start,))
    ]
    assert collect_sorted_tuples(
        actual.frame, "start_id", "folder_id", "prefix", "depth"
    ) == sorted(expected, key=repr)
    assert actual.rows == len(expected)


def test_finds_paths_through_cycles_and_shared_folders(spark, no_broadcasts):
    _assert_paths_match(
        spark, _generate_random_edges(3, edges=26), [f"n{n}" for n in range(14)]
    )


def test_unreachable_clique_does_not_cause_path_explosion(spark):
    clique = list(permutations([f"c{n}" for n in range(20)], 2))
    chain = [(f"n{n}", f"n{n + 1}") for n in range(9)]
    _assert_paths_match(spark, clique + chain, ["n0"])


def test_reachable_returns_min_depths_in_random_graph(spark):
    edges = _generate_random_edges(5)
    start_nodes = ["n0", "n1", "n2", "lonely"]
    expected = {}
    for start in start_nodes:
        for path in sorted(
            _enumerate_simple_paths(edges, (start,)), key=len, reverse=True
        ):
            expected[start, path[-1]] = len(path) - 1
    actual = reachable(
        frame(spark, "source STRING, target STRING", edges * 2),
        frame(
            spark,
            "origin STRING, node STRING",
            [(start, start) for start in start_nodes],
        ),
    )
    assert {
        (row["origin"], row["node"]): row["depth"]
        for row in collect_records(actual.frame)
    } == expected


def test_reachable_returns_min_depths_in_graph_too_dense_for_path_doubling(spark):
    hub_edges = [(f"in{n}", "hub") for n in range(30)] + [
        ("hub", f"out{n}") for n in range(30)
    ]
    chain_edges = [(f"n{n}", f"n{n + 1}") for n in range(7)]
    edges_df = frame(spark, "source STRING, target STRING", hub_edges + chain_edges)
    actual = reachable(
        edges_df, frame(spark, "origin STRING, node STRING", [("n0", "n0")])
    )
    assert collect_sorted_tuples(actual.frame, "node", "depth") == [
        (f"n{n}", n) for n in range(8)
    ]


def test_propagates_min_label_with_shortest_distance_in_random_graph(spark):
    rng = random.Random(4)
    edge_weights = {
        edge: rng.randint(1, 9) for edge in _generate_random_edges(4, edges=24)
    }
    labels = [
        (f"n{rng.randrange(14)}", rng.randrange(3), rng.randrange(5)) for _ in range(6)
    ]
    expected = {}
    for node, label, distance in labels:
        for path in _enumerate_simple_paths(edge_weights, (node,)):
            candidate = label, distance + sum(
                map(edge_weights.get, zip(path, path[1:]))
            )
            expected[path[-1]] = min(candidate, expected.get(path[-1], candidate))
    actual_df = propagate_min_labels(
        frame(
            spark,
            "source STRING, target STRING, distance BIGINT",
            [(*edge, weight) for edge, weight in edge_weights.items()],
        ),
        frame(spark, "node STRING, label INT, distance BIGINT", labels),
    )
    assert {
        node: (label, distance)
        for node, label, distance in collect_sorted_tuples(actual_df)
    } == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_cycle_groups_are_strongly_connected_components(spark, seed):
    edges = _generate_random_edges(seed, nodes=60, edges=80) + [
        ("n1", "z1"),
        ("z1", "z2"),
        ("z2", "z1"),
        ("z2", "n2"),
        ("z3", "z3"),
    ]
    closure = set(edges)
    while (
        new_pairs := {(a, d) for a, b in closure for c, d in edges if b == c} - closure
    ):
        closure |= new_pairs
    expected = [
        (
            node,
            min(b for a, b in closure if a == node and (b, a) in closure),
            node == "n0" or ("n0", node) in closure,
        )
        for node, target in closure
        if node == target
    ]
    actual_df = find_cycle_groups(
        frame(spark, "source STRING, target STRING", edges),
        frame(spark, "node STRING", [("n0",)]),
    )
    assert collect_sorted_tuples(actual_df, "node", "group_id", "reachable") == sorted(
        expected, key=repr
    )


def test_groups_large_cycle_without_enumerating_node_pairs(spark):
    edges_df = spark.range(5000).selectExpr("id AS source", "(id + 7) % 5000 AS target")
    actual_df = find_cycle_groups(edges_df, spark.range(-1, 0).toDF("node"))
    assert collect_sorted_tuples(
        actual_df.groupBy("group_id", "reachable").count()
    ) == [(0, False, 5000)]


def test_reachable_visits_every_node_in_long_cycle(spark):
    edges_df = spark.range(1500).selectExpr("id AS source", "(id + 1) % 1500 AS target")
    actual = reachable(
        edges_df, spark.range(1).selectExpr("id AS origin", "id AS node")
    )
    assert collect_sorted_tuples(actual.frame, "node", "depth") == sorted(
        ((n, n) for n in range(1500)), key=repr
    )


def test_deduplicates_paths_in_diamond_chain_of_same_named_folders(spark):
    levels = [["root"], *([f"a{level}", f"b{level}"] for level in range(40))]
    catalog = [
        folder(name, "d", *parents)
        for parents, level in zip(levels, levels[1:])
        for name in level
    ]
    catalog += [folder("x", "x", "a39", "y"), folder("y", "y", "x", "y")]
    listing_df = list_items(
        catalog_links(frame(spark, "source_catalog", catalog)),
        create_starts_table(spark),
    )
    expected = [
        (name, "/".join("d" * depth), depth)
        for depth, level in enumerate(levels)
        for name in level
        if depth
    ]
    expected += [("x", "d/" * 40 + "x", 41), ("y", "d/" * 40 + "x/y", 42)]
    assert collect_sorted_tuples(listing_df, "file_id", "path", "depth") == sorted(
        expected, key=repr
    )
