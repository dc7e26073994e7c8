"""Tests that the join-based graph algorithms match brute-force implementations."""

import random

from marketbars.operators.graphs import connected_components, shortest_paths
from tests.support import make_df, values


def graphs():
    """Return edge lists: a long chain ending in a cycle (plus an unreachable cycle), a random graph, and one edge."""
    rng = random.Random(0)
    nodes = [f"n{i}" for i in rng.sample(range(1000), 120)]
    chain_edges = [
        *zip(["root", *nodes], nodes),
        (nodes[-1], nodes[60]),
        ("x", "y"),
        ("y", "x"),
        ("y", "z"),
    ]
    random_edges = [tuple(rng.choices(["root", *nodes[:25]], k=2)) for _ in range(55)]
    return {"chain": chain_edges, "tangle": random_edges, "edge": [("root", "a")]}


def edges(spark):
    rows = [
        (graph, *edge, f"e{i:03}", 2.0 ** (i % 3 - 1))
        for graph, edge_list in graphs().items()
        for i, edge in enumerate(edge_list)
    ]
    return rows, make_df(
        spark, "graph string, src string, dst string, label string, weight double", rows
    )


def test_shortest_paths(spark):
    rows, edges_df = edges(spark)
    best_paths = {(graph, "root"): (0, "", 1.0) for graph in graphs()}
    for hops in range(len(rows)):
        for graph, src, dst, label, weight in rows:
            if best_paths.get((graph, src), [None])[0] == hops:
                best_paths.setdefault(
                    (graph, dst), (hops + 1, label, best_paths[graph, src][2] * weight)
                )
    expected = sorted((*node, *path) for node, path in best_paths.items() if path[0])
    assert values(shortest_paths(edges_df, ["graph"], "root")) == expected


def test_connected_components(spark):
    rows, edges_df = edges(spark)
    edge_list = [
        ((graph, src), (graph, dst)) for graph, src, dst, *_ in rows if src != dst
    ]
    component_ids = {node: node[1] for edge in edge_list for node in edge}
    for a, b in edge_list * len(edge_list):
        component_ids[a] = component_ids[b] = min(component_ids[a], component_ids[b])
    expected = sorted((*node, component) for node, component in component_ids.items())
    assert values(connected_components(edges_df, ["graph"])) == expected


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    nodes = ["root", *(f"n{i}" for i in range(5))]
    rows = [
        ("g", *edge) for pair in zip(nodes, nodes[1:]) for edge in (pair, pair[::-1])
    ]
    edges_df = make_df(spark, "graph string, src string, dst string", rows)
    for result in (
        shortest_paths(edges_df, ["graph"], "root"),
        connected_components(edges_df, ["graph"]),
    ):
        assert (
            result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**70
        )
