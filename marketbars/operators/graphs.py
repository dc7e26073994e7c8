"""Shortest paths and connected components in many graphs at once.

The `keys` columns identify a graph, and an edge runs from `src` to `dst`. All graphs are processed together using
joins, in a number of iterations that is logarithmic in chain length. No task has to hold a whole graph.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from marketbars.operators.joins import join_on_coarse_keys
from marketbars.session import checkpoint_iteration


def shortest_paths(edges: DataFrame, keys: Sequence[str], root: str) -> DataFrame:
    """Return every `node` reachable from `root` along directed edges, with its minimum number of `hops`.

    Edges may have a `label` and a `weight`. Ties between shortest paths are broken by the lowest label on the
    final edge. The result includes that `label` and the `product` of the weights along the path.
    The root itself is excluded.
    """
    defaults = {"label": lit(""), "weight": lit(1.0)}
    edges = edges.withColumns(
        {name: value for name, value in defaults.items() if name not in edges.columns}
    )
    candidate_edges = edges.filter((col("dst") != root) & (col("dst") != col("src")))
    edges = checkpoint_iteration(
        candidate_edges.select(*keys, "src", "dst", "label", "weight")
    )
    distances = _min_hop_distances(
        edges.select(*keys, "src", "dst").distinct(), keys, root
    )

    def get_distances(endpoint: str) -> DataFrame:
        return distances.withColumnsRenamed(
            {"node": endpoint, "hops": f"{endpoint}_hops"}
        )

    tree = (
        edges.join(get_distances("src"), [*keys, "src"])
        .join(get_distances("dst"), [*keys, "dst"])
        .filter(col("dst_hops") == col("src_hops") + 1)
        .groupBy(*keys, col("dst").alias("node"))
        .agg(
            F.min(
                struct(
                    "label", col("src").alias("anchor"), col("weight").alias("product")
                )
            ).alias("via")
        )
        .select(*keys, "node", "via.*")
    )
    return _contract_chains(tree, keys).select(
        *keys, "node", col("hops").cast("int"), "label", "product"
    )


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each `node` with the minimum node of its `component`. Edges are undirected and self-loops are ignored.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until each component is a star. Edges point
    from the higher node to the lower. A node's minimum neighbour comes from an aggregation and a join that Spark
    can split on skew, so adjacency lists are never collected.
    """
    src_keys = [*keys, "src"]
    edge_cols = [*keys, "src", "dst"]

    def find_min_neighbours(directed_edges: DataFrame) -> DataFrame:
        return directed_edges.groupBy(*src_keys).agg(
            least(F.min("dst"), col("src")).alias("lowest")
        )

    def relink(directed_edges: DataFrame, parents: DataFrame) -> DataFrame:
        return (
            join_on_coarse_keys(directed_edges, parents, src_keys)
            .select(*keys, "dst", "lowest")
            .toDF(*edge_cols)
        )

    non_loops = edges.filter("src != dst")
    forward = checkpoint_iteration(
        non_loops.select(*keys, greatest("src", "dst"), least("src", "dst")).toDF(
            *edge_cols
        )
    )
    while True:
        reverse = forward.select(*keys, "dst", "src").toDF(*edge_cols)
        forward = checkpoint_iteration(
            relink(reverse, find_min_neighbours(forward.union(reverse)))
        )
        parents = find_min_neighbours(forward)
        forward = checkpoint_iteration(
            relink(forward, parents).union(parents).filter("src != dst").distinct()
        )
        roles = forward.select(*src_keys, lit(True).alias("led")).union(
            forward.select(*keys, "dst", lit(False))
        )
        not_converged = expr("count_if(led) + int(bool_or(NOT led)) > 1").alias(
            "unsettled"
        )
        if roles.groupBy(*src_keys).agg(not_converged).filter("unsettled").isEmpty():
            roots = forward.select(*keys, "dst").distinct()
            return forward.union(roots.select(*keys, "dst", "dst")).toDF(
                *keys, "node", "component"
            )


def _min_hop_distances(edges: DataFrame, keys: Sequence[str], root: str) -> DataFrame:
    """Return the minimum hop count to every reachable node, including the root.

    Nodes with in-degree 1 are contracted onto the junction at the start of their chain. Distances are then
    relaxed between junctions only, and propagated back to the chain nodes.
    """
    node_keys = [*keys, "node"]
    anchor_keys = [*keys, "anchor"]
    in_edges = edges.select(*keys, col("dst").alias("node"), col("src").alias("anchor"))
    in_degrees = in_edges.groupBy(*node_keys).agg(
        F.min("anchor").alias("anchor"), count("*").alias("ways")
    )
    chains = _contract_chains(
        in_degrees.filter("ways = 1").withColumn("product", lit(1.0)), keys
    )
    chains = chains.select(*node_keys, "anchor", "hops")
    chain_ends = chains.toDF(*keys, "anchor", "start", "length")
    junction_edges = checkpoint_iteration(
        in_edges.join(chains, node_keys, "left_anti")
        .join(chain_ends, anchor_keys, "left")
        .select(
            *node_keys,
            coalesce("start", "anchor").alias("anchor"),
            (coalesce("length", lit(0)) + 1).alias("hops"),
        )
    )

    def propagate(links: DataFrame, distances: DataFrame) -> DataFrame:
        reached = links.join(distances.toDF(*anchor_keys, "so_far"), anchor_keys)
        return reached.select(*node_keys, (col("so_far") + col("hops")).alias("hops"))

    distances = edges.select(
        *keys, lit(root).alias("node"), lit(0).cast("bigint").alias("hops")
    ).distinct()
    while True:
        relaxed = checkpoint_iteration(
            distances.withColumn("before", col("hops"))
            .unionByName(propagate(junction_edges, distances), allowMissingColumns=True)
            .groupBy(*node_keys)
            .agg(F.min("hops").alias("hops"), F.min("before").alias("before"))
        )
        distances = relaxed.drop("before")
        if relaxed.filter(~col("hops").eqNullSafe(col("before"))).isEmpty():
            return checkpoint_iteration(
                distances.unionByName(propagate(chains, distances))
            )


def _contract_chains(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve each `node`'s parent link to its root `anchor`, summing `hops` and multiplying `product`.

    Uses pointer jumping, so each iteration doubles the distance a link spans. A node in a cycle keeps an anchor in
    that cycle.
    """
    links = checkpoint_iteration(links.withColumn("hops", lit(1).cast("bigint")))
    for _ in range(links.count().bit_length()):
        next_links = links.select(
            *keys,
            col("node").alias("anchor"),
            struct("anchor", "hops", "product").alias("onward"),
        )
        joined = checkpoint_iteration(links.join(next_links, [*keys, "anchor"], "left"))
        if joined.filter("onward IS NOT NULL").isEmpty():
            break
        links = joined.withColumns(
            {
                "anchor": coalesce("onward.anchor", "anchor"),
                "hops": col("hops") + coalesce("onward.hops", lit(0)),
                "product": col("product") * coalesce("onward.product", lit(1.0)),
            }
        ).drop("onward")
    return links
