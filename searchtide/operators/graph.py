"""Graph algorithms built on iterative joins, taking O(log n) iterations for a graph of size n."""

from pyspark.sql import DataFrame

from searchtide.operators.combine import aggregate
from searchtide.operators.lineage import checkpoint, stage
from searchtide.operators.lookup import fits_broadcast, lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`node`, `neighbour`) with its `component`.

    Each iteration contracts every node into its representative, the lowest-ranked of itself and its
    neighbours, and relabels the edges, until no edges remain (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Iterations alternate between ranking by ID,
    which collapses stars centred on low IDs in one step, and ranking by hash, which shrinks even
    sorted chains geometrically.
    """
    contractions: list[tuple[DataFrame, bool]] = []
    can_broadcast = False
    edges = stage(_normalise_edges(edges))
    while not edges.isEmpty():
        rank = (
            f"xxhash64(candidate, {len(contractions)})"
            if len(contractions) % 2
            else "candidate"
        )
        candidates = edges.selectExpr(
            "explode(array(node, neighbour)) AS member",
            "array(node, neighbour) AS ends",
        ).selectExpr("member AS node", "explode(ends) AS candidate")
        representatives = checkpoint(
            aggregate(candidates, ["node"], {"leader": f"min_by(candidate, {rank})"})
        )
        can_broadcast = can_broadcast or fits_broadcast(representatives)
        contractions.append((representatives, can_broadcast))
        # Relabel both endpoints: replace one with its representative, reverse the edge and repeat.
        for _ in range(2):
            joined = lookup(
                edges, representatives, ["node"], "inner", small=can_broadcast
            )
            edges = joined.selectExpr("neighbour AS node", "leader AS neighbour")
        edges = stage(_normalise_edges(edges))

    components = edges.selectExpr("node", "neighbour AS component")
    for representatives, can_broadcast in reversed(contractions):
        contracted_components = components.withColumnRenamed("node", "leader")
        merged = lookup(
            representatives, contracted_components, ["leader"], small=can_broadcast
        )
        components = merged.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root from edges (`node`, `parent`), with at most one parent per node.

    Returns `node`, `parent`, `root` and `depth` for every node at either end of an edge. A cycle is
    broken by making its smallest node the root. Pointer jumping doubles the distance covered in
    each iteration, so a chain of a million nodes takes twenty iterations.
    """
    parents = stage(parents)
    forest = parents.join(_find_cycle_minima(parents), "node", "left_anti")
    nodes = parents.selectExpr("explode(array(node, parent)) AS node").distinct()
    paths = stage(
        nodes.join(forest, "node", "left").selectExpr(
            "node",
            "parent",
            "coalesce(parent, node) AS root",
            "if(parent IS NULL, 0, 1) AS depth",
            "parent IS NULL AS arrived",
        )
    )
    while not paths.filter("NOT arrived").isEmpty():
        next_hops = paths.selectExpr(
            "node AS root", "struct(root, depth, arrived) AS onward"
        )
        paths = stage(
            lookup(paths, next_hops, ["root"]).selectExpr(
                "node",
                "parent",
                "onward.root",
                "depth + onward.depth AS depth",
                "onward.arrived",
            )
        )
    return paths.drop("arrived")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = (
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    )
    return edges.filter("node != neighbour").selectExpr(*endpoints).distinct()


def _find_cycle_minima(parents: DataFrame) -> DataFrame:
    """Return the smallest node of each cycle, i.e. the nodes that are their own minimum ancestor.

    Nodes are dropped once they jump past a root. When doubling the distance finds no smaller
    ancestor for any remaining node, every node in a cycle has found that cycle's minimum.
    """
    paths = parents.selectExpr(
        "node", "parent AS ancestor", "parent AS lowest", "true AS changed"
    )
    while not paths.filter("changed").isEmpty():
        next_hops = paths.selectExpr(
            "node AS ancestor", "struct(ancestor, lowest) AS onward"
        )
        paths = stage(
            lookup(paths, next_hops, ["ancestor"], "inner").selectExpr(
                "node",
                "onward.ancestor",
                "least(lowest, onward.lowest) AS lowest",
                "onward.lowest < lowest AS changed",
            )
        )
    return paths.filter("node = lowest").select("node")
