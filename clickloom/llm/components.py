"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.skew import lookup
from clickloom.sources.workspace import materialize

MIN_TASKS = 4
EDGES_PER_TASK = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of node IDs. The number of iterations grows with the logarithm
    of the component size, and no step collects a node's adjacency list.
    """
    # Edges are far fewer and smaller than documents, so they need far fewer partitions.
    num_partitions = MIN_TASKS + input_edges.count() // EDGES_PER_TASK
    edges = _canonicalize_edges(input_edges, num_partitions)
    while not _is_star_forest(edges, num_partitions):
        symmetric_edges = edges.union(edges.select("root", "node"))
        large_star = _with_min_neighbour(symmetric_edges).filter("root > node")
        edges = _canonicalize_edges(
            large_star.select("root", F.least("least", "node")), num_partitions
        )
        small_star = _with_min_neighbour(edges).selectExpr(
            "explode(array(node, root))", "least"
        )
        edges = _canonicalize_edges(small_star, num_partitions)
    return edges


def _canonicalize_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return materialize(
        oriented_edges.filter("node != root").distinct().coalesce(num_partitions)
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return lookup(edges, min_neighbours, ["node"], ["root"], "inner")


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return (
        degrees.filter("points = 1 AND edges > 1").coalesce(num_partitions).count() == 0
    )
