"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to truncate lineage and tolerate executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweir.session import materialize, get_shuffle_partitions


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the ``(a, b)`` edges; a root is its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count, and long chains shrink geometrically.
    """
    directed_edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        symmetric_edges = directed_edges.union(directed_edges.select("root", "node"))
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .filter("root > node")
            .selectExpr("root AS node", "least(least, node) AS root")
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )
        directed_edges = materialize(small_star.distinct())
    return directed_edges


def shortest_path_products(edges: DataFrame, origin: str) -> DataFrame:
    """Return ``(node, hops, via, product)`` for each node reachable over ``(source, node, via, factor)`` edges.

    Runs a breadth-first search from ``origin``. ``product`` multiplies the factors along a path with
    the fewest hops. Ties between edges into a node are broken by the smallest ``via``.
    """
    edges = materialize(edges)
    visited = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(origin).alias("node"),
        F.expr("0 AS hops"),
        F.expr("string(NULL) AS via"),
        F.expr("1D AS product"),
    )
    for hops in count():
        frontier = (
            visited.filter(F.col("hops") == hops)
            .withColumnRenamed("node", "source")
            .drop("via")
        )
        if frontier.isEmpty():
            return visited
        candidates = edges.join(frontier, "source").selectExpr(
            "node", "hops + 1", "via", "product * factor"
        )
        best_paths = (
            visited.union(candidates)
            .groupBy("node")
            .agg(F.expr("min(struct(hops, via, product)) AS best"))
        )
        visited = materialize(best_paths.select("node", "best.*"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``least``.

    Edges are salted to avoid skew on high-degree nodes: only the per-salt minimums go to a single task.
    """
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("root"), get_shuffle_partitions(edges.sparkSession))
    )
    min_neighbour = F.min(F.min("root")).over(Window.partitionBy("node")).alias("least")
    return salted.join(
        salted.groupBy("node", "salt").agg(min_neighbour), ["node", "salt"]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("node AS name", "true AS points").union(
        edges.selectExpr("root", "false")
    )
    return (
        endpoints.groupBy("name")
        .agg(F.expr("any(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
