"""Graph algorithms built on iterative joins. Each iteration is materialized to scratch space to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import null_safe_join
from shelfmark.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the lowest node in its component, given undirected ``source``, ``target`` edges.

    Roots have no row of their own. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, a long path converges in a
    logarithmic number of iterations, and a node's neighbours are only aggregated, never collected into a list.
    """
    ordered_edges = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    ordered_edges = materialize(ordered_edges.where("high != low").distinct())
    while not _is_star_forest(ordered_edges):
        ordered_edges = materialize(_small_star(_large_star(ordered_edges)).distinct())
    return ordered_edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return null_safe_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = null_safe_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``source``, ``target`` pair connected by a directed path, with the shortest distance as ``hops``.

    Once all pairs up to *n* hops apart are known, any longer shortest path starts with a pair exactly *n* hops apart.
    Only that frontier is joined with the known pairs, so each iteration doubles *n*.
    """
    pairs = materialize(edges.distinct().withColumn("hops", F.lit(1)))
    depth = 1
    while not (frontier := pairs.where(F.col("hops") == depth)).isEmpty():
        extensions = pairs.selectExpr(
            "source AS via", "target", f"hops + {depth} AS hops"
        )
        extended_paths = frontier.selectExpr("source", "target AS via").join(
            extensions, "via"
        )
        shortest_paths = extended_paths.groupBy("source", "target").agg(
            F.min("hops").alias("hops")
        )
        pairs = pairs.unionByName(
            materialize(shortest_paths.join(pairs, ["source", "target"], "left_anti"))
        )
        depth *= 2
    return pairs
