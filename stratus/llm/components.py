"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import written


def _joined_to_least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest b of its a."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b of type long).

    A component is named by its smallest node.  Alternates two steps until
    every node hangs on a root: hang each node's larger neighbours on its smallest
    neighbour, then its smaller neighbours likewise.  Both are a join on the
    node and keep at most one row per edge, so a hub with many edges is only a
    skewed key, which adaptive execution splits.  Edges from a node to itself
    keep it as a component of its own; rows with a null end are ignored.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL")
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    alone, tree = edges.where("a = b").select(F.col("a").alias("node")), edges.where("a <> b")
    while True:
        both = tree.union(tree.select("b", "a"))
        large = (
            _joined_to_least(both)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        near = _joined_to_least(large)
        small = near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tree = written(small.union(near.select("a", "least")).distinct(), "components")
        ends = tree.select(F.col("a").alias("node"), F.lit(1).alias("below")).union(tree.select("b", F.lit(0)))
        role = ends.groupBy("node").agg(F.sum("below").alias("parents"), F.min("below").alias("least"))
        if role.where("parents > 1 OR parents = 1 AND least = 0").isEmpty():
            break
    roots = tree.select(F.col("b").alias("node")).union(alone).distinct().join(tree.select(F.col("a").alias("node")), "node", "left_anti")
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
