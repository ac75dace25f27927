"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Each step is a per-node min aggregation and a join, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.skew import skew_join
from tastemill.scratch import materialise


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("child", "parent")
    joined = skew_join(edges, grandparents, "parent", how="left")
    return joined.select(
        "child", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = skew_join(edges, _min_parents(edges), "child")
    return joined.select(
        child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    is_child = F.bool_or(F.col("role") == "child")
    nodes = endpoints.groupBy("node").agg(
        (is_child & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``edges`` must have two id columns. Edge direction and duplicates are ignored.
    """
    id_cols = edges.columns
    parent_edges = edges.select(
        F.greatest(*id_cols).alias("child"), F.least(*id_cols).alias("parent")
    )
    parent_edges = materialise(
        parent_edges.filter(F.col("child") != F.col("parent")).distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialise(_small_star(_large_star(parent_edges)))
    return parent_edges.toDF("node", "root")
