"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.llm.scratch import ScratchSpace, materialize
from featureyard.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges ``(node, parent)`` with ``parent < node``.

    The smallest node of a component has no row. Uses the alternating large-star/small-star algorithm of Kiveris
    et al. (2014). Neighbours are only aggregated to their minimum, so no task collects all edges of a high-degree node.
    """
    # A checkpoint would preserve Spark's size estimate, which each join squares. After a dozen iterations that number
    # alone exhausts driver memory. Writing to a table resets the statistics.
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.table(edges.distinct())
        while not _is_star_forest(edges):
            edges = scratch.table(_small_star(_large_star(edges)))
        return materialize(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest parent, if there is one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", "parent")
    )
    return (
        lookup(edges, min_parents, ["parent"])
        .select("node", F.coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup(edges, min_parents, ["node"])
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )
