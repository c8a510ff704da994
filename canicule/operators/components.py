"""Connected components of an edge table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule.sources.storage import written


def _hang_on_smallest(pairs: DataFrame) -> DataFrame:
    """Link each neighbour ``v`` of ``u`` to the smallest of ``u`` and its neighbours."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return pairs.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def _settled(links: DataFrame) -> bool:
    """Whether each ``u`` hangs on one ``v`` alone, which hangs on nothing itself."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("above")), F.struct(F.col("v").alias("node"), F.lit(0).alias("above"))
    )))
    seen = ends.groupBy("node").agg(F.sum("above").alias("above"), F.min("above").alias("least"))
    return seen.where("above > 1 or above = 1 and least = 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; a component is named by its
    smallest node.  Nodes are of any type that has an order, structs included.

    Alternates two steps until every node hangs on a centre: every node hangs its larger
    neighbours, then its smaller ones, on the smallest node it knows.  A component
    of n nodes settles in O(log n) rounds; each round is written out, and a node
    with very many neighbours is only ever aggregated, never gathered.
    """
    links = written(
        edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    while not _settled(links):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        links = written(_hang_on_smallest(large).select(F.inline(hung)).where("u != v").distinct())
    centres = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        centres.select("node", F.col("node").alias("component"))
    )
