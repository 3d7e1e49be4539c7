"""Connected components of a graph given as pairs of numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.llm.workers import stored


def _towards_least(pairs: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's neighbours (the larger ones, or the smaller ones and
    the node itself) to the smallest node that it knows."""
    if larger:
        known = pairs.union(pairs.select("v", "u"))
    else:
        known = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = known.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = known.join(least, "u")
    if larger:
        moved = joined.filter("v > u").select("v", "m")
    else:
        moved = joined.select("v", "m").union(least.select("u", "m"))
    return moved.toDF("u", "v").filter("u != v").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node
    but the roots themselves.  ``pairs`` holds undirected edges in two columns.

    Edges are moved towards smaller nodes, alternately from the larger and the
    smaller neighbours, until every component is a star.  The number of rounds
    grows with the logarithm of the longest path, and each one is stored."""
    edges, before = stored(pairs.toDF("u", "v").filter("u != v").distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.toDF("node", "root")
        before = state
        edges = stored(_towards_least(_towards_least(edges, True), False), "links")
