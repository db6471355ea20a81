"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, upward_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    With ``upward_only`` the neighbours above the node are moved, otherwise
    those below it and the node itself.
    """
    if upward_only:
        edges = edges.select("u", "v").union(edges.select("v", "u"))
    least = edges.groupBy("u").agg(F.min("v").alias("low")).select(
        F.col("u").alias("at"), F.least("u", "low").alias("low"))
    met = edges.join(least, edges.u == least["at"])
    if upward_only:
        moved = met.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = met.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            least.select(F.col("at").alias("u"), F.col("low").alias("v")))
    return moved.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links(a, b)``; the component is its smallest node.

    Neighbours are linked to ever smaller nodes until each component is a star
    (the large-star, small-star scheme), which takes about log(n) steps. Each
    step is checkpointed, so lost executors cost one step at most.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        edges = _to_smallest(_to_smallest(edges, upward_only=True), upward_only=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
