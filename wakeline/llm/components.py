"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import cut_lineage


def _towards_least(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Points neighbours of each node at the least node of its neighbourhood.

    ``keep_larger`` moves the neighbours above a node, else those below it and
    the node itself. Minima are combined before the shuffle, so a node with very
    many neighbours is never gathered in one place.
    """
    if keep_larger:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        return moved.where("a <> b").distinct()
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge; root is the least node it reaches.

    ``edges`` has long columns a and b. Self-links and repeated or reversed edges
    are allowed; an empty table gives an empty result. Each round is written to
    the checkpoint folder; rounds grow with the logarithm of the longest path.
    """
    edges = cut_lineage(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        seen = mark
        edges = cut_lineage(_towards_least(_towards_least(edges, True), False))
