"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (columns a and b, longs): root is
    the smallest node that it is connected with.

    Links are rewired to smaller neighbours, in turn from both ends, until
    every node hangs on its root. No step has more links than nodes and links
    at the start, a node's neighbours are never gathered, and the number of
    steps grows with the logarithm of the longest path.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while _unfinished(edges):
        edges = cut_lineage(_to_smallest(_to_smallest(edges, both=True), both=False), "links")
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def as_links(groups: DataFrame) -> DataFrame:
    """What `components` returned as links, to go on from with new ones."""
    return groups.select(F.col("node").alias("a"), F.col("root").alias("b"))


def _unfinished(edges: DataFrame) -> int:
    """How many nodes hang on several others, or on one and hold others too."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")))
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return nodes.where("above > 1 or above = 1 and below = 1").count()


def _to_smallest(edges: DataFrame, both: bool) -> DataFrame:
    """Link neighbours to the smallest node next to them. both: for each node
    its larger neighbours, else its smaller ones and itself."""
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else edges
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = near.join(least, "a")
    if both:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a != b").distinct()
