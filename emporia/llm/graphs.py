"""Connected components by alternating star contractions, each one a join and a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the edges (a, b) reaches, as (node, root).

    Every round links all neighbours of a node to the smallest one, first larger neighbours,
    then smaller ones, until nothing changes; the number of rounds grows with the logarithm of
    the longest path. Loops and repeated edges do no harm; a root itself is a node too.
    """
    def pairs(a, b) -> DataFrame:
        return edges.select(a.alias("a"), b.alias("b"))

    edges = pairs(F.greatest("a", "b"), F.least("a", "b")).filter("a > b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).filter("a > b")
        edges = small.distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = now
