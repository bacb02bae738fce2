"""Connected components of a graph given as a table of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: the least node that each linked node can reach.

    ``links`` has ``a`` and ``b``. In each step every node passes the least of its
    neighbours on to its greater neighbours, and then to its smaller ones, so that
    chains shorten by half; it ends when every node hangs on its root. Steps are
    written to the checkpoint folder, so a lost executor costs one step at most.
    """
    edges = checkpointed(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = checkpointed(large.join(small, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
                             .select("x.*").filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b")), F.countDistinct("a")).first()
        if now == before or now[0] == now[2] and not edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").head(1):
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
