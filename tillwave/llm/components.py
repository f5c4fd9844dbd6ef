"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwave.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to) for every node of ``links`` (``a``, ``b``).

    Each step points the neighbours of a node at the smallest of them, in turn
    for the larger and the smaller neighbours, until only stars are left.  The
    number of steps grows with the logarithm of the longest chain.  The
    smallest neighbours are written before they are joined back, so that the
    join can split a node with very many links.
    """
    def falling(a, b) -> list:
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    edges, before = written(links.filter("a <> b").select(*falling("a", "b")).distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "smallest")
        larger = written(both.filter("b > a").join(smallest, "a")
                         .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "larger")
        smallest = written(larger.groupBy("a").agg(F.min("b").alias("least")), "smallest")
        smaller = larger.join(smallest, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(smaller.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct(), "links")
