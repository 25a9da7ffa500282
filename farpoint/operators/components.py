"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node but that one.

    ``links`` has columns a and b, of any type with an order.  Each round links
    every node's larger neighbours to its smallest one, then does the same for
    the smaller ones, until only stars are left.  Rounds grow with the logarithm
    of the longest path.  Minima are combined before they are shuffled, and a
    node with many links is joined, never gathered.
    """
    edges = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select("b", "least").filter("b != least")
        edges = stored(smaller.union(least.select("a", "least")).toDF("a", "b").distinct(), "links")
