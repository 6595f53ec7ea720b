"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.llm.tables import settled


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``links`` has columns ``a`` and ``b``; directions and repeats do not
    matter and links with a null end are ignored.  Returns ``node``, ``root``
    for every node that is linked to another one.

    Alternates two passes until nothing changes: every node points its larger
    neighbours, then its smaller ones, at its smallest neighbour.  Chains
    shorten by about half each time, the number of links never grows, and
    each pass is a grouped minimum and a join.
    """
    pairs = settled(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = larger.where("a <> b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        smaller = down.join(lowest, "a")
        pairs = settled(
            smaller.select("a", F.col("low").alias("b"))
            .union(smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
        after = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
