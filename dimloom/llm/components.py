"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in links (a, b): columns ``node`` and ``component``.

    ``component`` is the smallest node of the component.  Alternates two steps
    until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node that it knows.  The number of steps
    grows with the logarithm of a component's size, and each step is a hash
    aggregation and a join over at most as many links as there were before.
    Nodes without a link are not listed; an empty table gives an empty one.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = None
    while True:
        near = _both_ways(links)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = larger.where("a <> b").distinct()

        least = large.groupBy("a").agg(F.min("b").alias("m"))
        smaller = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(
            smaller.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links"
        )
        # The links are those of a star forest once a round leaves them alone.
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = seen
