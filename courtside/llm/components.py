"""Connected components of a table of links, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to the smallest node near it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(least, "a")
    stars = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else joined.select(
        "b", "low").union(least.select("a", "low")).toDF("a", "b")
    return stars.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is known by its smallest node.

    ``links`` has two bigint columns a and b.  Alternates between linking larger
    and smaller neighbours to the least one near, until every component is a
    star; the number of rounds grows with the logarithm of the longest chain.
    Links of a node to itself and repeated links change nothing.
    """
    links = saved(links.toDF("a", "b").filter("a != b").distinct())
    last = None
    while True:
        links = saved(_star(_star(links, True), False))
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        last = now
