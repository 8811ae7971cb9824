"""Connected components of links between ids, found by Spark in a few rounds of small shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.rows import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links``, whose two columns hold long ids.

    Each round joins the larger neighbours of every id to its smallest one, then the smaller ones likewise, until nothing
    changes. That keeps the number of links and takes a number of rounds that grows with the logarithm of the longest chain.
    Links from an id to itself only name the id. Only a count and a checksum reach the driver.
    """
    links = stored(links.toDF("a", "b").distinct(), "links")
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, now = None, _fingerprint(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(least).distinct(), "links")
        before, now = now, _fingerprint(edges)
    roots = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return roots.join(edges, roots.id == edges.a, "left").select("id", F.coalesce("b", "id").alias("component"))
