"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemark.session import checkpoint_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of `links(a, b)` its root, the smallest node it reaches.

    Alternates two rounds until nothing changes: every node hands its larger
    neighbours to the smallest one it knows, then does the same with its
    smaller ones.  Each pair of rounds shortens paths by a factor, so the
    number of rounds grows with the logarithm of the longest path.  The links
    are checkpointed after each pair, which cuts the lineage.  Without links
    the result is empty."""
    checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    links = links.distinct().checkpoint()
    before, now = None, _state(links)
    while before != now:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(least, "a")
        links = (hung.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
