"""Connected components of a large link table, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ScratchTables


def both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """(node, root) for every node of the links (a, b), both longs; the root is its component's smallest node.

    Alternates two star steps until nothing changes.  The large step ties a
    node's larger neighbours to the smallest node next to it, the small step
    does so with its smaller ones, so each component ends as one star around
    its smallest node.  A node's neighbours are never gathered in one place.
    """
    now = scratch.write(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        all_ = both_ways(now)
        least = all_.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = all_.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        step = scratch.write(small.select("a", F.col("m").alias("b"))
                           .union(small.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        same = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        if step.agg(F.count("*"), same).first() == now.agg(F.count("*"), same).first():
            return step.select(F.col("a").alias("node"), F.col("b").alias("root")).union(step.select("b", "b").distinct())
        now = step
