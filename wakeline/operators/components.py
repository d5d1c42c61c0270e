"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.workspace import work_root


def _settled(links: DataFrame) -> DataFrame:
    """The links written to the session's shared checkpoint folder, where a lost executor doesn't take them."""
    work_root(links.sparkSession)
    return links.checkpoint()


def _towards_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """One step of "large star, small star": hang a node's neighbours on the least of them."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = seen.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link; ``component`` is the least node reachable.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Links of a
    node to itself and repeated links do no harm. Every round works on links
    alone, at most as many as there were, and is written to shared storage; the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = _settled(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        links = _settled(_towards_least(_towards_least(links, True), False))
