"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrack.workspace import checkpointed


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _point_larger_to_least(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to the smallest node it knows instead of to it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _smallest_neighbours(both).select("a", F.least("a", "least").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _point_smaller_to_least(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    least = _smallest_neighbours(links)
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"),
                                                              F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` of comparable ids, rows ``(node, component)``: the smallest id reachable.

    Links turn into stars round by round, and the number of rounds grows with the logarithm of the
    longest path. Only a count and a checksum reach the driver. Links that hold a NULL or join a
    node to itself are ignored, and a node without another link is in no row.
    """
    links = checkpointed(links.where("a <> b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    state = None
    while True:
        checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        before, state = state, links.agg(F.count("*"), checksum).first()
        if state == before:
            break
        links = checkpointed(_point_smaller_to_least(_point_larger_to_least(links)))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
