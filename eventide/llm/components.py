"""Connected groups of a graph whose links do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import store


def _lowest(links: DataFrame) -> DataFrame:
    """For each node, the smallest among itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).withColumn(
        "low", F.least("a", "low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest around that node."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_lowest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _lowest(down)
    return (down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b"))).where("a > b").distinct())


def smallest_members(links: DataFrame) -> DataFrame:
    """``node`` and ``smallest``, the smallest node that links lead to, for all others.

    ``links`` has columns ``a`` and ``b``; nodes that are the smallest of their group
    have no row. Two steps take turns until nothing changes, which needs few rounds
    (about the logarithm of the longest path) and never gathers a group in one place.
    """
    now = store(links.where("a <> b").distinct(), "links")
    seen, state = None, _state(now)
    while state != seen:
        now = store(_small_star(_large_star(now)), "links")
        seen, state = state, _state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("smallest"))


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
