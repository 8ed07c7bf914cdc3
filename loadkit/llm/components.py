"""Connected components of a link table, as a loop of aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadkit.llm.tables import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node next to it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point every smaller neighbour of a node, and the node, at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id named in ``links`` (integer columns ``a`` and ``b``).

    ``component`` is the smallest id that can be reached. Alternating star steps halve the
    distance to that id, so the number of passes follows the logarithm of the longest chain.
    Links to itself and repeated links are ignored. The links stay in tables throughout.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    seen = None
    while True:
        links = materialize(
            _small_star(_large_star(links)).where("a <> b").distinct(), "links"
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        seen = state
