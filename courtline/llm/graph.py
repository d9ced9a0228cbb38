"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import staged


def _size(links: DataFrame) -> tuple:
    """What stays the same once no link moves any more."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them.

    ``links`` run from the larger ``a`` to the smaller ``b``.  With ``both_ways`` a
    node's larger neighbours move, else its smaller ones and itself.
    """
    seen = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = seen.join(least, "a")
    larger = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    smaller = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return (larger if both_ways else smaller).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (``a``, ``b``).

    Rounds grow with the logarithm of the longest chain.  Minima are merged before
    the shuffle, so a node with very many neighbours is no hot spot there.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "stars")
    before = _size(links)
    while before[0]:
        links = staged(_to_smallest(_to_smallest(links, both_ways=True), both_ways=False), "stars")
        after = _size(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
