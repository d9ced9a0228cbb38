"""Searching regions of a table for many visitors, in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = ["region", "part", "turn"]


def paired_blocks(points: DataFrame, visits: DataFrame, point: str, visit: str, most_points: int = 50_000,
                  most_visits: int = 20_000) -> tuple[DataFrame, DataFrame]:
    """Both tables with the columns of ``BLOCK``: each visit meets each point of its ``region`` in one block.

    A region with more points or visits than a task should hold is dealt over several blocks, by the hash of
    the columns ``point`` and ``visit``; others stay whole.  Points that nobody visits are left out.  The
    number of regions must be bounded, as their sizes are broadcast.
    """
    parts = points.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / most_points).cast("int").alias("parts"))
    turns = visits.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / most_visits).cast("int").alias("turns"))
    sizes = F.broadcast(parts.join(turns, "region"))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def own(key: str, count: str):
        return F.pmod(F.xxhash64(key), F.col(count)).cast("int")

    return (points.join(sizes, "region").withColumn("part", own(point, "parts")).withColumn("turn", every("turns")).drop("parts", "turns"),
            visits.join(sizes, "region").withColumn("turn", own(visit, "turns")).withColumn("part", every("parts")).drop("parts", "turns"))
