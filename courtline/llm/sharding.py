"""Sharding: spread documents over shards so that each shard repeats the whole mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import fresh, positions, staged


def stratified_shards(docs: DataFrame, shards: int = 40, stratum: str = "source", key: str = "doc_id", seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to every row.

    Rows are shuffled within their stratum by a seeded hash of ``key``, so the r-th of n
    rows stands at the fraction (r + 1/2) / n of it.  Strata with fewer rows than there are shards take
    other offsets than 1/2, evenly spread over those of the same size, so that they do not all meet in the same shards.  All rows are then lined up by that
    fraction, which interleaves the strata in proportion, and the line is cut into shards
    whose row counts differ by one at most.  A null stratum is one of its own; rows with
    the same key are all kept.  Earlier columns named ``shard`` and ``slot`` are replaced.
    Every column given is shuffled twice: pass narrow rows and join texts later.
    """
    docs = docs.drop("shard", "slot")
    group, mixed, rank, share, place, start = (fresh(docs.columns, n) for n in ("stratum", "mixed", "rank", "share", "place", "start"))
    rows = docs.withColumns({group: F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")),
                             mixed: F.xxhash64(F.lit(seed), F.col(key))})
    # The sign bit goes first, so that buckets rise with the order of the signed hash.
    bucket = F.shiftright(mixed, 52)
    ranked = positions(rows, [group], bucket, [F.col(mixed), F.col(key)], rank)
    sizes = staged(rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).withColumn("mixed", F.xxhash64(F.lit(seed), group)), "strata")
    alike = sizes.groupBy("n").agg(F.count(F.lit(1)).alias("strata"))
    spread = positions(sizes, ["n"], F.shiftright("mixed", 52), [F.col("mixed"), F.col(group)], "nth").join(alike, "n")
    offset = F.when(F.col("n") < shards, (F.col("nth") + 0.5) / F.col("strata")).otherwise(0.5)
    placed = spread.select(group, F.col("n").alias(share), offset.alias(start))
    lined = staged(ranked.join(placed, group).withColumn(share, (F.col(rank) + F.col(start)) / F.col(share)).drop(rank, start), "line")
    total = lined.count()
    placed = positions(lined, [], F.floor(F.col(share) * 4096), [F.col(share), F.col(group), F.col(mixed), F.col(key)], place)
    shard = F.expr(f"int(({place} * {shards}L) div {max(total, 1)}L)")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return placed.withColumn("shard", shard).withColumn("slot", F.col(place) - first).select(*docs.columns, "shard", "slot")
