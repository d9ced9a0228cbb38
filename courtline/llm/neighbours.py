"""Approximate nearest neighbours by stable random projections and kd-trees.

Vectors are projected to a few dimensions with normally distributed weights.  A squared
projected distance divided by the squared true one then follows a chi-square
distribution.  So projected neighbours are visited from near to far, verified with
their whole vectors, and the search stops once anything further out would beat the k-th
best found only with a small, stated chance.

The largest inner product becomes the smallest distance when each vector gets one more
coordinate that brings all of them to the same length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.blocks import BLOCK, paired_blocks
from courtline.llm.common import staged
from courtline.session import ship_package

DIMENSIONS, REGION_ROWS, MOST_REGIONS, LEAF_ROWS, SAMPLE_ROWS = 8, 8192, 2048, 256, 20_000


def chi_square_quantile(share: float, freedom: int) -> float:
    """Value below which ``share`` of a chi-square variable with an even ``freedom`` lies."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if below < share else (low, x)
    return high


def kd_leaves(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers of each leaf of a kd-tree: halves along the widest dimension until ``most`` rows are left."""
    leaves, rest = [], [np.arange(len(points))]
    while rest:
        rows = rest.pop()
        spread = np.ptp(points[rows], axis=0) if len(rows) else np.zeros(1)
        if len(rows) <= most or not spread.max():
            leaves.append(rows)
            continue
        half = len(rows) // 2
        order = rows[np.argpartition(points[rows, spread.argmax()], half)]
        rest += [order[:half], order[half:]]
    return leaves


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    return sum(np.maximum(np.maximum(low[:, d] - points[:, d, None], points[:, d, None] - high[:, d]), 0) ** 2 for d in range(points.shape[1]))


@dataclass
class Projection:
    """Shared by all tasks: weights, the common length, the stopping value and the regions' centres."""

    weights: np.ndarray
    longest: float
    stop: float
    split: list

    def flat(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        extra = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))
        return vectors @ self.weights[:-1] + extra[:, None] * self.weights[-1]

    def regions(self, flat: np.ndarray) -> np.ndarray:
        """Region of each projected point, by the splits of the upper kd-tree."""
        found, rest = np.zeros(len(flat), np.int32), [(0, np.arange(len(flat)))]
        while rest:
            node, rows = rest.pop()
            dimension, value, left, right = self.split[node]
            if dimension < 0:
                found[rows] = left
                continue
            above = flat[rows, dimension] > value
            rest += [(left, rows[~above]), (right, rows[above])]
        return found

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper corner of each region, open outwards."""
        count, dims = sum(d < 0 for d, *_ in self.split), self.weights.shape[1]
        low, high = np.full((count, dims), -np.inf), np.full((count, dims), np.inf)
        rest = [(0, np.full(dims, -np.inf), np.full(dims, np.inf))]
        while rest:
            node, lo, hi = rest.pop()
            dimension, value, left, right = self.split[node]
            if dimension < 0:
                low[left], high[left] = lo, hi
                continue
            cut_hi, cut_lo = hi.copy(), lo.copy()
            cut_hi[dimension] = cut_lo[dimension] = value
            rest += [(left, lo, cut_hi), (right, cut_lo, hi)]
        return low, high


def upper_tree(flat: np.ndarray, regions: int) -> list:
    """Splits (dimension, value, left, right) of a sample into ``regions``; a leaf is (-1, 0, region, 0)."""
    split: list = [None]
    rest, named = [(0, np.arange(len(flat)), regions)], 0
    while rest:
        node, rows, count = rest.pop()
        spread = np.ptp(flat[rows], axis=0) if len(rows) else np.zeros(1)
        if count <= 1 or not spread.max():
            split[node] = (-1, 0.0, named, 0)
            named += 1
            continue
        dimension = int(spread.argmax())
        value = float(np.quantile(flat[rows, dimension], (count // 2) / count))
        above = flat[rows, dimension] > value
        if not above.any():
            value = float(flat[rows, dimension].mean())
            above = flat[rows, dimension] > value
        split[node] = (dimension, value, len(split), len(split) + 1)
        rest += [(len(split), rows[~above], count // 2), (len(split) + 1, rows[above], count - count // 2)]
        split += [None, None]
    return split


def search_region(points: np.ndarray, queries: np.ndarray, bound: np.ndarray, shape: Projection, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and inner products of the best ``k`` points for each query; -1 where there are fewer.

    ``bound`` is a squared distance within which k neighbours are known to lie.
    """
    flat, asked = shape.flat(points), shape.flat(queries, queries=True)
    leaves = [leaf for leaf in kd_leaves(flat, LEAF_ROWS) if len(leaf)]
    far = box_distances(asked, np.array([flat[leaf].min(0) for leaf in leaves]), np.array([flat[leaf].max(0) for leaf in leaves]))
    order, every = np.argsort(far, axis=1), np.arange(len(queries))
    best, rows = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    level, bound = (queries**2).sum(1) + shape.longest, bound.copy()
    for turn in range(len(leaves)):
        leaf_of = order[:, turn]
        going = far[every, leaf_of] <= shape.stop * bound
        if not going.any():
            break
        for number in np.unique(leaf_of[going]):
            some, leaf = np.flatnonzero(going & (leaf_of == number)), leaves[number]
            scores = np.concatenate([best[some], queries[some] @ points[leaf].T], axis=1)
            names = np.concatenate([rows[some], np.broadcast_to(leaf, (len(some), len(leaf)))], axis=1)
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            best[some], rows[some] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
        bound = np.minimum(bound, np.maximum(level - 2 * best.min(1), 0))
    return rows, best


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is finite, has no null and is not all zeros."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, asked: str = "vec_id % 20 = 0", k: int = 20, certainty: float = 0.97, seed: int = 17) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``asked`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first and ties
    to the smaller ``vec_id``; a row is never its own neighbour.  ``certainty`` is the chance
    that a true neighbour is met before the search stops.  Unusable vectors (see
    ``usable_vectors``), those of another length than most, and rows without ``vec_id`` take no part.

    Equal vectors are searched once.  A bounded sample of them places the regions, and every
    vector is indexed in its own.  A query first searches the region it lies in; the
    distance of what it finds there rules out regions further off, and it visits the others.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "query_id long, rank int, vec_id long, score double"
    rows = usable_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null"))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == sizes["size"]).withColumn("asked", F.expr(asked))
    # Of equal vectors, k + 1 ids are enough for anyone's result.
    classes = staged(rows.groupBy("embedding").agg(F.min("vec_id").alias("class"), F.max("asked").alias("asked")), "vectors")
    members = staged(rows.join(classes.select("embedding", "class"), "embedding").select("vec_id", "class", "asked"), "members")
    first = members.withColumn("place", F.row_number().over(Window.partitionBy("class").orderBy("vec_id"))).where(F.col("place") <= k + 1)

    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    total, longest = classes.agg(F.count(F.lit(1)), F.max(square)).first()
    share = min(1.0, SAMPLE_ROWS / total)
    drawn = F.pmod(F.xxhash64("class"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = np.array([row[0] for row in classes.where(drawn).select("embedding").limit(2 * SAMPLE_ROWS).collect()], "f8").reshape(-1, sizes["size"])
    weights = np.random.default_rng(seed).normal(size=(sizes["size"] + 1, DIMENSIONS))
    shape = Projection(weights, longest, chi_square_quantile(certainty, DIMENSIONS), [(-1, 0.0, 0, 0)])
    shape.split = upper_tree(shape.flat(sample), min(MOST_REGIONS, math.ceil(total / REGION_ROWS)))
    shared = spark.sparkContext.broadcast(shape)
    kind = vectors.schema["embedding"].dataType.simpleString()
    columns = f"class long, embedding {kind}, region int, bound double"

    def place(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(region=shared.value.regions(shared.value.flat(np.stack(batch["embedding"]).astype("f8"), batch["query"].any())))

    def placed(rows: DataFrame, query: bool) -> DataFrame:
        return rows.select("class", "embedding", F.lit(query).alias("query")).mapInPandas(place, f"class long, embedding {kind}, query boolean, region int")

    def search(points: pd.DataFrame, visits: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(visits):
            return pd.DataFrame({"query": [], "class": [], "score": []})
        found, scores = search_region(np.stack(points["embedding"]).astype("f8"), np.stack(visits["embedding"]).astype("f8"),
                                      visits["bound"].to_numpy(), shared.value, k + 1)
        query, rank = np.nonzero(found >= 0)
        return pd.DataFrame({"query": visits["class"].to_numpy()[query], "class": points["class"].to_numpy()[found[query, rank]], "score": scores[query, rank]})

    def searched(visits: DataFrame) -> DataFrame:
        points, asking = paired_blocks(indexed, visits, "class", "class")
        return points.groupBy(*BLOCK).cogroup(asking.groupBy(*BLOCK)).applyInPandas(search, "query long, class long, score double")

    def route(batches):
        """The other regions that each query's bound cannot rule out."""
        low, high = shared.value.boxes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.iloc[at:at + 1000]
                flat = shared.value.flat(np.stack(some["embedding"]).astype("f8"), queries=True)
                open_to = box_distances(flat, low, high) <= shared.value.stop * some["bound"].to_numpy()[:, None]
                query, region = np.nonzero(open_to & (np.arange(len(low)) != some["region"].to_numpy()[:, None]))
                yield some.iloc[query].assign(region=region.astype("i4"))

    indexed = staged(placed(classes, False).drop("query"), "regions")
    asked = staged(placed(classes.where("asked"), True).select("class", "embedding", "region", F.lit(1e300).alias("bound")), "queries")
    near = staged(searched(asked), "near")
    # The distance of the last of k + 1 finds bounds that of the true neighbours.
    last = near.groupBy(F.col("query").alias("class")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("last")).where(F.col("n") > k)
    reach = F.coalesce(F.greatest(square + F.lit(longest) - 2 * F.col("last"), F.lit(0.0)), F.col("bound"))
    visits = asked.join(last, "class", "left").select("class", "embedding", "region", reach.alias("bound"))
    found = near.union(searched(staged(visits.mapInPandas(route, columns), "visits")))
    by_class = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    best = found.withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= k + 1).drop("place")
    by_row = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = (best.join(first.select("class", "vec_id"), "class").withColumn("place", F.row_number().over(by_row))
              .where(F.col("place") <= k + 1).select("query", "vec_id", "score"))
    asking = members.where("asked").select(F.col("vec_id").alias("query_id"), F.col("class").alias("query"))
    result = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asking.join(listed, "query").where("query_id <> vec_id").withColumn("rank", F.row_number().over(result))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
