"""Hard negatives: vectors of another label that score almost as high as a positive.

Vectors lie in R-trees packed by sort-tile-recursive.  The bounding box of a node limits
what each coordinate can add to an inner product, and so the scores of everything below
it.  A best-first queue opens the most promising box next and passes over boxes outside
all score windows or strictly below the worst score that would still be listed.

The table is cut into regions by the same rule, each with a tree of its own.  An anchor
searches its own region first; what it finds there tells which other regions can matter.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.blocks import BLOCK, paired_blocks
from courtline.llm.common import staged
from courtline.session import ship_package

REGION_ROWS, MOST_REGIONS, LEAF_ROWS, FANOUT, SAMPLE_ROWS = 50_000, 4096, 512, 16, 20_000


def tiles(places: np.ndarray, most: int, axes: list[int]) -> list[np.ndarray]:
    """Row numbers of each leaf: sort along the first axis, cut into slabs, and go on inside them with the next axis."""
    packed, rest = [], [(np.arange(len(places)), axes)]
    while rest:
        rows, left = rest.pop()
        count = math.ceil(len(rows) / most)
        if count <= 1:
            packed.append(rows)
            continue
        slabs = math.ceil(count ** (1 / len(left)))
        size = math.ceil(count / slabs) * most
        rows = rows[np.argsort(places[rows, left[0]], kind="stable")]
        rest += [(rows[at:at + size], left[1:] or left) for at in range(0, len(rows), size)]
    return packed


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest inner product of each vector with anything in each box."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def label_fits(label: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool) -> np.ndarray:
    """Whether labels from ``low`` to ``high`` may include ``label`` itself or, unless ``same``, another one."""
    return (low <= label) & (label <= high) if same else (low != label) | (high != label)


class PackedTree:
    """An R-tree over ``places``, whose first coordinate is the label and does not count for scores."""

    def __init__(self, places: np.ndarray, ids: np.ndarray):
        wide = np.argsort(-np.ptp(places[:, 1:], axis=0), kind="stable")[:3] + 1
        leaves = tiles(places, LEAF_ROWS, [0, *wide.tolist()])
        order = np.concatenate(leaves)
        self.places, self.ids = places[order], ids[order]
        self.edges = [np.cumsum([0, *map(len, leaves)])]
        self.low, self.high = ([f.reduceat(self.places, self.edges[0][:-1])] for f in (np.minimum, np.maximum))
        while len(self.low[-1]) > FANOUT:
            self.edges.append(np.append(np.arange(0, len(self.low[-1]), FANOUT), len(self.low[-1])))
            for boxes, f in ((self.low, np.minimum), (self.high, np.maximum)):
                boxes.append(f.reduceat(boxes[-1], self.edges[-1][:-1]))

    def search(self, own: int, place: np.ndarray, least: np.ndarray, most: np.ndarray, same: bool, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each score window from ``least`` to ``most``, scores and ids of its first ``k`` rows; ``own`` is left out."""
        label, vector = place[0], place[1:]
        least, found = least.copy(), [(np.empty(0), np.empty(0, np.int64)) for _ in least]
        queue: list[tuple[float, int, int]] = []

        def consider(level: int, first: int, last: int) -> None:
            low, high = self.low[level][first:last], self.high[level][first:last]
            (lowest,), (highest,) = score_bounds(vector[None], low[:, 1:], high[:, 1:])
            useful = ((highest >= least[:, None]) & (lowest <= most[:, None])).any(0) & label_fits(label, low[:, 0], high[:, 0], same)
            for node in np.flatnonzero(useful).tolist():
                heapq.heappush(queue, (-highest[node], level, first + node))

        consider(len(self.low) - 1, 0, len(self.low[-1]))
        while queue and -queue[0][0] >= least.min():
            _, level, node = heapq.heappop(queue)
            first, last = self.edges[level][node], self.edges[level][node + 1]
            if level:
                consider(level - 1, first, last)
                continue
            rows, ids = self.places[first:last], self.ids[first:last]
            scores = rows[:, 1:] @ vector
            fits = ((rows[:, 0] == label) == same) & (ids != own) & (scores >= least[:, None]) & (scores <= most[:, None])
            for slot in np.flatnonzero(fits.any(1)).tolist():
                score = np.concatenate([found[slot][0], scores[fits[slot]]])
                names = np.concatenate([found[slot][1], ids[fits[slot]]])
                top = np.lexsort((names, -score))[:k]
                found[slot] = score[top], names[top]
                if len(top) == k:
                    least[slot] = max(least[slot], score[top[-1]])
        return found


@dataclass
class Tiling:
    """Cuts a table into regions: slabs of labels, each cut along its widest coordinate."""

    labels: np.ndarray
    slabs: list[tuple[int, int, np.ndarray]]

    @classmethod
    def of(cls, sample: np.ndarray, regions: int) -> Tiling:
        slabs = math.ceil(math.sqrt(regions))
        labels = np.unique(np.quantile(sample[:, 0], np.arange(1, slabs) / slabs, method="lower")) if len(sample) else np.empty(0)
        slab, made, first = np.searchsorted(labels, sample[:, 0]), [], 0
        for number in range(len(labels) + 1):
            own = sample[slab == number]
            count = max(1, round(regions * len(own) / max(len(sample), 1)))
            axis = int(np.ptp(own[:, 1:], axis=0).argmax()) + 1 if len(own) else 1
            edges = np.unique(np.quantile(own[:, axis], np.arange(1, count) / count)) if len(own) else np.empty(0)
            made.append((first, axis, edges))
            first += len(edges) + 1
        return cls(labels, made)

    def regions(self, places: np.ndarray) -> np.ndarray:
        slab, found = np.searchsorted(self.labels, places[:, 0]), np.zeros(len(places), np.int32)
        for number in np.unique(slab):
            first, axis, edges = self.slabs[number]
            found[slab == number] = first + np.searchsorted(edges, places[slab == number, axis])
        return found


def _placed(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``place``: the label, then each component as a whole number of 1/``scale``."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.concat(F.array(F.col("label").cast("double")), whole).alias("place"))


def _search(points: DataFrame, asking: DataFrame, same: bool, k: int) -> DataFrame:
    """What each row of ``asking`` finds in its ``region``: ``asker``, ``slot`` (number of the window), ``vec_id``, ``score``."""

    def search(points: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        held = []
        if len(points) and len(asking):
            tree = PackedTree(np.stack(points["place"]), points["vec_id"].to_numpy())
            for row in asking.itertuples():
                for slot, (scores, ids) in enumerate(tree.search(row.own, row.place, row.least, row.most, same, k)):
                    held.append(pd.DataFrame({"asker": row.asker, "slot": slot, "vec_id": ids, "score": scores.astype("i8")}))
        return pd.concat(held) if held else pd.DataFrame({"asker": [], "slot": [], "vec_id": [], "score": []})

    points, asking = paired_blocks(points, asking, "vec_id", "asker")
    return points.groupBy(*BLOCK).cogroup(asking.groupBy(*BLOCK)).applyInPandas(search, "asker long, slot int, vec_id long, score long")


def _best(points: DataFrame, boxes: tuple[np.ndarray, np.ndarray], asking: DataFrame, same: bool, k: int) -> DataFrame:
    """The first ``k`` rows in each score window of each asker, with their ``rank``: first its own region, then others that can matter."""
    near = staged(_search(points, asking, same, k), "near")
    full = near.groupBy("asker", "slot").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst")).where(F.col("n") >= k)
    known = full.groupBy("asker").agg(F.map_from_entries(F.collect_list(F.struct("slot", "worst"))).alias("worst"))
    raised = F.transform("least", lambda least, slot: F.greatest(least, F.element_at("worst", slot).cast("double")))
    asking = asking.join(known, "asker", "left").withColumn("least", F.when(F.col("worst").isNull(), F.col("least")).otherwise(raised)).drop("worst")
    shared = asking.sparkSession.sparkContext.broadcast(boxes)

    def route(batches):
        low, high = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.iloc[at:at + 1000]
                places, least, most = (np.stack(some[name]) for name in ("place", "least", "most"))
                lowest, highest = score_bounds(places[:, 1:], low[:, 1:], high[:, 1:])
                useful = label_fits(places[:, :1], low[:, 0], high[:, 0], same) & (np.arange(len(low)) != some["region"].to_numpy()[:, None])
                useful &= np.any([(highest >= least[:, slot, None]) & (lowest <= most[:, slot, None]) for slot in range(least.shape[1])], axis=0)
                row, region = np.nonzero(useful)
                yield some.iloc[row].assign(region=region.astype("i4"))

    far = _search(points, staged(asking.mapInPandas(route, asking.schema), "visits"), same, k)
    order = Window.partitionBy("asker", "slot").orderBy(F.desc("score"), "vec_id")
    return near.union(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: str = "vec_id % 100 = 0", positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each row that ``anchors`` selects and each of its positives, the best rows of other labels in a score window.

    ``vectors`` needs ``vec_id``, ``label`` (whole numbers) and ``embedding``.  Components count in whole
    steps of 1/``scale``, so scores are exact (below 2 ** 53) and ties go to the smaller ``vec_id``.  The ``positives``
    are the highest-scoring other rows of the anchor's label; a negative's score lies within ``window`` percent of the positive's.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a null or non-finite value take no part, nor do vectors of another length
    than most; a repeated row counts once.  Positives without a negative are left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = _placed(vectors, scale)
    sizes = rows.groupBy(F.size("place").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    if sizes is None or sizes["size"] < 2:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("place") == sizes["size"])
    # Equal vectors of one label score alike everywhere, so only their smallest ids can be listed; one more, as an anchor skips itself.
    alike = Window.partitionBy("place").orderBy("vec_id")
    listed = rows.withColumn("nth", F.dense_rank().over(alike)).where(F.col("nth") <= max(positives, negatives) + 1)
    listed = staged(listed.dropDuplicates(["place", "vec_id"]).drop("nth"), "vectors")

    total = listed.count()
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / total) * (1 << 30))
    sample = np.array([row[0] for row in listed.where(drawn).select("place").limit(2 * SAMPLE_ROWS).collect()], "f8").reshape(-1, sizes["size"])
    tiling = spark.sparkContext.broadcast(Tiling.of(sample, min(MOST_REGIONS, math.ceil(total / REGION_ROWS))))

    def assign(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(region=tiling.value.regions(np.stack(batch["place"])))

    points = staged(listed.mapInPandas(assign, "vec_id long, place array<double>, region int"), "points")
    corners = points.select("region", F.posexplode("place").alias("axis", "x")).groupBy("region", "axis").agg(F.min("x"), F.max("x")).collect()
    low = np.full((max(row[0] for row in corners) + 1, sizes["size"]), np.inf)
    high = np.full_like(low, -np.inf)
    for region, axis, least, most in corners:
        low[region, axis], high[region, axis] = least, most
    full = np.isfinite(low).all(1)
    low[~full], high[~full] = np.nan, np.nan  # no comparison with an empty region holds

    asked = rows.where(anchors).dropDuplicates(["place", "vec_id"]).mapInPandas(assign, "vec_id long, place array<double>, region int")
    every = [F.array(F.lit(float(edge))).alias(name) for name, edge in (("least", "-inf"), ("most", "inf"))]
    asked = staged(asked.select(F.xxhash64("vec_id", "place").alias("asker"), F.col("vec_id").alias("own"), "region", "place"), "anchors")
    liked = _best(points, (low, high), asked.select("*", *every), True, positives)
    liked = staged(liked.select("asker", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = liked.groupBy("asker").agg(F.map_from_entries(F.collect_list(F.struct("slot", "positive_score"))).alias("scores"))
    slots = F.sequence(F.lit(0), F.lit(positives - 1))
    percent = lambda slot, share: F.element_at("scores", slot) * share / 100
    least = F.transform(slots, lambda slot: F.coalesce(F.ceil(percent(slot, window[0])).cast("double"), F.lit(float("inf"))))
    most = F.transform(slots, lambda slot: F.coalesce(F.floor(percent(slot, window[1])).cast("double"), F.lit(float("-inf"))))
    windows = asked.join(scores, "asker").select(*asked.columns, least.alias("least"), most.alias("most"))
    unlike = _best(points, (low, high), staged(windows, "windows"), False, negatives)
    return (unlike.join(liked, ["asker", "slot"]).join(asked.select("asker", F.col("own").alias("anchor_id")), "asker")
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
