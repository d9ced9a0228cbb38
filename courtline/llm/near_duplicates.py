"""Near duplicates by SimHash: fingerprints, BK-tree search within a few bits, connected groups.

Two fingerprints that differ in at most r bits agree in at least s of r + s blocks of
bits.  So each distinct fingerprint is filed under every choice of s blocks, and only
files are searched.  A file is a set of shard trees: BK-trees whose children are keyed by
their Hamming distance to the parent, so a search follows only edges within the radius.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import map_batches, slices, staged
from courtline.llm.graph import connected_components

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SHARD_ROWS = 50_000


def simhash(text: bytes, shingle: int) -> int:
    """64-bit fingerprint: a bit is 1 if set in over half the hashes of the word shingles."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    joined = map(b" ".join, zip(*[words[n:] for n in range(shingle)], strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(part, 42) for part in joined), ">u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every whole ``text``; without a word it is zero."""

    def fold(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [simhash(text, shingle) for part in slices(batch.column("text")) for text in part]
        return pa.RecordBatch.from_arrays([batch.column(key), pa.array(found, pa.int64())], [key, "fingerprint"])

    return map_batches(docs.select(F.col(key).cast("long"), "text"), fold, f"`{key}` long, fingerprint long")


class BkForest:
    """BK-trees over ``prints``, one for each value of ``tree``, as arrays that many searches walk at once."""

    def __init__(self, prints: np.ndarray, tree: np.ndarray):
        order = np.argsort(tree, kind="stable")
        self.prints, tree = prints[order], tree[order]
        self.trees, self.roots = np.unique(tree, return_index=True)
        parent, edge = np.full(len(order), -1), np.zeros(len(order), np.int64)
        rest, slot = np.arange(len(order)), tree
        while len(rest):  # the first of each slot becomes its node; the others go below it, by distance
            first = np.concatenate([[True], slot[1:] != slot[:-1]])
            node = rest[first][np.cumsum(first) - 1]
            below = ~first
            rest, node = rest[below], node[below]
            far = np.bitwise_count(self.prints[rest] ^ self.prints[node]).astype(np.int64)
            parent[rest], edge[rest] = node, far
            slot = node * 65 + far
            order = np.argsort(slot, kind="stable")
            rest, slot = rest[order], slot[order]
        # After the loop the last node written above a row is its direct parent.
        keys = parent * 65 + edge
        self.child = np.argsort(keys, kind="stable")
        self.keys = keys[self.child]

    def search(self, prints: np.ndarray, tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) pairs within ``radius`` bits; a query whose tree does not exist finds nothing."""
        at = np.minimum(np.searchsorted(self.trees, tree), max(len(self.trees) - 1, 0))
        query = np.flatnonzero(self.trees[at] == tree) if len(self.trees) else np.empty(0, np.int64)
        node, hits = self.roots[at[query]] if len(query) else query, []
        while len(query):
            far = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = far <= radius
            hits.append((query[near], node[near]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(far - radius, 0))
            count = np.searchsorted(self.keys, node * 65 + np.minimum(far + radius, 64), "right") - low
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            query, node = np.repeat(query, count), self.child[np.repeat(low, count) + step]
        if not hits:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.concatenate(part) for part in zip(*hits, strict=True))


def _spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(value, smallest value linked to it) for all linked values: as many links as values, the same groups."""
    values, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new[label]]
        if (new == label).all():
            return values, values[label]
        label = new


def block_masks(radius: int, shared: int) -> list[int]:
    """Signed 64-bit masks of every choice of ``shared`` among ``radius + shared`` blocks of bits."""
    edges = np.linspace(0, 64, radius + shared + 1).round().astype(int).tolist()
    blocks = [(1 << stop) - (1 << start) for start, stop in itertools.pairwise(edges)]
    masks = [sum(chosen) for chosen in itertools.combinations(blocks, shared)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def fingerprint_links(prints: DataFrame, radius: int = 4, shared: int = 2, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the distinct ``fingerprint`` values within ``radius`` bits.

    With two ``shared`` blocks of 11 bits a billion fingerprints make files of a few hundred;
    beyond that, three blocks keep files short for more copies of each fingerprint.  A file longer than ``shard_rows`` is dealt over several trees; every one of its
    fingerprints then searches each of them.
    """
    masks = F.array(*[F.lit(mask) for mask in block_masks(radius, shared)])
    filed = prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("file"))
    long = (filed.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > shard_rows)
            .select("file", F.ceil(F.col("rows") / shard_rows).cast("int").alias("trees")))
    dealt = (filed.join(long, "file", "left").withColumn("trees", F.coalesce("trees", F.lit(1)))
             .withColumn("home", F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
             .select("fingerprint", F.xxhash64("file", "shard").alias("tree"), (F.col("home") == F.col("shard")).alias("planted")))

    def search(batches):
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2).to_numpy(zero_copy_only=False)) for b in batches]
        if not held:
            return
        prints, tree, planted = (np.concatenate(part) for part in zip(*held, strict=True))
        prints = prints.view(np.uint64)
        forest = BkForest(prints[planted], tree[planted])
        order = np.argsort(tree, kind="stable")
        for at in range(0, len(order), 20_000):
            some = order[at:at + 20_000]
            query, node = forest.search(prints[some], tree[some], radius)
            a, b = prints[some][query], forest.prints[node]
            apart = a != b
            if apart.any():
                ends = _spanning(a[apart].view(np.int64), b[apart].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    return dealt.repartition("tree").mapInArrow(search, "a long, b long").where("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Texts whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``key`` reachable over links.  Texts without a word
    have fingerprint zero and are linked like any other; null keys are kept and
    never name a group unless it has no other.
    """
    prints = staged(fingerprints(docs, shingle, key), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "classes")
    links = staged(fingerprint_links(classes.select("fingerprint"), radius), "links")
    member = connected_components(links)
    joined = classes.join(member.withColumnRenamed("node", "fingerprint"), "fingerprint")
    groups = joined.groupBy("component").agg(F.min("first").alias("group_first"))
    linked = member.join(groups, "component").select(F.col("node").alias("fingerprint"), "group_first")
    named = classes.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("group_first", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each group of near duplicates, with the columns and values of ``docs``.

    Rows are told apart by a number given here, so repeated rows and repeated or null ids
    are handled like other copies.
    """
    from courtline.llm.common import fresh

    row = fresh(docs.columns, "row_number")
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    kept = near_duplicate_groups(numbered, shingle, radius, key=row).where(F.col(row) == F.col("component_id")).select(row)
    return numbered.join(kept, row, "left_semi").drop(row)
