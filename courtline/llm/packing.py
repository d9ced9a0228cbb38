"""Best-fit packing: fill training sequences with document pieces, leaving as little room as possible.

Pieces only matter by length while packing, and there are at most as many lengths as a
sequence has tokens.  So the plan is made from the count of each length: a bitset
subset-sum search finds the fullest combination for the next sequence (minimum bin slack)
and that combination is repeated while the counts allow it.  Each piece then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from courtline.llm.common import fresh, map_batches, positions, staged
from courtline.llm.vocabularies import byte_pieces

PIECES = "doc_id long, piece int, start long, length long, ids binary"

# The fast encoder's stack cannot hold very long white space; texts with that go to the tokenizers library.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")

# How byte-level BPE parts a text before merging: contractions, words, numbers, signs, spaces.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.lru_cache(maxsize=2)
def byte_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Token ids of a text by a byte-level BPE file (its JSON text); the file's added tokens keep their single ids."""
    file = json.loads(vocabulary)
    kind, model = file["pre_tokenizer"], file["model"]
    if kind["type"] != "ByteLevel" or kind.get("add_prefix_space"):
        raise ValueError("the tokenizer file must be byte-level BPE without a prefix space")
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the tokenizer file must follow the order of its merges")
    special = {token["content"]: token["id"] for token in file["added_tokens"]}
    if any(token.get(flag) for token in file["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens must match wherever their text stands, without the spaces around it")
    ranks = byte_pieces({piece: number for piece, number in model["vocab"].items() if piece not in special})
    encoding = tiktoken.Encoding("file", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)
    library = functools.cache(lambda: Tokenizer.from_str(vocabulary))

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return library().encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all")

    return encode


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise ``text`` and cut it into pieces of at most ``capacity`` ids.

    Each document ends with ``end_id``; a null or empty text is that id alone.  Of a
    longer document only the first piece may be shorter than ``capacity``.  Returns
    ``doc_id``, ``piece`` from 0, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit).
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = byte_encoder(vocabulary.value)
        rows: dict[str, list] = defaultdict(list)
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            found = np.array([*encode(text.as_py() or ""), end_id], "<u4").tobytes()
            total = len(found) // 4
            edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
            for piece, (start, stop) in enumerate(itertools.pairwise(edges)):
                for name, value in (("doc_id", doc_id), ("piece", piece), ("start", start),
                                    ("length", stop - start), ("ids", found[4 * start:4 * stop])):
                    rows[name].append(value)
        kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(rows[n], t) for n, t in kinds.items()], list(kinds))

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)


def fullest(counts: dict[int, int], room: int, slack: int = 0) -> dict[int, int]:
    """The combination of available lengths that fills ``room`` best, the longest lengths first.

    With ``slack`` the search ends once at most that much room is left.  Bit n of ``sums`` tells whether some combination adds up to n.
    """
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= (sums << (length * copies)) & mask
            left -= copies
            copies *= 2
        if sums >> max(room - slack, 0):
            break
    rest, chosen = sums.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(steps):
        if not before >> rest & 1:
            chosen[length] += copies
            rest -= length * copies
    return dict(chosen)


def _plan(counts: dict[int, int], capacity: int, slack: int) -> list[tuple[int, dict[int, int]]]:
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, capacity - longest, slack)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // copies for length, copies in chosen.items())
        plan.append((times, chosen))
        for length, copies in chosen.items():
            left[length] -= times * copies
            if not left[length]:
                del left[length]
    return plan


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(repetitions, copies of each length) for all sequences, the longest piece placed first.

    Filling every sequence to the brim can use up the short pieces early.  So unless that
    plan is perfect, plans that leave a little room are tried too, and the shortest wins.
    """
    least, best, fewest = -(-sum(length * n for length, n in counts.items()) // capacity), [], math.inf
    for slack in (0, *(capacity >> shift for shift in (8, 7, 6, 5, 4, 3))):
        plan = _plan(counts, capacity, slack)
        total = sum(times for times, _ in plan)
        if total < fewest:
            best, fewest = plan, total
        if fewest <= least:
            break
    return best


def _segments(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, copies in a sequence, first sequence, offset)."""
    used, rows, sequence = defaultdict(int), defaultdict(list), 0
    for times, chosen in plan:
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            rows[length].append((used[length], copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    return {length: np.array(found, np.int64) for length, found in rows.items()}


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); further
    columns are carried, and earlier columns of the two new names are replaced.  The
    pieces of a sequence lie side by side from offset 0.  An empty table stays empty.
    """
    pieces = staged(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    segments = _segments(packing_plan(counts, capacity))
    rank, mixed = fresh(pieces.columns, "rank"), F.xxhash64("doc_id", "piece")
    ranked = positions(pieces, ["length"], F.shiftright(mixed, 54), [mixed, F.col("doc_id"), F.col("piece")], rank)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, ranks = batch.column("length").to_numpy(), batch.column(rank).to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for length in np.unique(lengths):
            at, found = lengths == length, segments[int(length)]
            first, copies, base, start = found[np.searchsorted(found[:, 0], ranks[at], "right") - 1].T
            step = ranks[at] - first
            sequence[at], offset[at] = base + step // copies, start + step % copies * length
        kept = [n for n in batch.schema.names if n != rank]
        return pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], pa.array(sequence), pa.array(offset)],
                                          [*kept, "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return map_batches(ranked, place, schema)
