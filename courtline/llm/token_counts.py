"""Word-piece token counts by a linear-time longest-match automaton.

The vocabulary becomes a trie.  Where a word leaves the trie, a failure link names the node
that stands for the rest after the longest pieces have been taken off, and a stored count
tells how many pieces that were.  So each byte is read once, nothing is matched again,
and no piece is ever built: only their number is kept.  Matching bytes rather than characters
lets pieces that are part of a character cover letters that no whole piece holds.
"""

from __future__ import annotations

import json
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import map_batches
from courtline.llm.vocabularies import byte_pieces

COUNTS = "doc_id long, n_words long, n_tokens long"
CACHED_WORDS = 400_000
# Stands for the end of a word; no text holds this byte, as UTF-8 has no use for it.
WORD_END = b"\xff"
# Runs of letters, single digits and runs of other signs are cut apart before matching.
UNITS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+|\w")


class PieceCounter(dict):
    """Number of greedy longest-match pieces per whitespace-separated word, counted when first asked for.

    ``pieces`` start a word; those with ``continuation`` in front (stripped) go on with one.
    With an empty ``continuation`` every piece may stand anywhere.  Pieces given as text
    stand for their UTF-8 bytes.  A unit that no pieces cover counts as one unknown token.
    ``end`` is read after every unit, so that pieces with it only match there.
    """

    def __init__(self, pieces: list[str] | list[bytes], continuation: str = "", end: bytes = b""):
        super().__init__()
        self.end = end
        mark = continuation.encode()
        self.start, self.inner = 0, 1 if continuation else 0
        self.children: list[dict[int, int]] = [{} for _ in range(self.inner + 1)]
        whole = set()
        for piece in pieces:
            node, held = self.start, piece.encode() if isinstance(piece, str) else piece
            if mark and held.startswith(mark) and held != mark:
                node, held = self.inner, held[len(mark):]
            for byte in held:
                found = self.children[node].get(byte)
                if found is None:
                    found = self.children[node][byte] = len(self.children)
                    self.children.append({})
                node = found
            whole.add(node)
        self._link(whole - {self.start, self.inner})

    def _link(self, whole: set[int]) -> None:
        """Breadth first, as a node's link builds on its parent's."""
        self.fail: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque({self.start, self.inner})
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                queue.append(node)
                if node in whole:
                    self.fail[node], self.popped[node] = self.inner, 1
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while at is not None and byte not in self.children[at]:
                    count += self.popped[at]
                    at = self.fail[at]
                if at is not None:
                    self.fail[node], self.popped[node] = self.children[at][byte], count

    def unit(self, text: str) -> int:
        """Pieces of one unit."""
        node, count = self.start, 0
        for byte in text.encode() + self.end:
            while byte not in self.children[node]:
                if self.fail[node] is None:
                    return 1
                count += self.popped[node]
                node = self.fail[node]
            node = self.children[node][byte]
        while node not in (self.start, self.inner):
            if self.fail[node] is None:
                return 1
            count += self.popped[node]
            node = self.fail[node]
        return count

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = sum(map(self.unit, UNITS.findall(word)))
        return count


def word_pieces(tokenizer_file: str, word_end: str = "</w>") -> list[bytes]:
    """The bytes of each piece of a byte-level vocabulary file, with ``WORD_END`` for the mark of a word's end."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    last = byte_pieces({piece: n for piece, n in vocabulary.items() if piece.endswith(word_end)}, word_end)
    inner = byte_pieces({piece: n for piece, n in vocabulary.items() if not piece.endswith(word_end)})
    return sorted({*inner, *(piece + WORD_END for piece in last), WORD_END})


_counters: dict[int, PieceCounter] = {}


def token_counts(docs: DataFrame, pieces: list[str] | list[bytes], continuation: str = "", end: bytes = b"") -> DataFrame:
    """Words and word-piece tokens of every whole ``text``, lower-cased: ``doc_id``, ``n_words``, ``n_tokens``.

    A null or empty text has none of either.  Repeated rows each get their counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((pieces, continuation, end))
    name = hash((tuple(pieces), continuation, end))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        if name not in _counters:
            _counters.clear()
            _counters[name] = PieceCounter(*shared.value)
        of_word, words, tokens = _counters[name].__getitem__, [], []
        for text in batch.column("text"):
            parts = (text.as_py() or "").lower().split()
            words.append(len(parts))
            tokens.append(sum(map(of_word, parts)))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                          ["doc_id", "n_words", "n_tokens"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), count, COUNTS)
