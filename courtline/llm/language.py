"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes.  Filters of several widths slide
over the byte embeddings of a window, each keeps its strongest answer (max pooling), and a
softmax layer turns these into language probabilities; a document's are the mean over its
windows.  Narrow filters are wide ones with zeros, so one matrix product applies them all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import map_batches, slices
from courtline.llm.samples import labelled_sample

WINDOW, WIDTHS, FILTERS, DEPTH = 256, (2, 3, 4, 5), 8, 8
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; number signs such as "½" or "Ⅷ" are none."""
    return any(map(str.isalpha, text))


# ASCII letters lose their case, other ASCII signs become spaces; bytes of longer characters stay.
FOLDED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def windows(texts: list[bytes], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of ``size`` bytes, zero-padded, and the number of rows of each."""
    counts = np.array([max(1, -(-len(text) // size)) for text in texts])
    joined = b"".join([text.translate(FOLDED).ljust(count * size, b"\0") for text, count in zip(texts, counts.tolist(), strict=True)])
    return np.frombuffer(joined, np.uint8).reshape(-1, size), counts


@dataclass
class ByteNetwork:
    """Embeddings (256 x depth), filters (width * depth x filters) and the softmax layer."""

    labels: list[str]
    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def start(cls, labels: list[str], seed: int) -> ByteNetwork:
        rng, wide, count = np.random.default_rng(seed), max(WIDTHS), FILTERS * len(WIDTHS)
        return cls(labels, rng.normal(0, 1, (256, DEPTH)).astype("f4"), (rng.normal(0, 0.2, (wide * DEPTH, count)) * cls.reach()).astype("f4"),
                   np.zeros(count, "f4"), rng.normal(0, 0.1, (count, len(labels))).astype("f4"), np.zeros(len(labels), "f4"))

    @staticmethod
    def reach() -> np.ndarray:
        """1 where a filter of its width has a weight, else 0."""
        rows = np.repeat(np.arange(max(WIDTHS)), DEPTH)[:, None]
        return (rows < np.repeat(WIDTHS, FILTERS)[None, :]).astype("f4")

    def patches(self, rows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the filters at every place: (windows * places, width * depth)."""
        wide = max(WIDTHS)
        flat = self.embed[rows].reshape(len(rows), -1)
        view = np.lib.stride_tricks.sliding_window_view(flat, wide * DEPTH, axis=1)[:, ::DEPTH]
        return np.ascontiguousarray(view).reshape(-1, wide * DEPTH)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        answers = (self.patches(rows) @ self.filters).reshape(len(rows), -1, self.filters.shape[1])
        return answers, np.maximum(answers.max(1) + self.bias, 0)

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.softmax(self.pooled(rows[at:at + 64])[1]) for at in range(0, len(rows), 64)])

    def fit(self, rows: np.ndarray, truth: np.ndarray, epochs: int, seed: int, rate: float = 0.01) -> None:
        """Cross-entropy by Adam on shuffled batches."""
        rng, batch, reach = np.random.default_rng(seed), 32, self.reach()
        weights = [self.embed, self.filters, self.bias, self.out, self.out_bias]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for epoch in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), batch):
                some = order[at:at + batch]
                answers, hidden = self.pooled(rows[some])
                wrong = self.softmax(hidden)
                wrong[np.arange(len(some)), truth[some]] -= 1
                wrong /= len(some)
                back = (wrong @ self.out.T) * (hidden > 0)
                # Only the place of each filter's strongest answer learns.
                place = answers.argmax(1)
                spots = place[:, :, None] + np.arange(max(WIDTHS))
                read = rows[some][np.arange(len(some))[:, None, None], spots]
                under = self.embed[read]
                shaped = self.filters.reshape(max(WIDTHS), DEPTH, -1)
                filters = np.einsum("nf,nfwd->wdf", back, under).reshape(self.filters.shape) * reach
                embed = np.zeros_like(self.embed)
                np.add.at(embed, read, np.einsum("nf,wdf->nfwd", back, shaped))
                step += 1
                for n, slope in enumerate((embed, filters, back.sum(0), hidden.T @ wrong, wrong.sum(0))):
                    first[n] = 0.9 * first[n] + 0.1 * slope
                    second[n] = 0.999 * second[n] + 0.001 * slope**2
                    weights[n] -= (rate / (1 + epoch) * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-7)).astype("f4")


def train_language_model(labelled: DataFrame, per_language: int = 1500, windows_each: int = 2, epochs: int = 4, seed: int = 5) -> ByteNetwork | None:
    """Fit the network on ``text`` and ``lang``; None when no row has both.

    At most about ``per_language`` texts of each language and ``windows_each`` stretches of
    each text are learnt from.  A part of the stretches is cut short, as texts can be.
    """
    size = WINDOW * windows_each
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - size, F.lit(1))).cast("int") + 1
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows, sizes = labelled_sample(usable.select("doc_id", "lang", F.substring("text", start, F.lit(size)).alias("text")), "lang", per_language)
    if not rows:
        return None
    labels = sorted(sizes)
    cut, counts = windows([row["text"].encode() for row in rows])
    truth = np.repeat([labels.index(row["lang"]) for row in rows], counts)
    rng, cut = np.random.default_rng(seed), cut.copy()
    for row in np.flatnonzero(rng.random(len(cut)) < 0.3):
        cut[row, rng.integers(12, WINDOW):] = 0
    seen = (cut > 32).any(1)
    network = ByteNetwork.start(labels, seed)
    network.fit(cut[seen], truth[seen], epochs, seed)
    return network


def predict_texts(network: ByteNetwork | None, texts: pa.Array) -> tuple[list[str], list[float]]:
    """Language and its probability for each text of a column."""
    found, scores = [], []
    for part in slices(texts):
        if network is None:
            found += [UNKNOWN] * len(part)
            scores += [0.0] * len(part)
            continue
        rows, counts = windows(part)
        # A window weighs as much as it has text.
        weight = np.count_nonzero(rows, axis=1)[:, None] + 1e-9
        starts = np.cumsum(counts) - counts
        mean = np.add.reduceat(network.predict(rows) * weight, starts) / np.add.reduceat(weight, starts)
        for text, shares in zip(part, mean, strict=True):
            best = int(shares.argmax())
            known = has_letter(text.decode())
            found.append(network.labels[best] if known else UNKNOWN)
            scores.append(min(1.0, float(shares[best])) if known else 0.0)
    return found, scores


def identify_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every whole ``text``.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    there is no network.  Ties go to the label first in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def identify(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, scores = predict_texts(shared.value, batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                          ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), identify, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, network: ByteNetwork | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language with a score of ``least`` or more.

    Without a network nothing can be told, and only texts without a letter go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        if shared.value is None:
            return batch.filter(pa.array([has_letter(text or "") for text in texts.to_pylist()], pa.bool_()))
        found, scores = predict_texts(shared.value, texts)
        return batch.filter(pa.array([lang != UNKNOWN and score >= least for lang, score in zip(found, scores, strict=True)], pa.bool_()))

    return map_batches(docs, keep, docs.schema)
