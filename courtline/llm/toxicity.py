"""Toxicity by multiple-instance learning: sentences are scored, only documents are labelled.

A sentence's probability comes from the weights of its words.  A document is toxic unless
all of its sentences are harmless, so its score joins theirs by noisy-or:
1 - product(1 - p).  Sentences that are toxic with a chance below 6 % take no part, and one said
again counts once, so a text is no more toxic for being long; a base rate stands for the rest.  The
weights are fitted to document labels through that formula, and the sentence scores then
show where the offence stands.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import map_batches, slices
from courtline.llm.samples import labelled_sample

# ASCII letters lose their case, sentence ends become line ends, other signs become spaces.
_SIGNS = {b: 10 if chr(b) in ".!?\n" else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)}
SENTENCES = bytes(_SIGNS[b] for b in bytes(range(256)).lower())


CACHED_WORDS, STEMS = 400_000, (4, 6)
SLIGHT = math.log(0.06 / 0.94)


def word_features(word: bytes) -> list[str]:
    """The word itself and its first letters, so that inflected forms share a weight."""
    text = word.decode()
    return [text, *[f"{text[:size]}*" for size in STEMS if len(text) >= size]]


class WordWeights(dict):
    """Weight of each word: the sum over its known features, worked out when first asked for."""

    def __init__(self, features: dict[str, float]):
        super().__init__()
        self.features = features

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        weight = self[word] = sum(self.features.get(feature, 0.0) for feature in word_features(word))
        return weight

    def __reduce__(self):
        return WordWeights, (self.features,)


@dataclass
class ToxicityModel:
    """``base`` is the log-odds of a text without any telling word, ``bias`` what every telling sentence starts from."""

    base: float
    bias: float
    weights: WordWeights

    def sentences(self, text: bytes) -> list[tuple[bytes, float]]:
        """Each sentence that has words and its log-odds, in order; minus infinity without a telling word."""
        weigh = self.weights.__getitem__
        found = [(line, sum(map(weigh, words))) for line in text.translate(SENTENCES).split(b"\n") if (words := line.split())]
        return [(line, self.bias + weight if weight else -math.inf) for line, weight in found]

    def score(self, text: bytes) -> float:
        """Noisy-or over the base rate and the different sentences that are more than slightly suspicious."""
        telling = {line: z for line, z in self.sentences(text) if z > SLIGHT}
        return -math.expm1(-sum(z if z > 30 else math.log1p(math.exp(z)) for z in (self.base, *telling.values())))


def telling_features(lines: Callable[[int], list[set[str]]], toxic: np.ndarray, least_docs: int, least_sigma: float) -> dict[str, int]:
    """Numbers of the features that toxic documents hold far more often than chance explains.

    ``lines`` gives the features of a document by sentence.  Only what stands in two toxic
    documents or more is counted in the others, which keeps the counts small.
    """
    bad, held = Counter(), Counter()
    for doc in np.flatnonzero(toxic).tolist():
        bad.update(set().union(*lines(doc)))
    bad = Counter({feature: n for feature, n in bad.items() if n > 1})
    for doc in range(len(toxic)):
        held.update(bad.keys() & set().union(*lines(doc)))
    share = toxic.mean()
    found = [f for f, n in held.items() if n >= least_docs and bad[f] - n * share >= least_sigma * math.sqrt(n * share * (1 - share))]
    return {feature: number for number, feature in enumerate(sorted(found))}


def train_toxicity(labelled: DataFrame, per_label: int = 3000, most_chars: int = 20_000, least_docs: int = 5,
                   least_sigma: float = 4.5, steps: int = 200) -> ToxicityModel:
    """Fit sentence weights to ``toxic`` (0 or 1) of whole texts.

    Learns from about ``per_label`` documents of each label, none longer than
    ``most_chars``; each counts for as many as it was drawn from.  Only features in
    ``least_docs`` of them or more, and in toxic ones ``least_sigma`` standard deviations more
    often than chance, get a weight.  Without both labels every sentence is harmless.
    """
    usable = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull() & (F.length("text") <= most_chars))
    rows, sizes = labelled_sample(usable.select("doc_id", "text", "toxic"), "toxic", per_label)
    drawn = Counter(row["toxic"] for row in rows)
    if len(drawn) < 2:
        return ToxicityModel(-30.0, -30.0, WordWeights({}))
    of_word = functools.lru_cache(maxsize=50_000)(word_features)

    def features(doc: int) -> list[set[str]]:
        return [{f for word in line.split() for f in of_word(word)} for line in rows[doc]["text"].encode().translate(SENTENCES).split(b"\n") if line.strip()]

    toxic = np.array([row["toxic"] for row in rows])
    number = telling_features(features, toxic, least_docs, least_sigma)
    lines = [(doc, [number[f] for f in line & number.keys()]) for doc in range(len(rows)) for line in features(doc) if line & number.keys()]
    doc_of = np.array([doc for doc, _ in lines], np.int64)
    feature = np.array([f for _, found in lines for f in found], np.int64)
    line = np.repeat(np.arange(len(lines)), [len(found) for _, found in lines])
    share = np.array([sizes[label] / drawn[label] for label in toxic.tolist()])
    share /= share.sum()
    values = np.append(np.zeros(len(number)), [-3.0, -3.0])  # weights, bias, base
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        z = np.bincount(line, values[feature], len(lines)) + values[-2]
        chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        harmless = np.exp(-np.bincount(doc_of, np.logaddexp(0, z), len(rows)) - np.logaddexp(0, values[-1]))
        pull = np.where(toxic == 1, -harmless / np.maximum(1 - harmless, 1e-9), 1.0) * share
        slope = pull[doc_of] * chance
        base = pull.sum() / (1 + np.exp(-values[-1]))
        slopes = np.append(np.bincount(feature, slope[line], len(number)) + 1e-5 * values[:-2], [slope.sum(), base])
        first, second = 0.9 * first + 0.1 * slopes, 0.99 * second + 0.01 * slopes**2
        values -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    return ToxicityModel(float(values[-1]), float(values[-2]), WordWeights({f: float(values[n]) for f, n in number.items()}))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole ``text``; null and empty texts have the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.score(text) for part in slices(batch.column("text")) for text in part]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")


def offending_sentences(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``sentence`` (its number among those with words, from 0) and ``score`` of sentences at ``least`` or above."""
    shared, bar = docs.sparkSession.sparkContext.broadcast(model), math.log(least / (1 - least))

    def locate(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(doc_id, n, 1 / (1 + math.exp(-min(z, 500.0)))) for doc_id, text in
                zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                for n, (_, z) in enumerate(shared.value.sentences((text or "").encode())) if z >= bar]
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        kinds = [pa.int64(), pa.int32(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "sentence", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), locate, "doc_id long, sentence int, score double")
