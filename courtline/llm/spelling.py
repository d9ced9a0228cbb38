"""Spelling variants: words that differ in one letter, grouped under their most frequent form.

One inserted, deleted or replaced letter leaves one half of a word as it is and changes
the letters of the other half by two at most.  Seen as a binary vector (does it hold its
n-th "e"?), that half lies within a Hamming distance of two.  PartEnum signatures find
all such pairs exactly: the letters are dealt into groups, and every choice of groups
that could hold the change is left out once.  Words that share a signature are joined
and their edit distance is checked.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import staged

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters of European texts, roughly from frequent to rare; dealt in turn, they fill groups evenly.
BY_FREQUENCY = "entaiorhusldcmgpfbwvzkyjxq"


def letter_runs(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in every whole ``text``; only A-Z are lower-cased."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(pattern), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _letter_sums(part: Column, groups: int) -> list[Column]:
    """For each group of letters, a number that only depends on which of them ``part`` holds and how often."""
    def total(group: int) -> Column:
        own = F.filter(F.split(part, ""), lambda c: F.pmod(F.instr(F.lit(BY_FREQUENCY), c), F.lit(groups)) == group)
        return F.aggregate(own, F.lit(0).cast("long"), lambda held, c: held + F.shiftrightunsigned(F.xxhash64(c), 24))

    return [total(group) for group in range(groups)]


def _signatures(words: DataFrame, size: Column, cut: Column, back: Column, dropped: int, groups: int, kind: str) -> DataFrame:
    """``signature``, ``word`` and ``n`` for each half that may be the unchanged one.

    The unchanged half is either the first ``cut`` letters or all after the first ``back``.
    ``dropped`` groups are left out of the other half's letters.  ``size`` and ``kind`` keep
    pairs of other lengths apart.
    """
    first, last = F.lit(1), F.length("word")
    halves = [(F.substring("word", first, cut), F.substring("word", cut + 1, last)),
              (F.substring("word", back + 1, last), F.substring("word", first, back))]
    held = words.select("word", "n", size.alias("size"), *[part.alias(f"{name}{side}") for side, half in enumerate(halves) for name, part in zip(("same", "other"), half, strict=True)])
    held = held.select("word", "n", "size", "same0", "same1", *[s.alias(f"sum{side}_{g}") for side in (0, 1) for g, s in enumerate(_letter_sums(F.col(f"other{side}"), groups))])
    signatures = [F.xxhash64(F.lit(f"{kind}{side}{kept}"), "size", f"same{side}", *[f"sum{side}_{g}" for g in kept])
                  for side in (0, 1) for kept in itertools.combinations(range(groups), groups - dropped)]
    return held.select(F.explode(F.array(*signatures)).alias("signature"), "word", "n")


def near_words(words: DataFrame, groups: int = 4) -> DataFrame:
    """All pairs of distinct ``word`` values one edit apart, each in both directions.

    ``words`` needs ``word`` and its count ``n``.  Returns ``word``, ``near`` and ``near_n``.
    More ``groups`` of letters make rarer signatures, but more of them.
    """
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    replaced = _signatures(words, size, half, half, 2, groups, "replaced")
    # A longer word is cut where the shorter one would be, with its additional letter in the changed part.
    short = _signatures(words, size, half, half, 1, groups, "inserted")
    shorter_half = F.floor((size - 1) / 2).cast("int")
    long = _signatures(words.where(size > 1), size - 1, shorter_half, shorter_half + 1, 1, groups, "inserted")
    left = replaced.union(short)
    right = replaced.union(long).select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    once = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = left.join(right, "signature").where(once & (F.levenshtein("word", "near", 1) == 1)).drop("signature").distinct()
    ends = [F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))]
    return pairs.select(F.inline(F.array(*ends)))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``: the end of the chain word, form, its form and so on; of at most 2 ** ``steps`` links."""
    tops = staged(forms.select("word", F.col("form").alias("root")), "roots")
    for _ in range(steps):
        further = tops.select(F.col("word").alias("root"), F.col("root").alias("further"))
        tops = staged(tops.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return tops


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each word's usual form, from a table with one row per occurrence in column ``word``.

    Words shorter than ``least_letters`` or rarer than ``least_count`` and nulls are left out.  A
    word's ``form`` is its most frequent near word (ties: the first in code-point order) if
    that is at least ``ratio`` times (2 or more) as frequent, else null.  ``root`` follows forms to the last.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``; an empty table gives an empty one.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, so that no chain of forms runs in a circle")
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = staged(counted.where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), F.col("near").alias("form"))).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = F.col("best").isNotNull() & (-F.col("best.rarity") >= ratio * F.col("n"))
    named = staged(counted.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.rarity")).alias("form_n")), "forms")
    most = named.agg(F.max("n")).first()[0] or 1
    # Counts grow by the ratio with every link, which bounds the length of a chain.
    links = max(1, math.ceil(math.log(most, ratio)))
    roots = _roots(named.where("form is not null"), math.ceil(math.log2(links)) if links > 1 else 0)
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
