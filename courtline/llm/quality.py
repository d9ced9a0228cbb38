"""Quality rules with risk control: cutoffs that reject good documents only rarely, with a guarantee.

Text statistics are plain SQL expressions over whole texts.  One rule joins all signals: a
document is rejected if its highest signal reaches the cutoff.  For every stratum, labelled
good documents tell how often a cutoff would reject one by mistake.  Cutoffs are tested from
the loosest on, each by an exact binomial test that its true rate of false rejections lies
below the limit, and the last one before the first failure is used.  In that fixed order
each test may spend the stratum's whole error, so a few hundred labels are enough.  Strata
with fewer share the cutoff certified on all labelled documents together.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import fresh, small_table

WORD = r"[^\x20\x09-\x0D]+"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouted"]

# Signals rise with bad quality; the highest of them may reject from one of these cutoffs on.
SIGNALS = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines / greatest(n_words, 1)",
    "shouting": "n_shouted / greatest(n_words, 1)",
}
CUTOFFS = [0.002 * 1.35**n for n in range(22)]


def with_statistics(docs: DataFrame, name: str) -> DataFrame:
    """Add the struct ``name`` with ``STATISTICS`` of the whole ``text``; a null text counts as empty.

    Repeated three-word windows are found by their 64-bit hashes.  Only texts whose hashes
    are not all different get them sorted, to see which places the repeated ones cover.
    """
    text, words, lines, hashes, sorted_, places = (fresh(docs.columns, n) for n in ("text0", "words", "lines", "hashes", "sorted", "places"))
    at = F.col
    size = F.size(words)
    window = F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.xxhash64(at(words)[i], at(words)[i + 1], at(words)[i + 2]))
    beside = [lambda x, i, step=step: F.coalesce(x["hash"] == F.get(at(sorted_), i + step)["hash"], F.lit(False)) for step in (-1, 1)]
    repeated = F.filter(at(sorted_), lambda x, i: beside[0](x, i) | beside[1](x, i))
    covered = F.aggregate(F.transform(at(places), lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at(places), i + 1) - x, F.lit(3)))),
                          F.lit(0).cast("long"), lambda total, x: total + x)
    return (
        docs.withColumn(text, F.coalesce("text", F.lit("")))
        .withColumns({words: F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                      lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))})
        .withColumn(hashes, F.when(size >= 4, window))
        .withColumn(sorted_, F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                                    F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.cast("long").alias("at"))))))
        .withColumn(places, F.when(at(sorted_).isNotNull(), F.sort_array(F.transform(repeated, lambda x: x["at"]))))
        .withColumn(name, F.struct(
            size.cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit("!!+")).cast("long").alias("n_shouted")))
        .select(*docs.columns, name))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or more than half of the words stand in repeated windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def binomial_tail(successes: int, trials: int, chance: float) -> float:
    """Exact probability of at most ``successes`` among ``trials``."""
    terms = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) + k * math.log(chance) + (trials - k) * math.log1p(-chance)
             for k in range(successes + 1)]
    top = max(terms)
    return min(1.0, math.exp(top) * math.fsum(math.exp(t - top) for t in terms))


def strictest_cutoff(levels: dict[int, int], limit: float, error: float) -> float | None:
    """The last cutoff, from the loosest on, that passes its test; None if the loosest fails.

    ``levels`` counts good documents by how many of ``CUTOFFS`` their highest signal reaches.
    """
    total, wrong, found = sum(levels.values()), 0, None
    for level in range(len(CUTOFFS), 0, -1):
        wrong += levels.get(level, 0)
        if binomial_tail(wrong, total, limit) > error:
            break
        found = CUTOFFS[level - 1]
    return found


def certified_cutoffs(good: DataFrame, stratum: str, statistics: str, limit: float = 0.02, error: float = 0.05) -> tuple[dict[str, float | None], float | None]:
    """Cutoffs whose false rejections are proven rare: by stratum, and one for all other strata.

    ``good`` holds labelled good documents.  Each cutoff rejects at most ``limit`` of the good
    documents it was certified on, all of them at once with confidence 1 - ``error``.  A
    stratum has its own if its labels could pass a test at all, and None if they speak against
    every cutoff.  The one for the others is certified on all strata together.  Only counts for
    each stratum and cutoff reach the driver.
    """
    flat = good.select(F.col(stratum).alias("stratum"), f"{statistics}.*")
    highest = F.greatest(*[F.expr(rule) for rule in SIGNALS.values()])
    levels = flat.select("stratum", sum((highest >= cutoff).cast("int") for cutoff in CUTOFFS).alias("level"))
    counts: dict[str, dict[int, int]] = defaultdict(dict)
    together: dict[int, int] = defaultdict(int)
    for row in levels.groupBy("stratum", "level").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[row["stratum"]][row["level"]] = row["n"]
        together[row["level"]] += row["n"]
    # The error is shared by as many of the largest strata as can still pass with their share.
    largest = sorted(counts, key=lambda value: (-sum(counts[value].values()), value))
    able = max((n for n, value in enumerate(largest, 1) if binomial_tail(0, sum(counts[value].values()), limit) <= error / (n + 1)), default=0)
    share = error / (able + 1)
    return {value: strictest_cutoff(counts[value], limit, share) for value in largest[:able]}, strictest_cutoff(together, limit, share)


def judge_quality(docs: DataFrame, labels: DataFrame, statistics: str, stratum: str = "lang", limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that carry the struct ``statistics``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Strata are the values of
    ``stratum``, a null being one of its own.  ``docs`` is read twice, so pass a written
    table.  Earlier columns named like the two new ones are replaced.
    """
    spark, own = docs.sparkSession, fresh(docs.columns, "stratum")
    rows = docs.withColumn(own, F.coalesce(F.concat(F.lit("="), F.col(stratum)), F.lit("")))
    failed = base_failed(F.col(statistics)["n_words"], F.col(statistics)["n_repeat_words"])
    good = labels.where("quality = 1").select("doc_id").distinct()
    narrow = rows.where(~failed).select("doc_id", own, statistics)
    cutoffs, common = certified_cutoffs(narrow.join(good, "doc_id", "left_semi"), own, statistics, limit, error)
    certified = fresh(rows.columns, "certified")
    table = small_table(spark, [{own: value, certified: {"cutoff": cutoff}} for value, cutoff in cutoffs.items()],
                        f"`{own}`: string, `{certified}`: struct<cutoff: double>")
    cutoff = F.when(F.col(certified).isNotNull(), F.col(certified)["cutoff"]).otherwise(F.lit(common).cast("double"))
    over = F.lit(False)
    for rule in SIGNALS.values():
        for statistic in STATISTICS:
            rule = rule.replace(statistic, f"`{statistics}`.{statistic}")
        over = over | F.coalesce(F.expr(rule) >= cutoff, F.lit(False))
    return (rows.join(F.broadcast(table), own, "left").withColumn("base_failed", failed).withColumn("kept", ~failed & ~over)
            .drop(own, certified))
