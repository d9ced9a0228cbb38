"""Mixing sources to target weights by iterative proportional fitting.

Token totals are gathered for each cell of source, language and topic.  Raking scales the
cells until their sums meet the target share of every source, every language and every
topic at once; what a cell needs against what it has gives the probability with which
its documents are sampled.  Where that would pass 1 the cell is kept whole, and the others
fill the rest of the sample.

Cells stay in tables and each sum over them is a grouped aggregation, so sources may be many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from courtline.llm.common import fresh, small_table, staged

BYTES_PER_TOKEN, BROADCAST_CELLS = 4, 500_000


def text_form(text: Column) -> Column:
    """A topic for corpora that name none: the kind of text its length suggests."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1500, "note").when(size < 6000, "article").otherwise("long read")


def _written(rows: DataFrame, label: str, small: bool) -> DataFrame:
    """``rows`` written and read back; a small table as one partition, which its sums and joins need not shuffle."""
    table = staged(rows, label)
    return table.coalesce(1) if small else table


def _level(rows: DataFrame, wish: str, total: float) -> float:
    """The factor for which min(``n``, factor * ``wish``) adds up to ``total``, or to all there is."""
    factor, before = 0.0, -1.0
    while factor != before:
        whole = (F.col(wish) > 0) & (F.lit(factor) * F.col(wish) >= F.col("n"))
        full, open_wish = rows.agg(F.sum(F.when(whole, F.col("n"))), F.sum(F.when(~whole, F.col(wish)))).first()
        if not open_wish:
            return factor
        # More names turn whole with every step, never fewer, so this ends.
        before, factor = factor, max(factor, (total - (full or 0.0)) / open_wish)
    return factor


def rake(cells: DataFrame, goals: dict[str, DataFrame], rounds: int = 25, close: float = 1e-3, small: bool = False) -> DataFrame:
    """Scale ``rate`` of all ``cells`` until each name's tokens, ``n`` times ``rate`` (at most 1), meet its ``goal``.

    ``goals`` has a table of names and goals for each dimension.  Names without a goal get rate 0.  Stops once no name is further off
    than the share ``close`` of its goal.  A round goes through all dimensions and is written once.
    """
    columns, aims = cells.columns, {name: f"{name}_goal" for name in goals}
    for name, goal in goals.items():
        cells = cells.join(goal.withColumnRenamed("goal", aims[name]), name, "left").fillna(0.0, [aims[name]])
    cells = _written(cells, "cells", small)
    for _ in range(rounds):
        cells = cells.withColumn("off", F.lit(0.0))
        for name, aim in aims.items():
            held = F.sum(F.col("n") * F.least("rate", F.lit(1.0)))
            factors = cells.groupBy(name).agg(F.when(held > 0, F.first(aim) / held).otherwise(0.0).alias("factor"))
            moved = F.when(F.col("rate") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0)
            cells = (cells.join(factors.hint("shuffle_hash") if small else factors, name)
                     .withColumns({"rate": F.least(F.col("rate") * F.col("factor"), F.lit(1e9)), "off": F.greatest("off", moved)}).drop("factor"))
        seen = Observation()
        cells = _written(cells.observe(seen, F.max("off").alias("off")), "cells", small).drop("off")
        if (seen.get["off"] or 0.0) < close:
            break
    return cells.select(*columns)


def sampling_rates(cells: DataFrame, wishes: dict[str, DataFrame | None], share: float, power: float) -> DataFrame:
    """``cells`` with ``probability``: the share of each to take so that ``share`` of all tokens is taken and the wishes are met.

    ``wishes`` gives names and their relative ``wish`` for each dimension, or None for tempered shares: each name's tokens to ``power``.
    """
    held, count = cells.agg(F.sum("n"), F.count(F.lit(1))).first()
    total, small, goals = share * (held or 0.0), count <= BROADCAST_CELLS, {}
    cells = cells.coalesce(1) if small else cells
    for name, wish in wishes.items():
        names = cells.groupBy(name).agg(F.sum("n").alias("n"))
        names = names.withColumn("wish", F.pow("n", F.lit(power))) if wish is None else names.join(wish, name)
        names = _written(names.where("wish > 0"), "names", small)
        if total and names.isEmpty():
            raise ValueError(f"no documents lie in the target mixture of {name}")
        # Names with less than they should get are wanted whole, and the others more.
        goals[name] = _written(names.select(name, F.least("n", F.lit(_level(names, "wish", total)) * F.col("wish")).alias("goal")), "goals", small)
    raked = rake(cells.withColumn("rate", F.lit(float(share))), goals, small=small).withColumn("weight", F.col("n") * F.col("rate"))
    return raked.withColumn("probability", F.least(F.lit(1.0), F.lit(_level(raked, "weight", total)) * F.col("rate"))).drop("n", "rate", "weight")


def sample_mixture(docs: DataFrame, topic: Column | None = None, targets: dict[str, dict[str, float]] | None = None,
                   power: float = 0.85, seed: int = 13, share: float = 0.5) -> DataFrame:
    """Add ``topic``, ``tokens``, ``probability`` and ``kept`` to every row.

    ``targets`` gives token shares by name for ``source``, ``lang`` and ``topic``; where it
    has none, the corpus's own shares are tempered with ``power``, which moves them towards an even mixture.
    The sample holds about ``share`` of all tokens.  No document is repeated: names and cells too small for their target
    are kept whole and the others fill the sample, so scarce names do not shrink it.  Every name
    has its own target, however many there are, and nulls are a name of their own.  A
    document's fate hangs on its ``doc_id`` alone, so rows with the same id in one cell are kept or dropped together.
    """
    docs = docs.drop("topic", "tokens", "probability", "kept")
    rows = docs.withColumns({"topic": text_form(F.col("text")) if topic is None else topic,
                             "tokens": F.ceil((F.coalesce(F.octet_length("text"), F.lit(0)) + 1) / BYTES_PER_TOKEN)})
    dimensions = ["source", "lang", "topic"]
    names = [fresh(rows.columns, f"{d}_name") for d in dimensions]
    named = rows.withColumns({n: F.coalesce(F.concat(F.lit("="), F.col(d).cast("string")), F.lit("")) for n, d in zip(names, dimensions, strict=True)})
    wishes = {}
    for dimension, name in zip(dimensions, names, strict=True):
        wanted = (targets or {}).get(dimension)
        wishes[name] = small_table(docs.sparkSession, [{name: f"={n}", "wish": float(w)} for n, w in wanted.items()], f"`{name}`: string, wish: double") if wanted else None
    cells = staged(named.groupBy(*names).agg(F.sum("tokens").cast("double").alias("n")), "cells")
    rates = staged(sampling_rates(cells, wishes, share, power), "rates")
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40)) / float(1 << 40)
    return (named.join(F.broadcast(rates) if rates.count() <= BROADCAST_CELLS else rates, names).withColumn("kept", drawn < F.col("probability"))
            .select(*docs.columns, "topic", "tokens", "probability", "kept"))
