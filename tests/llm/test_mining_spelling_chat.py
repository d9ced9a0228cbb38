"""Hard negatives, spelling variants and chat formatting against plain recomputation, on rows made up for the tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtline.llm import chat, hard_negatives, spelling

VECTORS = "vec_id long, embedding array<float>, label int, score string, region string, place string, rank string"


def brute_negatives(rows, positives=5, negatives=10):
    held = sorted({(n, tuple(v), y) for n, v, y in rows if n is not None and y is not None})
    ids, labels = np.array([n for n, *_ in held]), np.array([y for *_, y in held])
    places, found = np.floor(256 * np.array([v for _, v, _ in held], "f8")), []
    for at in np.flatnonzero(ids % 100 == 0):
        scores = places @ places[at]
        order = [n for n in np.lexsort((ids, -scores)) if n != at]
        for good in [n for n in order if labels[n] == labels[at]][:positives]:
            bad = [n for n in order if labels[n] != labels[at] and 30 * scores[good] <= 100 * scores[n] <= 90 * scores[good]][:negatives]
            found += [(ids[at], ids[good], rank + 1, ids[n], scores[good], scores[n]) for rank, n in enumerate(bad)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("region_rows", [50_000, 150])
def test_hard_negatives_match_brute_force(spark, monkeypatch, region_rows):
    monkeypatch.setattr(hard_negatives, "REGION_ROWS", region_rows)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "FANOUT", 3)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = [(n, (centres[n % 6] + 0.5 * rng.normal(size=8)).astype("f4").tolist(), int(rng.integers(4))) for n in range(1200)]
    rows[500:900] = [(n, rows[0][1], n % 2) for n in range(500, 900)]  # one vector a third of the time, so scores tie
    rows += [rows[100], rows[7], (5000, [0.0] * 8, 1)]
    broken = [(5100, None, 1), (5200, [None, *[1.0] * 7], 1), (5300, [float("nan")] * 8, 1), (5400, [float("inf")] * 8, 2),
              (5500, [], 0), (5600, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame([(*row, *["x"] * 4) for row in [*rows, *broken]], VECTORS)
    found = hard_negatives.mine_hard_negatives(table)
    assert sorted(tuple(row) for row in found.collect()) == brute_negatives(rows)


def test_hard_negatives_of_tiny_tables(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS)).count() == 0
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.5], 2), (3, [1.0, 0.1], 2)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame([(*row, *["x"] * 4) for row in rows], VECTORS))
    assert [tuple(row) for row in found.collect()] == [(0, 1, 1, 2, 65536, 32768)]


def test_box_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    points, queries = rng.integers(-50, 50, size=(200, 5)).astype("f8"), rng.integers(-50, 50, size=(30, 5)).astype("f8")
    leaves = hard_negatives.tiles(points, 16, [0, 3, 1])
    assert sorted(np.concatenate(leaves)) == list(range(200)) and max(map(len, leaves)) <= 16
    low, high = (np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    least, most = hard_negatives.score_bounds(queries, low, high)
    for at, leaf in enumerate(leaves):
        scores = queries @ points[leaf].T
        assert (least[:, at] <= scores.min(1)).all() and (scores.max(1) <= most[:, at]).all()


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:n] + long[n + 1:] == short for n in range(len(long)))


def test_spelling_variants_match_comparing_all_words(spark):
    rng = random.Random(7)
    words = [*sorted({"".join(rng.choice("abé") for _ in range(rng.randint(4, 7))) for _ in range(400)}), "x" * 5000, "x" * 4999 + "y", "mississippi", "missisippi"]
    counts = {word: rng.choice([1, 2, 3, 6, 7, 13, 30]) for word in words}
    table = spark.createDataFrame([(word, "x") for word, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x")], "word string, n string")
    known = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in known if one_edit(word, other)] for word in known}
    form = {}
    for word, n in known.items():
        best = min(near[word], key=lambda other: (-known[other], other), default=None)
        form[word] = best if best and known[best] >= 2 * n else None
    rows = spelling.spelling_variants(table).collect()
    assert len(rows) == len(known) and any(r.root not in (r.word, r.form) for r in rows)
    for row in rows:
        root = row.word
        while form[root]:
            root = form[root]
        assert tuple(row) == (row.word, form[row.word], root, known[row.word], len(near[row.word]), known.get(form[row.word]))


def test_letter_runs_of_odd_texts(spark):
    texts = [None, "", "42 !", "Été À-la ÉCOLE", "don't", "a" * 200_000]
    rows = spelling.letter_runs(spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, word string"))
    assert Counter(tuple(r) for r in rows.collect()) == Counter([(3, "Été"), (3, "À"), (3, "la"), (3, "École"),
                                                                 (4, "don"), (4, "t"), (5, "a" * 200_000)])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.letter_runs(empty)).count() == 0


TURNS = "conv_id long, turn long, role string, text string, segments string, turns string, starts string, blocks string"


def test_conversations_read_back_as_they_were(spark):
    marks = ["</turn>", "</turn>\n", "<+turn>", "<turn:user>", "<\\/turn>", "\\", "<", "<\\\\+turn>", "a", "\n", "é", "$1", "", "turn:>"]
    rng, told = random.Random(8), []  # turns made up for the test from the template's own marks
    for conversation in range(150):
        for turn in range(rng.randint(1, 9)):
            told.append((conversation, turn, rng.choice(["user", "assistant", "assistant", "tool>: <x", None]), "".join(rng.choices(marks, k=rng.randint(0, 6)))))
    told += [(200, None, "user", "first"), (200, 1, "assistant", None), (None, 1, "user", "x"), (201, 1, "user", "twice"), (201, 1, "user", "twice"),
             *[(202, n, "user" if n % 7 else "assistant", "long " * 50) for n in range(3000)]]
    done = chat.format_conversations(spark.createDataFrame([(*row, *["x"] * 4) for row in told], TURNS))
    text = chat.formatted_text("segments")
    rows = {r.conv_id: r for r in done.select("conv_id", text.alias("text"), chat.read_turns(text).alias("turns"), chat.learnt_texts("segments").alias("learnt")).collect()}
    expected = defaultdict(list)
    for conversation, turn, role, said in told:
        expected[conversation].append((turn is not None, turn or 0, role or "", said or ""))
    assert rows.keys() == expected.keys()
    for conversation, turns in expected.items():
        turns = [(role, said) for _, _, role, said in sorted(turns)]
        row = rows[conversation]
        assert [tuple(turn) for turn in row.turns] == turns
        assert row.learnt == [said for role, said in turns if role == "assistant"]
        assert row.text.count("</turn>") == sum(n == 0 or turns[n - 1][0] != role for n, (role, _) in enumerate(turns))


def test_formatted_text_and_its_plan(spark):
    turns = spark.createDataFrame([(1, 2, "user", "b"), (1, 1, "user", "a </turn>"), (1, 3, "assistant", "c")], "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(turns)
    assert done.select(chat.formatted_text("segments")).first()[0] == "<turn:user>a <\\/turn><+turn>b</turn>\n<turn:assistant>c</turn>\n"
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1
    assert chat.format_conversations(turns.limit(0)).count() == 0
