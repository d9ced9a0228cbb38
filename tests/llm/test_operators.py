"""Corpus operators against plain recomputation, on small rows made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from courtline.llm import (language, licenses, mixing, near_duplicates, neighbours, packing, quality, sharding, token_counts,
                           toxicity)
from courtline.llm.common import staged
from courtline.llm.graph import connected_components

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, shard string, sequence_id string, "
          "row_number string, kept string, tokens string, measured string, stratum string")
WORDS = "the river runs past old mills and quiet fields where herons wait for slow fish in the green water".split()


def prose(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ",\n"]) for _ in range(size))


def odd_rows() -> list[tuple]:
    """Null, empty, very long and repeated texts, null ids and sources; further columns clash with operators' own names."""
    base = prose(1, 200)
    texts = [None, "", "   ", "a", base, base, base + " end", prose(2, 60_000), "é" * 3000, "!!! ### \n\n ...", "Released under the MIT License.",
             *[prose(seed, 30 + seed) for seed in range(3, 60)]]
    rows = [(n, t, ["en", None][n % 7 == 0], ["web", "books", None][n % 3], 1, *["x"] * 7) for n, t in enumerate(texts)]
    return [*rows, rows[4], rows[0], (None, base, None, None, None, *[None] * 7)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_hold_the_ids_of_the_tokenizer(odd, empty, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = defaultdict(list)
    for row in packing.cut_documents(odd.where("doc_id <> 4 and doc_id <> 0"), vocabulary, 1024).collect():
        pieces[row.doc_id].append(row)
    for doc_id, text, *_ in odd_rows():
        if doc_id in (None, 0, 4):
            continue
        held = sorted(pieces[doc_id], key=lambda row: row.piece)
        ids = np.frombuffer(b"".join(bytes(row.ids) for row in held), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [row.start for row in held] == [sum(r.length for r in held[:n]) for n in range(len(held))]
        assert all(row.length == 1024 for row in held[1:])
    assert packing.pack(packing.cut_documents(empty, vocabulary)).count() == 0


def test_added_tokens_inside_a_text_keep_their_single_id(vocabulary):
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as file:
        encode = packing.byte_encoder(file.read())
    for text in ("one<|endoftext|>two", " <|endoftext|> \n<|endoftext|><|endoftext|>", "<|endoftext|", "it's <|endoftext|>'s"):
        assert encode(text) == Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000 + "end", "one" + " \n" * 700_000 + "<|endoftext|>two", "a b " * 300_000])
def test_very_long_white_space_is_encoded(vocabulary, text):
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as file:
        encode = packing.byte_encoder(file.read())
    assert encode(text) == Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids


def test_packing_leaves_no_gap_and_few_sequences(spark):
    rng = random.Random(5)
    rows = [(n, 0, rng.choice([1, 7, 100, 100, 350, 511, 600, 1024, rng.randint(1, 1024)]), "x") for n in range(3000)]
    packed = packing.pack(spark.createDataFrame([*rows, rows[0]], "doc_id long, piece int, length long, offset string"), 1024).collect()
    assert Counter((r.doc_id, r.length) for r in packed) == Counter((r[0], r[2]) for r in [*rows, rows[0]])
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for held in sequences.values():
        held.sort()
        assert [at for at, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 1024
    rooms = []  # best-fit decreasing, the usual yardstick
    for _, _, length, _ in sorted([*rows, rows[0]], key=lambda r: -r[2]):
        fits = [(room, n) for n, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits)[1]] -= length
        else:
            rooms.append(1024 - length)
    assert len(sequences) <= 1.01 * len(rooms)


def test_fullest_matches_trying_all_subsets():
    rng = random.Random(2)
    for _ in range(200):
        counts, room = Counter(rng.randint(1, 30) for _ in range(8)), rng.randint(0, 90)
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums if s + length <= room}
        chosen = packing.fullest(dict(counts), room)
        assert sum(length * n for length, n in chosen.items()) == max(sums)
        assert all(n <= counts[length] for length, n in chosen.items())


def test_shards_are_even_and_repeat_the_mixture(spark, odd, empty):
    rows = [(n, "hot" if n % 3 else f"s{n % 5}") for n in range(2003)]
    sharded = sharding.stratified_shards(spark.createDataFrame(rows, "doc_id long, source string"), 8).toPandas()
    sizes = sharded.groupby("shard").size()
    assert len(sharded) == 2003 and sizes.max() - sizes.min() <= 1
    assert all(sorted(part) == list(range(len(part))) for _, part in sharded.groupby("shard").slot)
    mixture = sharded.groupby(["shard", "source"]).size().unstack(fill_value=0)
    assert (mixture.max() - mixture.min()).max() <= 2
    single = spark.createDataFrame([(n, f"site {n}" if n % 2 else f"pair {n // 4}") for n in range(4000)], "doc_id long, source string")
    sites = sharding.stratified_shards(single, 8).where("source like 'site%'").groupBy("shard").count().toPandas()["count"]
    assert len(sites) == 8 and sites.max() - sites.min() <= 3
    assert sharding.stratified_shards(odd, 40).count() == odd.count()
    assert sharding.stratified_shards(empty, 40).count() == 0


def test_letters_without_a_whole_piece_are_counted_by_their_bytes():
    pieces = token_counts.word_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counter, known = token_counts.PieceCounter(pieces, end=token_counts.WORD_END), set(pieces)
    for word in ("straße", "größe", "河水流过古老的磨坊", "ß"):
        rest, count = word.encode() + token_counts.WORD_END, 0
        while rest:
            rest = rest[max(n for n in range(1, len(rest) + 1) if rest[:n] in known):]
            count += 1
        assert counter[word] == count > 1


def test_token_counts_come_close_to_the_tokenizer(spark, data_root):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("text is not null")
    texts = {r.doc_id: r.text for r in docs.collect()}
    counted = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, token_counts.word_pieces(file), end=token_counts.WORD_END).collect()}
    exact = {n: len(Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids) for n, text in list(texts.items())[:60]}
    assert sum(counted[n] for n in exact) == pytest.approx(sum(exact.values()), rel=0.03)


def test_token_counts_match_greedy_matching(spark, odd, empty):
    rng = random.Random(3)
    pieces = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 5))) for _ in range(40)} | {"a", "b"})
    marked = [*pieces, *["##" + p for p in pieces[::2]], "##a"]

    def greedy(word, start, inner):
        count, at = 0, 0
        while at < len(word):
            among = inner if at else start
            size = max((n for n in range(1, len(word) - at + 1) if word[at:at + n] in among), default=0)
            if not size:
                return 1
            count, at = count + 1, at + size
        return count

    words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 14))) for _ in range(3000)]
    plain, split = token_counts.PieceCounter(pieces), token_counts.PieceCounter(marked, "##")
    inner = {p[2:] for p in marked if p.startswith("##")}
    assert [plain[w] for w in words] == [greedy(w, set(pieces), set(pieces)) for w in words]
    assert [split[w] for w in words] == [greedy(w, set(pieces), inner) for w in words]
    rows = token_counts.token_counts(odd, ["the", "t", "h", "e"]).collect()
    assert len(rows) == odd.count() and all(r.n_words == 0 == r.n_tokens for r in rows if r.doc_id in (0, 1, 2))
    assert token_counts.token_counts(empty, ["a"]).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark, odd, empty):
    other = "der alte fluss zieht an stillen feldern vorbei und die reiher warten auf träge fische im grünen wasser".split()
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choice(other if n % 2 else WORDS) for _ in range(40)), "de" if n % 2 else "en") for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_language_model(docs.where("doc_id < 400"))
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs.where("doc_id >= 400"), network).collect()}
    assert sum(found[n] == lang for n, _, lang in rows[400:]) >= 195
    signs = spark.createDataFrame([(1, "½ ²", None), (2, "Ⅷ 42", None)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify_language(signs, network).collect()} == {"und"}
    marked = {r.doc_id: r for r in language.identify_language(odd.where("doc_id is not null"), network).collect()}
    assert all(marked[n].lang_pred == "und" and marked[n].score == 0 for n in (0, 1, 2, 9))
    kept = language.keep_identified(odd, network)
    assert kept.columns == odd.columns and {0, 1, 2, 9}.isdisjoint(r.doc_id for r in kept.collect())
    assert language.train_language_model(empty) is None and language.identify_language(empty, None).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)).astype("f4")
    vectors[:400] = vectors[0]  # one vector repeated very often
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    broken = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None, *[1.0] * 15]), (2080, [float("inf")] * 16), (2100, []), (None, [1.0] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame([*rows, *broken], "vec_id long, embedding array<float>")).toPandas()
    assert set(found.query_id) == set(range(0, 1500, 20)) and set(found.groupby("query_id").size()) == {20}
    wide, hits = vectors.astype("f8"), 0
    for query, part in found.sort_values("rank").groupby("query_id"):
        scores = wide @ wide[query]
        assert np.allclose(part.score, scores[part.vec_id], rtol=1e-12)
        scores[query] = -np.inf
        hits += len(set(part.vec_id) & set(np.lexsort((np.arange(1500), -np.round(scores, 9)))[:20]))
    assert hits >= 0.9 * 20 * 75
    few = neighbours.nearest_neighbours(spark.createDataFrame(rows[400:423], "vec_id long, embedding array<float>"))
    assert Counter(r.query_id for r in few.collect()) == {400: 20, 420: 20}
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
    counts, lines = Counter(windows), [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    covered = {at for n, window in enumerate(windows) if counts[window] > 1 for at in (n, n + 1, n + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_match_plain_counting(spark, odd):
    extra = [(900 + n, t, *[None] * 10) for n, t in enumerate(["a b c a b c", "x x x x x", "l\nl\n\nl | #", "a b c d\x0bb c d e"])]
    docs = odd.where("doc_id is not null").union(spark.createDataFrame(extra, SCHEMA))
    text_of = {row[0]: row[1] for row in [*odd_rows(), *extra]}
    for row in quality.with_statistics(docs, "found").select("doc_id", "found.*").collect():
        assert tuple(row)[1:6] == statistics(text_of[row.doc_id] or ""), row.doc_id


def test_binomial_tail_is_exact():
    exact = sum(math.comb(40, k) * 0.1**k * 0.9 ** (40 - k) for k in range(4))
    assert quality.binomial_tail(3, 40, 0.1) == pytest.approx(exact, rel=1e-12)


def test_certified_rules_reject_bad_and_keep_good(spark, odd, empty):
    rows = [(n, prose(n, 80) + (" ###" * 60 if n % 10 == 0 else ""), "en") for n in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    judged = quality.judge_quality(staged(quality.with_statistics(docs, "m"), "m"), labels, "m").where("not base_failed").collect()
    good, bad = [r for r in judged if r.doc_id % 10], [r for r in judged if not r.doc_id % 10]
    assert sum(r.kept for r in good) >= 0.98 * len(good) and bad and not any(r.kept for r in bad)
    few = quality.judge_quality(staged(quality.with_statistics(odd, "m"), "m"), labels.limit(0), "m")
    assert few.count() == odd.count() and few.where("kept = base_failed").count() == 0
    assert quality.judge_quality(staged(quality.with_statistics(empty, "m"), "m"), labels, "m").count() == 0


def test_languages_with_few_labels_are_judged_too(spark):
    langs = ["en"] * 12 + ["de"] * 7 + ["fr"]
    rows = [(n, prose(n, 80) + (" ###" * 60 if n % 11 == 0 else ""), langs[n % 20]) for n in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 11 != 0).cast("int").alias("quality"))
    judged = quality.judge_quality(staged(quality.with_statistics(docs, "m"), "m"), labels, "m").where("not base_failed").collect()
    bad = [r for r in judged if r.doc_id % 11 == 0]
    assert {r.lang for r in bad} == {"en", "de", "fr"} and not any(r.kept for r in bad)
    assert sum(r.kept for r in judged) >= 0.98 * (len(judged) - len(bad))


def test_toxicity_is_learnt_from_documents_and_located(spark, odd, empty):
    rows = [(n, prose(n, 60) + (". You blithering nitwit. " if n % 5 == 0 else ". ") + prose(n + 9999, 60), int(n % 5 == 0)) for n in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")  # the insult is made up for the test
    model = toxicity.train_toxicity(docs.where("doc_id < 500"))
    held = docs.where("doc_id >= 500")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(held, model).collect()}
    assert all((scores[n] >= 0.5) == bool(toxic) for n, _, toxic in rows[500:])
    found = toxicity.offending_sentences(held, model).collect()
    assert {r.doc_id for r in found} == {n for n, _, toxic in rows[500:] if toxic} and len(found) == 60
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    harmless = next(text for n, text, toxic in rows[500:] if not toxic)
    assert model.score(harmless.encode() * 1000) < 0.5 and model.score(". ".join(text for _, text, toxic in rows if not toxic).encode()) < 0.5
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity(docs.limit(0))).count() == 0


def test_raking_meets_all_targets(spark):
    rng = random.Random(1)
    cells = spark.createDataFrame([(s, lang, t, rng.uniform(1, 50), 1e-3) for s in "abc" for lang in "xy" for t in "pq"], "s string, l string, t string, n double, rate double")
    targets = {"s": {"a": 0.2, "b": 0.3, "c": 0.5}, "l": {"x": 0.6, "y": 0.4}, "t": {"p": 0.1, "q": 0.9}}
    goals = {name: spark.createDataFrame(list(target.items()), f"{name} string, goal double") for name, target in targets.items()}
    weights = mixing.rake(cells, goals, close=1e-6).withColumn("weight", F.col("n") * F.col("rate")).toPandas()
    for name, target in targets.items():
        assert weights.groupby(name).weight.sum().to_dict() == pytest.approx(target, abs=1e-6)


def test_every_one_of_many_named_sources_is_sampled(spark):
    rows = [(n, "x" * 400, ["en", "de"][n % 2], f"s{n % 600}") for n in range(24_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.sample_mixture(docs, targets={"source": {f"s{n}": 1.0 + (n < 10) for n in range(600)}}, share=0.4).toPandas()
    held = (mixed.tokens * mixed.probability).groupby(mixed.source).sum()
    assert len(held) == 600 and held.max() / held.min() == pytest.approx(2, rel=5e-3)
    assert set(mixed[mixed.kept].source) == set(mixed.source)


def test_sampled_mixture_meets_its_targets(spark, odd, empty):
    rows = [(n, "x" * 400, "en" if n % 4 else "de", "web" if n % 3 else "books") for n in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.sample_mixture(docs, F.lit("any"), {"lang": {"en": 0.5, "de": 0.5}, "source": {"web": 0.5, "books": 0.5}})
    kept = mixed.where("kept").toPandas()
    assert abs((kept.lang == "en").mean() - 0.5) < 0.02 and abs((kept.source == "web").mean() - 0.5) < 0.02
    assert mixing.sample_mixture(odd).count() == odd.count()
    assert mixing.sample_mixture(empty).count() == 0


def test_a_rare_source_does_not_shrink_the_sample(spark):
    rows = [(n, "x" * 400, "en", "rare" if n == 0 else f"s{n % 4}") for n in range(8000)]
    mixed = mixing.sample_mixture(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), share=0.8).toPandas()
    assert mixed[mixed.source == "rare"].kept.all() and abs(mixed.kept.mean() - 0.8) < 0.02
    assert abs((mixed.tokens * mixed.probability).sum() / mixed.tokens.sum() - 0.8) < 1e-6


def test_fingerprint_bits_are_majorities():
    text = prose(8, 50) + " ÉTÉ"
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[n:n + 4]).encode(), 42) for n in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert near_duplicates.simhash(text.encode(), 4) % (1 << 64) == expected
    assert near_duplicates.simhash(b" \n", 4) == 0 and near_duplicates.simhash(b"One two", 4) % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)


@pytest.mark.parametrize("shard_rows", [50_000, 40])
def test_links_connect_what_brute_force_connects(spark, shard_rows):
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for seed in list(prints)[:40]:  # chains and clusters around some of them
        for _ in range(12):
            seed ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(seed)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for n, a in enumerate(prints):
        for b in prints[:n]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 4:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), shard_rows=shard_rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == {p: top(p) for p in prints}


def test_one_of_each_group_of_copies_stays(odd, empty):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(odd.where("doc_id is not null")).collect()}
    assert groups[5] == groups[4] == 4 and groups[1] == groups[2] == 0 and groups[7] == 7
    kept = near_duplicates.drop_near_duplicates(odd)
    texts = Counter(r.text for r in kept.collect())
    assert kept.columns == odd.columns and texts[odd_rows()[4][1]] <= 1 and texts[odd_rows()[7][1]] == 1
    assert sum(texts[t] for t in (None, "", "   ")) == 1
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_licenses_are_found_where_they_stand(spark, odd, empty):
    texts = ["Under the MIT license, under the MIT License", "x CC BY-NC cc by nc", "This work is licensed under the GNU General Public License version 3",
             "the license of the river", None, "software: Permission is hereby granted free of charge to any person obtaining a copy of this software"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (8, 2, 0, 4, "mit")
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word) == (2, 1, 4)
    assert (rows[2].labels, rows[2].base_labels, rows[2].score) == ("gpl-3", "", 1.0)
    assert (rows[3].labels, rows[4].n_words, rows[4].first_word, rows[5].labels) == ("", 0, None, "mit")
    assert licenses.scan_licenses(odd).count() == odd.count() and licenses.scan_licenses(empty).count() == 0


def test_notices_are_found_across_lines_and_told_apart(spark):
    texts = {"# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that": "bsd",
             "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
             "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.": "gpl-3",
             "Released under the Apache License": "", "Licensed under CC BY 4.0": "",
             "This work is licensed under the GNU General Public License, version 2": "",
             "This work is licensed under the GNU Lesser General Public License, version 3": "",
             "Redistribution and use " + "of river water " * 40 + "in source and binary forms, with or without modification, are permitted": ""}
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(texts.values()))


def test_template_join_matches_comparing_every_block():
    rng = random.Random(9)
    letters = [c.encode() for c in "abcdefghijklmnop"]
    templates = {" ".join(w.decode() for w in rng.sample(letters, rng.randint(2, 9))): f"t{n}" for n in range(12)}
    for threshold in (0.5, 0.8, 1.0):
        index = licenses.TemplateIndex(templates, {w: rng.randint(0, 9) for w in letters}, threshold)
        for _ in range(300):
            block = set(rng.sample(letters, rng.randint(0, 14)))
            shares = {label: len(block & set(text.encode().split())) / len(text.split()) for text, label in templates.items()}
            assert index.matches(block) == {label: share for label, share in shares.items() if share >= threshold}


def test_digests_agree_with_zlib(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"abc"))).first()[0] == zlib.crc32(b"abc")
