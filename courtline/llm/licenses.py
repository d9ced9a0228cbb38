"""License scans: phrases at their places, and text blocks that contain most of a license template.

The second part is an exact set-similarity join of all text blocks with the templates.  A
block is a window of about a template's length at any place, across line ends, and must hold
a phrase that tells the license from others.  Whole texts are compared first, as no window
holds more of a template than its text.  Template words are ordered by how many documents hold them, rarest first.  A
block that holds a share t of a template must hold one of its first
n - ceil(t n) + 1 words, so only those words are indexed (prefix filter); a block with too
few words (length filter) or whose first common word comes too late in the order
(positional filter) is dropped before its words are compared.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import map_batches, slices

# Phrases that name a license outright, and the notices (with common variants) that carry one.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version": "gpl-3",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer": "bsd",
}
# A block counts for a label only with one of these phrases in it.
TELLING = {
    "mit": ["mit license", "obtaining a copy of this software"],
    "apache-2": ["apache license version 2", "apache license 2"],
    "cc-by-nc": ["by nc", "attribution noncommercial"],
    "gpl-3": ["gnu general public license version 3", "gnu general public license v3",
              "gnu general public license as published by the free software foundation either version 3"],
    "bsd": ["redistribution and use in source and binary forms"],
}
FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
         "base_labels string, labels string, score double")

# Lower-cases A-Z; every other ASCII sign but digits and letters becomes a space.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


class TemplateIndex:
    """Finds the templates that a block of words contains to at least ``threshold``."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], threshold: float):
        self.templates, self.spans, self.prefixes = [], [], defaultdict(list)
        for text, label in templates.items():
            words = sorted(set(text.encode().translate(WORDS).split()), key=lambda w: (frequency.get(w, 0), w))
            if not words:
                continue
            least = max(1, math.ceil(threshold * len(words) - 1e-9))
            for place in range(len(words) - least + 1):
                self.prefixes[words[place]].append((len(self.templates), place))
            self.templates.append((words, least, label))
            self.spans.append(math.ceil(len(text.encode().translate(WORDS).split()) / threshold))

    def met(self, block: set[bytes]) -> dict[int, int]:
        """Number of each template that the block meets, and how many of its words the block holds."""
        first: dict[int, int] = {}
        for word in self.prefixes.keys() & block:
            for number, place in self.prefixes[word]:
                first[number] = min(place, first.get(number, place))
        found = {}
        for number, place in first.items():
            words, least, _ = self.templates[number]
            if len(block) < least or len(words) - place < least:
                continue
            held = sum(word in block for word in words[place:])
            if held >= least:
                found[number] = held
        return found

    def matches(self, block: set[bytes]) -> dict[str, float]:
        """Label and best containment of each template that the block meets."""
        found: dict[str, float] = {}
        for number, held in self.met(block).items():
            words, _, label = self.templates[number]
            found[label] = max(found.get(label, 0.0), held / len(words))
        return found

    def windows(self, words: list[bytes], telling: dict[str, dict[bytes, int]]) -> dict[str, float]:
        """Label and best containment of each template that some window of ``words`` meets.

        ``telling`` gives phrases and their word counts by label; a window must hold one of its label's.
        """
        found: dict[str, float] = {}
        for number in self.met(set(words)):
            wanted, least, label = self.templates[number]
            phrases = telling.get(label)
            ends = {start + size - 1: start for start, size in sorted(phrase_places(words, phrases), reverse=True)} if phrases else {}
            if phrases and not ends:
                continue
            held = most_held(words, set(wanted), self.spans[number], ends if phrases else None)
            if held >= least:
                found[label] = max(found.get(label, 0.0), held / len(wanted))
        return found


def most_held(words: list[bytes], wanted: set[bytes], span: int, ends: dict[int, int] | None) -> int:
    """The most distinct ``wanted`` words in a window of ``span`` words.

    With ``ends`` (last to first index of phrases) only windows with a whole phrase count.
    """
    counts, held, best, latest = Counter(), 0, 0, -1
    for at, word in enumerate(words):
        if word in wanted:
            counts[word] += 1
            held += counts[word] == 1
        if at >= span and (gone := words[at - span]) in wanted:
            counts[gone] -= 1
            held -= counts[gone] == 0
        if ends is not None:
            latest = max(latest, ends.get(at, -1))
        if held > best and (ends is None or latest > at - span and latest >= 0):
            best = held
    return best


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many texts each of ``words`` (a bounded set) stands."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        held = Counter()
        for part in slices(batch.column("text")):
            for text in part:
                held.update(words.intersection(text.translate(WORDS).split()))
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

    rows = map_batches(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(row["word"]): row["n"] for row in rows}


def phrase_places[T](words: list[bytes], phrases: dict[bytes, T]) -> list[tuple[int, T]]:
    """(index of the first word, label) of every place where a phrase's words stand in a row."""
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        at, index, last = joined.find(phrase), 0, 0
        while at >= 0:
            index += joined.count(b" ", last, at)
            found.append((index, label))
            last, at = at, joined.find(phrase, at + 1)
    return found


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  threshold: float = 0.8, telling: dict[str, list[str]] = TELLING) -> DataFrame:
    """License labels of every whole ``text``.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word`` are the
    smallest and largest word index among them (null without any).  ``labels`` adds those of
    ``templates`` that some block contains to ``threshold`` together with one of the label's
    ``telling`` phrases (labels without any need none); ``score`` is the best share
    contained, 1 where a phrase stands.  Labels are distinct, sorted and joined by commas, and
    an empty string without any.  A null text counts as empty; repeated rows are each scanned.
    """
    spaced = {b" " + b" ".join(phrase.encode().translate(WORDS).split()) + b" ": label for phrase, label in phrases.items()}
    vocabulary = {word for text in templates for word in text.encode().translate(WORDS).split()}
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary), threshold)
    marks = {label: {b" " + b" ".join(found) + b" ": len(found) for phrase in held if (found := phrase.encode().translate(WORDS).split())}
             for label, held in telling.items()}
    rare = {phrase: max(phrase.split(), key=len) for phrase in spaced}

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for part in slices(batch.column("text")):
            for text in part:
                plain = text.translate(WORDS)
                words = plain.split()
                likely = {phrase: label for phrase, label in spaced.items() if rare[phrase] in plain}
                places = phrase_places(words, likely) if likely else []
                met = {} if index.prefixes.keys().isdisjoint(words) else index.windows(words, marks)
                base, starts = {label for _, label in places}, [start for start, _ in places]
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | met.keys())), 1.0 if base else max(met.values(), default=0.0)))
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], ["doc_id", *names])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan, FOUND)
