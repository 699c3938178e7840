"""Finding licence notices in texts with a positional index of rare words.

A notice is a run of words with mandatory phrases in it, which name the licence
and its version.  The index holds the places of the notices' rare words: those of
the highest inverse document frequency, down to the level at which every notice
still has one in its mandatory phrases.  A text's words of that rarity are looked
up.  Where all of a notice's rare mandatory words stand at the distances that the
notice gives them, the mandatory phrases are compared word for word.  So no notice
with its mandatory phrases in place is missed, and a licence's version is told
apart from the others.  The share of the whole notice that matches, weighted by
rarity, is the finding's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chatpulse.llm import tables
from chatpulse.llm import text as tx

# Label and notice, with the mandatory phrases in brackets.  A label without a version stands for all versions.
NOTICES = (
    ("afl-3.0", "licensed under the [academic free license version 3 0]"),
    ("agpl", "under the terms of the gnu [affero general public license]"),
    ("agpl-3.0", "licensed under the gnu [affero general public license version 3]"),
    ("agpl-3.0", "licensed under the gnu [affero general public license v3]"),
    ("agpl-3.0", "under the terms of the gnu [affero general public license as published by] the free software foundation "
     "[either version 3] of the license"),
    ("apache-1.1", "the [apache software license version 1 1]"),
    ("apache-2.0", "licensed under the [apache license version 2 0]"),
    ("apache-2.0", "licensed under the [apache license 2 0]"),
    ("artistic-2.0", "licensed under the [artistic license 2 0]"),
    ("bsd", "redistribution and use in [source and binary forms] with or without modification are permitted provided that "
     "the following conditions are met"),
    ("bsd-2-clause", "licensed under the [bsd 2 clause] license"),
    ("bsd-3-clause", "licensed under the [bsd 3 clause] license"),
    ("bsd-3-clause", "[neither the name of] the copyright holder nor the names of its contributors may be used to endorse or "
     "promote products derived from this software"),
    ("bsl-1.0", "distributed under the [boost software license version 1 0]"),
    ("bsl-1.0", "[boost software license 1 0]"),
    ("cc-by", "this work is licensed under a [creative commons attribution] 4 0 international license"),
    ("cc-by-nc", "licensed under [cc by nc] 4 0"),
    ("cc-by-nc", "licensed under a [creative commons attribution noncommercial] 4 0 international license"),
    ("cc-by-nd", "licensed under [cc by nd] 4 0"),
    ("cc-by-sa", "licensed under [cc by sa] 4 0"),
    ("cc-by-sa", "licensed under a [creative commons attribution sharealike] 4 0 international license"),
    ("cc0-1.0", "released under [cc0 1 0] universal"),
    ("cddl-1.0", "the [common development and distribution license version 1 0]"),
    *((f"epl-{v}.0", notice.format(v=v)) for v in (1, 2) for notice in (
        "made available under the terms of the [eclipse public license v{v} 0]", "under the [eclipse public license v {v} 0]",
        "under the [eclipse public license {v} 0]", "under the [eclipse public license version {v} 0]")),
    ("eupl-1.2", "licensed under the [european union public licence] [v 1 2]"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu [general public license]"),
    *((f"gpl-{v}.0", notice.format(v=v)) for v in (2, 3) for notice in (
        "this work is licensed under the [gnu general public license version {v}]",
        "licensed under the [gnu general public license v{v}]",
        "under the terms of the [gnu general public license as published by] the free software foundation [either version {v}] "
        "of the license or at your option any later version")),
    ("isc", "licensed under the [isc license]"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose [with or without fee] is hereby granted"),
    ("lgpl", "under the terms of the gnu [lesser general public license]"),
    ("lgpl-2.1", "licensed under the gnu [lesser general public license version 2 1]"),
    ("lgpl-2.1", "under the terms of the gnu [lesser general public license as published by] the free software foundation "
     "[either version 2 1] of the license"),
    ("lgpl-3.0", "licensed under the gnu [lesser general public license version 3]"),
    ("lgpl-3.0", "under the terms of the gnu [lesser general public license as published by] the free software foundation "
     "[either version 3] of the license"),
    ("mit", "released under the [mit license]"),
    ("mit", "permission is hereby granted [free of charge to any person] obtaining a copy of this software and associated "
     "documentation files"),
    ("mpl", "subject to the terms of the [mozilla public license]"),
    *((f"mpl-{v[0]}.{v[2]}", notice.format(v=v)) for v in ("1 1", "2 0") for notice in (
        "this source code form is subject to the terms of the [mozilla public license v {v}]",
        "subject to the [mozilla public license version {v}]", "under the [mozilla public license {v}]")),
    ("ms-pl", "licensed under the [microsoft public license]"),
    ("ofl-1.1", "this font software is licensed under the [sil open font license version 1 1]"),
    ("postgresql", "released under the [postgresql license]"),
    ("unlicense", "this is free and unencumbered software [released into the public domain]"),
    ("wtfpl", "[do what the fuck you want to public license]"),
    ("zlib", "released under the [zlib license]"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be "
     "[held liable for any damages arising from the use of this software]"),
)
# Phrases that give their label wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _hashes(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return tx.Rolling(data).ranges(*tx.spans(_WORD[data], np.array([0, len(data)])))


class Index:
    """Where the rare words of the notices stand, and every notice's words, weights and mandatory phrases."""

    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.labels = [label for label, _ in notices]
        self.words = [_hashes(re.sub(r"[][]", "", notice)) for _, notice in notices]
        held = Counter(h for words in self.words for h in set(words.tolist()))
        rarity = {h: math.log(1 + len(notices) / n) for h, n in held.items()}
        self.weights = [np.array([rarity[h] for h in words.tolist()]) for words in self.words]
        self.mandatory = [np.array(_bracketed(notice)) for _, notice in notices]
        least = min(weights[places].max() for weights, places in zip(self.weights, self.mandatory, strict=True))
        postings = sorted((int(words[at]), n, int(at)) for n, (words, weights, places) in enumerate(zip(
            self.words, self.weights, self.mandatory, strict=True)) for at in places if weights[at] >= least)
        self.keys, self.notice, self.place = (np.array(x, t) for x, t in zip(
            zip(*postings, strict=True), (np.uint64, np.int64, np.int64), strict=True))
        self.needed = np.bincount(self.notice, minlength=len(notices))

    def find(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """The text, notice and score of every notice found in the words of some texts."""
        hits = np.flatnonzero(np.isin(words, self.keys))
        low, high = (np.searchsorted(self.keys, words[hits], side) for side in ("left", "right"))
        counts = high - low
        posting = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        # Notices may begin before a text does; the offset keeps their numbers positive.
        begin = np.repeat(hits, counts) - self.place[posting] + (1 << 20)
        starts, votes = np.unique(begin * len(self.words) + self.notice[posting], return_counts=True)
        begins, notices = np.divmod(starts, len(self.words))
        whole = votes == self.needed[notices]
        for begin, notice in zip((begins[whole] - (1 << 20)).tolist(), notices[whole].tolist(), strict=True):
            own, weights, places = self.words[notice], self.weights[notice], self.mandatory[notice] + begin
            text = int(np.searchsorted(firsts, places[0], "right")) - 1
            if places[0] < 0 or places[-1] >= firsts[text + 1] or (words[places] != own[places - begin]).any():
                continue
            a, b = max(begin, int(firsts[text])), min(begin + len(own), int(firsts[text + 1]))
            same = words[a:b] == own[a - begin:b - begin]
            yield text, notice, float(weights[a - begin:b - begin][same].sum() / weights.sum())


def _bracketed(notice: str) -> list[int]:
    """Places of a notice's words that stand in brackets."""
    places, inside = [], False
    for at, word in enumerate(notice.split()):
        inside |= word.startswith("[")
        places += [at] * inside
        inside &= not word.endswith("]")
    return places


@cache
def _index(notices: tuple[tuple[str, str], ...]) -> Index:
    return Index(notices)


def scan(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text: str = "text",
         notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``columns`` with the licence labels of each text and where fixed phrases stand.

    Words are runs of letters and digits, in lower case.  ``n_base`` counts the
    places of ``PHRASES``, ``first_word`` and ``last_word`` are the least and
    greatest of them, and ``base_labels`` their labels.  ``labels`` adds those of
    the notices found, with their versions; ``score`` is the best of their scores, and 1 for a fixed
    phrase.  A null or empty text has no words.  Columns not named are not read.
    """
    schema = T.StructType([*[docs.schema[c] for c in columns], *T.StructType.fromDDL(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for _, _, data, offsets in tx.pieces(*tx.flat(batch[text])) for row in _scan(data, offsets, notices)]
            found = dict(zip(arrow.names[len(columns):], zip(*rows, strict=True), strict=True)) if rows else {
                c: [] for c in arrow.names[len(columns):]}
            yield from tx.table(arrow, **{c: batch[c] for c in columns}, **found).to_batches()

    return docs.select(*dict.fromkeys([*columns, text])).mapInArrow(run, schema)


def _scan(data: np.ndarray, offsets: np.ndarray, notices: tuple) -> Iterator[tuple]:
    data = tx.LOWER[data]
    starts, ends = tx.spans(_WORD[data], offsets)
    words, firsts = tx.Rolling(data).ranges(starts, ends), np.searchsorted(starts, offsets)
    places: dict[int, list[int]] = {}
    base: dict[int, set[str]] = {}
    labels: dict[int, set[str]] = {}
    scores: dict[int, float] = {}
    for phrase, label in PHRASES.items():
        keys = _hashes(phrase)
        at = np.flatnonzero(words[:max(0, len(words) - len(keys) + 1)] == keys[0])
        for k, key in enumerate(keys[1:], 1):
            at = at[words[at + k] == key]
        for i, text in zip(at.tolist(), (np.searchsorted(firsts, at, "right") - 1).tolist(), strict=True):
            if i + len(keys) <= firsts[text + 1]:
                places.setdefault(text, []).append(i - int(firsts[text]))
                base.setdefault(text, set()).add(label)
                scores[text] = 1.0
    index = _index(notices)
    for text, notice, score in index.find(words, firsts):
        labels.setdefault(text, set()).add(index.labels[notice])
        scores[text] = max(score, scores.get(text, 0.0))
    for text, n in enumerate(np.diff(firsts).tolist()):
        own, fixed = places.get(text), base.get(text, set())
        yield (n, len(own or ()), min(own) if own else None, max(own) if own else None, ",".join(sorted(fixed)),
               ",".join(sorted(fixed | labels.get(text, set()))), min(1.0, scores.get(text, 0.0)))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan(tables.read(spark, data_dir, "documents"))
