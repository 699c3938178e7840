"""Licence phrases against plain counting; notices with changed words and at texts' edges."""

from __future__ import annotations

import os
import random
import re

from chatpulse.llm.licenses import NOTICES, PHRASES, scan
from chatpulse.llm.tables import read

ODD = [None, "", "cc", "CC BY", "cc by cc-by\ncc\x7fby", "all rights", "reserved", "é cc byé", "general PUBLIC license general public license"]


def plain(text: str | None) -> tuple:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_plain_counting(spark):
    texts = [r.text for r in read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "documents").collect()] + ODD
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    for r in scan(df).collect():
        assert tuple(r)[1:6] == plain(texts[r.doc_id]), texts[r.doc_id]
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert scan(df.limit(0)).collect() == []


def test_notices_are_found_at_their_distances(spark):
    whole = [(label, f"Some text.\n{re.sub(r'[][]', '', notice).upper()}.") for label, notice in NOTICES]
    edge = [("apache-2.0", "apache license, version 2.0 and nothing else"), ("mit", "See: released under the MIT License")]
    none = [("", "the apache tribe has a version of the license"), ("", "mit dem license"), ("", "license mit the under released")]
    rows = [(i, label, text) for i, (label, text) in enumerate(whole + edge + none)]
    found = {r.doc_id: r for r in scan(spark.createDataFrame(rows, "doc_id long, label string, text string")).collect()}
    for i, label, text in rows:
        assert label in found[i].labels.split(","), (text, found[i])
        assert label or not found[i].labels


def test_the_mandatory_phrases_are_enough(spark):
    span = [(label, notice[notice.index("[") + 1:notice.rindex("]")]) for label, notice in NOTICES]
    rows = [(i, label, re.sub(r"[][]", "", words).title() + "\n\nOther words.") for i, (label, words) in enumerate(span)]
    rows += [(100, "mpl-2.0", "Licensed under the Mozilla Public License, version 2.0"), (101, "mit", "MIT License")]
    found = {r.doc_id: r for r in scan(spark.createDataFrame(rows, "doc_id long, label string, text string")).collect()}
    for i, label, text in rows:
        assert label in found[i].labels.split(",") and found[i].score > 0, (text, found[i])


def test_versions_and_kinds_are_told_apart(spark):
    gnu = ("it under the terms of the GNU {}General Public License as published by the Free Software Foundation, "
           "either version {} of the License, or")
    want = {
        "Mozilla Public License 1.1": "mpl,mpl-1.1",
        "Subject to the Mozilla Public License, Version 2.0": "mpl,mpl-2.0",
        gnu.format("", 2): "gpl,gpl-2.0",
        gnu.format("", 3): "gpl,gpl-3.0",
        gnu.format("Affero ", 3): "agpl,agpl-3.0,gpl",
        gnu.format("Lesser ", "2.1"): "gpl,lgpl,lgpl-2.1",
        "Boost Software License - Version 1.0 - August 17th, 2003": "bsl-1.0",
        "Eclipse Public License - v 2.0": "epl-2.0",
        "the zlib License": "zlib",
        "Mozilla Public Library, version 2.0, has a license": "",
    }
    rows = list(enumerate(want))
    found = {r.doc_id: r.labels for r in scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {text: found[i] for i, text in rows} == want


def test_labels_equal_a_plain_search_in_a_long_text(spark):
    """Every notice's mandatory words, at their distances, among many others."""
    rng = random.Random(5)
    bare = [(label, re.sub(r"[][]", "", notice).split()) for label, notice in NOTICES]
    vocabulary = sorted({w for _, words in bare for w in words})
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([0, 5, 4000]))
        for _, notice in rng.sample(bare, 3):
            kept = [w if rng.random() < 0.95 else "other" for w in notice]
            at = rng.randint(0, len(words))
            words[at:at] = kept
        texts.append(words)
    want = {}
    for i, words in enumerate(texts):
        labels = set(plain(" ".join(words))[4].split(",")) - {""}
        for (label, own), (_, notice) in zip(bare, NOTICES, strict=True):
            must, inside = [], False
            for at, word in enumerate(notice.split()):
                inside = inside or word[0] == "["
                must += [at] if inside else []
                inside = inside and word[-1] != "]"
            if any(all(words[b + at] == own[at] for at in must) for b in range(-must[0], len(words) - must[-1])):
                labels.add(label)
        want[i] = ",".join(sorted(labels))
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    assert {r.doc_id: r.labels for r in scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == want
