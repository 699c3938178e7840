"""Fill-in-the-middle texts against string slicing, and the exact way back."""

from __future__ import annotations

import hashlib
import os
import re

from hypothesis import given
from hypothesis import strategies as st

from chatpulse.llm.fill_middle import Piece, arrange, cut, digest, fill_in_middle, rearranged_documents, restored
from chatpulse.llm.tables import read


def plainly(doc_id, text):
    """What one document gives, by slicing its lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(h[k:k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(c in text for c in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


ODD = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc\nd", "ends\n", "has <S> in it", "<P", "é\n中\U0001f600\nz", "\r\n\r\n",
       "long line\n" * 300_000, "x" * 3_000_000, *["same\nrow\n"] * 3]


def test_odd_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([(i, t, "old", "kept") for i, t in enumerate(ODD)],
                               "doc_id long, text string, output string, lang string")
    rows = fill_in_middle(df, ("doc_id", "output", "lang")).collect()
    assert {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows} == {
        i: plainly(i, t) for i, t in enumerate(ODD)}
    assert all(r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest() and r.lang == "kept" for r in rows)
    assert fill_in_middle(df.limit(0)).collect() == []
    assert {r.form for r in fill_in_middle(df, percent=0).collect()} == {"plain"}
    nameless = df.withColumn("doc_id", df.doc_id * None)
    assert fill_in_middle(nameless).count() == len(ODD)


@given(st.binary(max_size=40), st.lists(st.integers(0, 40), max_size=5), st.integers(0, 40))
def test_cutting_keeps_the_bytes(text, places, first):
    whole = [Piece(memoryview(text), 0, len(text))]
    at = sorted(min(p, len(text)) for p in places)
    once = cut(whole, [min(first, len(text))])
    twice = cut(once, at)
    assert digest(twice) == digest(whole) and len(twice) == len(at) + 2


@given(st.text(st.characters(exclude_categories=["Cs"])), st.integers(0), st.integers(0), st.sampled_from(["psm", "spm"]))
def test_restored_pieces_are_the_document(text, a, b, form):
    raw = re.sub("<[PSM]>", "", text).encode()
    if re.search(b"<[PSM]>", raw):
        return
    parts = cut([Piece(memoryview(raw), 0, len(raw))], sorted((a % (len(raw) + 1), b % (len(raw) + 1))))
    output = b"".join(p.bytes() for p in arrange(parts, form))
    assert b"".join(p.bytes() for p in restored(output, form)) == raw


def test_all_documents_come_back(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    want = []
    for row in read(spark, folder, "documents").collect():
        *first, output = plainly(row.doc_id, row.text)
        want.append((row.doc_id, *first, *[hashlib.sha256(x.encode()).hexdigest() for x in (output, row.text or "")]))
    assert sorted(map(tuple, rearranged_documents(spark, folder).collect()), key=repr) == sorted(want, key=repr)
