"""Ids from the table of marked words against the library's own ids of whole texts."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chatpulse.llm.sentence_pieces import MARK, MarkedWords, decode_ids, default_model, encode_texts, encoded_documents
from chatpulse.llm.tables import read

ODD = [None, "", " ", "  ", "a ", " a", "a  b   c", f"{MARK}", f"a{MARK} b", "\t\n x", "\0", "<s> </s> <0x41>",
       "\U0001f600 �　b", "é  z", "word " * 3000, "x" * 5000, "tie tie tie", "tie tie tie"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


@pytest.fixture(scope="module")
def words():
    with open(default_model(), "rb") as file:
        return MarkedWords(file.read(), most=50)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(f" {MARK}ab\t\n.é中\U0001f600Th") | st.characters(exclude_categories=["Cs"])))
def test_ids_equal_those_of_the_whole_text(library, words, text):
    assert [list(memoryview(ids).cast("i")) for ids in words.encode([text, "a b", text])] == [
        library.encode(t) for t in (text, "a b", text)]


def test_texts_longer_than_a_block(library, words):
    text = "ab  cd e" * 200_000 + " " * 1_200_000 + "end"
    assert list(memoryview(words.encode([text])[0]).cast("i")) == library.encode(text)


def test_odd_rows_and_clashing_columns(spark, library):
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)], "doc_id long, text string, decoded string")
    rows = encode_texts(df, default_model(), ("doc_id", "text", "decoded"))
    assert {r.doc_id: r.ids for r in rows.collect()} == {i: library.encode(t or "") for i, t in enumerate(ODD)}
    back = decode_ids(rows, default_model()).collect()
    assert {r.doc_id: r.decoded for r in back} == {i: (t or "").replace(MARK, " ") for i, t in enumerate(ODD)}
    assert decode_ids(encode_texts(df.limit(0), default_model()), default_model()).collect() == []


def test_documents_equal_the_library(spark, library):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    want = {}
    for row in read(spark, folder, "documents").collect():
        ids = library.encode(row.text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        want.setdefault(row.doc_id, []).append((len(ids), *digests))
    got = {}
    for row in encoded_documents(spark, folder).collect():
        got.setdefault(row.doc_id, []).append(tuple(row)[1:])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
