"""Token pieces against the tokenizer itself; packing against its rules and its bound."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from chatpulse.llm.packing import best_fit, default_tokenizer, least_bins, pack_sequences, token_pieces
from chatpulse.llm.tables import read

# Made-up texts with signs, marks and control strings that a tokenizer treats in its own way.
ODD = [None, "", " \n", "it's THE end.", "a<|endoftext|>b <|EndOfText|>", "x.y,z!! don't'S", "áb é́ Σας ΑΣ", "ﬁ İ ǅ 12 3.4&&&",
       "a\x1cb　c d", "word " * 3000, "日本語 テキスト ...…..", "e.́ a(̈b)"]


def test_pieces_equal_the_tokenizer(spark):
    path = default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    docs = [r.text for r in read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "documents").take(300)] + ODD
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, ids string")
    found = defaultdict(dict)
    for r in token_pieces(df, path, with_ids=True, length=512).collect():
        found[r.doc_id][r.piece] = r
    for i, text in enumerate(docs):
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = [found[i][k] for k in range(len(found[i]))]
        assert b"".join(r.ids for r in pieces) == want.tobytes(), text
        assert [r.length for r in pieces[:-1]] == [512] * (len(pieces) - 1)
        assert all(r.ids_crc32 == crc32(r.ids) and r.start == 512 * r.piece for r in pieces)


def test_sequences_have_no_gaps_and_few_are_used(spark):
    rng = random.Random(1)
    sizes = [min(2048, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(5000)] + [2048] * 20 + [1] * 50
    df = spark.createDataFrame([(i, s, 7) for i, s in enumerate(sizes)], "doc_id long, length long, offset_of int")
    places = defaultdict(list)
    for r in pack_sequences(df).collect():
        places[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, places.values())) == len(sizes)
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        assert sum(n for _, n in own) <= 2048
    assert len(places) <= least_bins(np.array(sizes)) + 1
    assert pack_sequences(df.limit(0)).collect() == []


def test_bound_and_best_fit():
    assert least_bins(np.array([1025] * 7)) == 7
    assert least_bins(np.array([1024] * 7)) == 4
    assert least_bins(np.array([1500, 600, 548, 2048])) == 3
    bins, offsets = best_fit(np.array([1024, 1500, 548, 1024]))
    assert len(set(bins)) == 2 and sorted(offsets) == [0, 0, 1024, 1500]
