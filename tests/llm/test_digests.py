"""Window entropies against their definition; fingerprints of equal, edited and unrelated texts."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa

from chatpulse.llm.digests import entropies, fingerprints, learn_rarity, likeness, read, with_fingerprints, write
from chatpulse.llm.tables import read as read_table


def test_entropies_equal_the_definition():
    data = np.frombuffer(b"abcabc" * 20 + b"z" * 90 + bytes(range(200)), np.uint8)
    for i, level in enumerate(entropies(data)):
        counts = Counter(data[i:i + 64].tolist()).values()
        assert abs(level - -sum(c / 64 * math.log2(c / 64) for c in counts) * 1000 / 6) <= 1.01


def test_edited_texts_stay_near(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").where("n_chars > 1500")
    rarity = learn_rarity(docs)
    texts = [r.text for r in docs.select("text").distinct().limit(80).collect()]
    edited = [t[:700] + "edit" + t[710:-50] for t in texts]
    own, near = fingerprints(pa.array(texts), rarity), fingerprints(pa.array(edited), rarity)
    assert min(likeness(a, b) for a, b in zip(own, near, strict=True)) > 0.6
    assert np.median([likeness(a, b) for a, b in zip(own, near[1:], strict=False)]) < 0.1
    again = fingerprints(pa.array(["x" * 100_000, None, *texts]), rarity)
    assert [write(x) for x in again[2:]] == [write(x) for x in own]
    assert (read(write(own[0])) == own[0]).all()


def test_short_edited_texts_stay_near(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents").where("n_chars > 1500")
    rarity = learn_rarity(docs)
    whole = [r.text for r in docs.select("text").distinct().limit(161).collect()]
    texts = [t[300:340 + i] for i, t in enumerate(whole)]
    edited = [t[:len(t) - len(t) // 3] + other[700:700 + len(t) // 3] for t, other in zip(texts, whole[1:], strict=False)]
    own, near = fingerprints(pa.array(texts), rarity), fingerprints(pa.array(edited), rarity)
    assert min(likeness(a, b) for a, b in zip(own, near, strict=False)) > 0.4
    assert np.median([likeness(a, b) for a, b in zip(own, near[1:], strict=False)]) < 0.1


def test_odd_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "ab", "x"), (4, "ab" * 5000, "x")],
                               "doc_id long, text string, fingerprint string")
    rarity = learn_rarity(df)
    rows = with_fingerprints(df, rarity, ("doc_id",), {"fingerprint": "text"}, {"same": ("text", "text")}).collect()
    assert [r.same for r in rows] == [1.0] * 4
    assert rows[0].fingerprint == rows[1].fingerprint == "" != rows[2].fingerprint
    assert with_fingerprints(df.limit(0), rarity, ("doc_id",), {"fingerprint": "text"}).collect() == []
