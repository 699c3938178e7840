"""Importance resampling against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import pytest

from chatpulse.llm.importance import gains, histogram, resample, resampled_documents, with_buckets
from chatpulse.llm.tables import read


def runs(text, longest=1):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plainly(docs, target, longest=1, percent=10):
    """All rows' results, from lists of ``(doc_id, text)`` and of texts."""
    def bucket(run):
        return crc32(run.encode()) % 10_000
    source = Counter(bucket(r) for _, t in docs for r in runs(t, longest)[1])
    wanted = Counter(bucket(r) for t in target for r in runs(t, longest)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    out = []
    for doc_id, text in docs:
        n_words, own = runs(text, longest)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))
                for b in map(bucket, own)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((n_words, doc_id, len(own), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((i for i, r in enumerate(out) if r[0] >= 20), key=lambda i: (-out[i][4], out[i][1]))
    ranks = {i: place + 1 for place, i in enumerate(eligible[:len(eligible) * percent // 100])}
    return sorted(((*r[1:], ranks.get(i)) for i, r in enumerate(out)), key=repr)


@pytest.mark.parametrize("longest", [1, 3])
def test_odd_rows_and_clashing_columns(spark, longest):
    texts = [None, "", "  ", "One", "a-b_c d1 É中 x", "ab " * 400_000, *[f"tie {'same words ' * 12}"] * 30,
             *[f"word{i} Goal shot {'ball ' * i} end" for i in range(40)]]
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "old", "kept") for i, t in docs], "doc_id long, text string, rank string, lang string")
    target = ["a goal, a shot and a ball", None, "the ball is in the goal"]
    goals = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(df, goals, 50, ("doc_id", "rank"), longest=longest)
    assert sorted(map(tuple, got.collect()), key=repr) == plainly(docs, target, longest, 50)
    assert {r.lang for r in resample(df, goals, columns=("lang",)).collect()} == {"kept"}
    assert resample(df.limit(0), goals).collect() == []
    assert resample(df, goals.limit(0)).count() == len(texts)
    assert resample(df.withColumn("doc_id", df.doc_id * None), goals).count() == len(texts)


def test_gains_compare_shares():
    assert gains([5, 5], [5, 5]) == [0, 0]
    up, down = gains([50, 50], [90, 10])
    assert up > 0 > down


def test_buckets_count_every_run(spark):
    df = spark.createDataFrame([(1, "b A a"), (2, "a")], "doc_id long, text string")
    counts = histogram(with_buckets(df))
    assert counts[crc32(b"a") % 10_000] == 3 and sum(counts) == 4


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents_equal_the_plain_version(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = [(r.doc_id, r.text) for r in read(spark, folder, "documents").collect()]
    target = [r.text for r in read(spark, folder, "benchmark").collect()]
    assert sorted(map(tuple, resampled_documents(spark, folder).collect()), key=repr) == plainly(docs, target)
