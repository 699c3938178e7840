"""Quality measures against plain counting; the verdicts against labelled documents."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from chatpulse.llm.quality import judge, learn
from chatpulse.llm.tables import read


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_counting(spark):
    folder = os.environ["TEST_DATA_DIR"]
    texts = [r.text for r in read(spark, os.path.join(folder, "odd"), "documents").collect()]
    texts += [None, "", " ", "a b", "a b c a b c", "a a a a", "x\n\nx\n x\nx\r\n", "#|é é\x0bé é é\n \n"]
    df = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for r in judge(df).collect():
        assert tuple(r[c] for c in names) == plain(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_verdicts_agree_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    judged = judge(read(spark, folder, "documents")).where("not base_failed").join(labels, "doc_id")
    counts = {(r.good, r.kept): r["count"] for r in judged.groupBy("good", "kept").count().collect()}
    assert counts[True, True] >= 0.99 * (counts[True, True] + counts.get((True, False), 0)), counts
    assert counts[False, False] >= 0.9 * (counts[False, False] + counts.get((False, True), 0)), counts


def test_learn_finds_the_unreliable_rule():
    # Made-up votes: the first two rules agree, the third says the opposite half of the time.
    patterns = [((1, 1, 1), 400), ((1, 1, -1), 400), ((-1, -1, 1), 100), ((-1, -1, -1), 100), ((0, 0, 0), 5)]
    weights = learn(patterns)
    assert weights[0] > 3 and weights[1] > 3 and weights[2] < 1


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string")).collect() == []
