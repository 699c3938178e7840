"""Repeat removal against a search that looks at every string."""

from __future__ import annotations

import random
from collections import Counter

from chatpulse.llm.repeats import remove_repeats


def brute_force(texts: list[str | None], size: int) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        out.append((sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=False) if not g)))
    return out


def made_up_texts() -> list[str | None]:
    """Random letters with planted passages of many lengths, at texts' ends and overlapping."""
    rng = random.Random(5)

    def letters(n: int) -> str:
        return "".join(rng.choice("abcdeé ") for _ in range(n))

    long = letters(900)
    texts = [None, "", "short", letters(199), "a" * 450, long, long, long[:500] + letters(50) + long[500:]]
    for size in (150, 180, 199, 200, 201, 230, 320):
        passage = letters(size)
        texts += [letters(40) + passage + letters(60), passage + letters(80), letters(30) + passage]
    for _ in range(30):  # parts of one long text that share their middles but not their ends
        a, b = sorted(rng.sample(range(900), 2))
        texts.append(letters(rng.randint(0, 30)) + long[a:b] + letters(rng.randint(0, 30)))
    return texts


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "extra", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string, n_bytes long").repartition(3)
    for block_bytes in (1 << 12, 1 << 22):
        rows = remove_repeats(docs, block_bytes=block_bytes).orderBy("doc_id").collect()
        assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == brute_force(texts, 200)
        assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]


def test_whole_characters_stay_valid(spark):
    shared = "é" * 101
    docs = spark.createDataFrame([(1, "ab" + shared), (2, "xyz" + shared + "ü")], "doc_id long, text string")
    rows = remove_repeats(docs, whole_characters=True).orderBy("doc_id").collect()
    assert [bytes(r.kept).decode() for r in rows] == ["ab", "xyz"]  # ü starts with a repeated byte


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).collect() == []
