"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from chatpulse.llm.components import components
from chatpulse.llm.ngram_join import link_components


def shingles(text: str | None) -> set[tuple[str, ...]]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs: list[tuple[int, str | None]]) -> set[tuple[int, int, int]]:
    sets = [shingles(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return {(doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(docs)}


def made_up_documents() -> list[tuple[int, str | None]]:
    """Random words; families of edited copies, chains of edits and one passage in many texts."""
    rng = random.Random(3)

    def prose(n: int) -> list[str]:
        return [rng.choice("ab cé DE fgh Ij klm no p qr ß tu v".split()) + str(rng.randint(0, 40)) for _ in range(n)]

    passage = prose(45)
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one two three", "a b c d e", "a b c d e f"]
    for size in (6, 12, 40, 90, 200):
        base = prose(size)
        texts += [" ".join(base), "\n".join(base).upper()]
        chain = list(base)
        for k in range(14):
            copy = list(base)
            for _ in range(1 + k % 5):
                copy[rng.randrange(size)] = f"edit{rng.random()}"
            texts.append("  ".join(copy))
            chain[rng.randrange(size)] = f"step{k}"
            texts.append(" ".join(chain))
    for n in (0, 3, 8, 10, 12, 15, 60):
        texts += [" ".join(passage + prose(n)) for _ in range(5)]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_equals_all_pairs(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, set_id string, n long")
    for block_bytes in (1 << 12, 1 << 22):
        rows = link_components(df, block_bytes=block_bytes).collect()
        assert len(rows) == len(docs)
        assert {tuple(r) for r in rows} == brute_force(docs)


def test_odd_rows_and_empty_table(spark):
    rows = [(None, "a b c d e f g"), (7, "a b c d e f g"), (7, "a b c d e f g"), (None, None), (3, "")]
    found = link_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(None, 3, 7), (7, 3, 7), (7, 3, 7), (None, 0, None), (3, 0, 3)], key=repr)
    assert link_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_long_paths(spark):
    path = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    rows = components(spark.createDataFrame(path, "a long, b long")).collect()
    assert {tuple(r) for r in rows} == {(i, 0) for i in range(61)} | {(k, 100) for k in range(100, 140)}
    assert len(rows) == 101
