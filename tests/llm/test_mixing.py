"""Target sizes against repeated resharing; samples against their targets."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from chatpulse.llm.mixing import mix, mixed_documents, targets


def reshare(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    fixed: dict[str | None, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        free = {s: weight[s] for s in names if s not in fixed}
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": int(10 ** rng.uniform(0, 5)) for i in range(3 + 4 * seed)} | {None: 50, "é": 0, "": 7}
    rows = targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    want = reshare(sizes)
    assert {r.source: r.target for r in rows} == pytest.approx(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_taken_words_come_near_the_targets(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    from chatpulse.llm.tables import read
    docs = read(spark, path, "documents")
    rows = mix(docs, columns=("doc_id", "source")).collect()
    assert len(rows) == docs.count()
    taken, longest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
        longest[r.source] = max(longest[r.source], r["size"])
    for r in rows:
        assert abs(taken[r.source] - r.target) <= longest[r.source]
    again = {(r.doc_id, r.taken) for r in mixed_documents(spark, path).collect()}
    assert again == {(r.doc_id, r.copies * r["size"]) for r in rows}


def test_odd_rows_and_empty_table(spark):
    schema = "doc_id long, text string, source string, size string"
    rows = [(1, None, None, "x"), (1, "", "a", "x"), (None, "a b c", "a", "x"), (2, "b c", None, None)]
    found = mix(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 4 and sum(r["size"] for r in found) == 5
    assert mix(spark.createDataFrame([], schema)).collect() == []


def test_targets_of_equal_sources(spark):
    sizes = {f"s{i}": 100 for i in range(12)}
    rows = targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(reshare(sizes))


def test_the_draw_keeps_each_documents_own_odds(spark):
    """90 sources hold the same texts under other ids; a document's share of draws is its intended odds.

    Single texts are small beside the target, so few are left out for overshooting.
    """
    sizes = [3] * 400 + [20] * 300 + [100] * 120 + [300] * 60
    docs = spark.createDataFrame([(i, "w " * n) for i, n in enumerate(sizes)], "i long, text string").crossJoin(
        spark.range(90)).selectExpr("id * 1000 + i AS doc_id", "text", "lpad(id, 3, '0') AS source")
    found = mix(docs, ("doc_id",)).collect()
    for third in range(3):
        own = [r for r in found if r.doc_id // 1000 % 3 == third]
        ratio = own[0].target / sum(sizes)
        rest = (ratio - int(ratio)) * sum(sizes)
        low, high = 0.0, 1.0
        for _ in range(60):
            level = (low + high) / 2
            full = sum(n * min(1, level * n.bit_length()) for n in sizes) >= rest
            low, high = (low, level) if full else (level, high)
        for n in set(sizes):
            drawn = [r.copies - int(ratio) for r in own if r["size"] == n]
            assert abs(sum(drawn) / len(drawn) - min(1, high * n.bit_length()) * (rest > 0)) < 0.04, (third, n)


def test_a_text_that_overshoots_makes_room_for_others(spark):
    rows = [(i, "w " * (20_000 if i % 500 == 0 else 10), "ab"[i % 2]) for i in range(4000)]
    found = mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), ("doc_id", "source")).collect()
    taken = defaultdict(int)
    for r in found:
        taken[r.source, r.target] += r.copies * r["size"]
    assert all(0 <= target - words <= 20 for (_, target), words in taken.items()), taken
