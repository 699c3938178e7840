"""Weakly supervised quality rules.

Each rule looks at one measure of a text and votes to keep it, votes to reject
it, or abstains.  No rule decides alone.  Expectation-maximisation finds out
from all texts' votes how reliable each rule is, and every text gets the
probability that it is good.  Only the counts of the distinct vote patterns
leave the cluster, at most three to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chatpulse.llm import tables
from chatpulse.llm import text as tx

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals",
            "n_letters", "n_plain_words", "n_sentences")
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

# What makes each rule vote to reject a text, and what makes it vote to keep one.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "false"),
    "repetition": ("n_repeat_words > 0.2 * n_words", "false"),
    "copied lines": ("n_dup_lines > 0.3 * n_lines", "false"),
    "capitals": ("n_capitals > 0.3 * n_letters", "false"),
    "word lengths": ("word_chars NOT BETWEEN 3 * n_words AND 10 * n_words", "false"),
    "plain words": ("n_plain_words < 0.5 * n_words", "n_plain_words >= 0.7 * n_words AND n_symbols <= 0.02 * n_words"),
    "sentences": ("n_sentences < 0.3 * n_lines", "n_sentences >= 0.8 * n_lines AND n_repeat_words <= 0.05 * n_words "
                  "AND n_capitals <= 0.1 * n_letters AND n_symbols <= 0.02 * n_words"),
}
_SYMBOLS, _CAPITALS, _STOPS = (np.isin(np.arange(256), list(x)) for x in (b"#*$%&|<>", bytes(range(65, 91)), b".!?"))
_LETTERS = _CAPITALS | np.isin(np.arange(256), range(97, 123)) | (np.arange(256) >= 128)


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text; a null text counts as empty.

    A word is what stands between white space.  A line counts if it has a word,
    and is a duplicate if an earlier line of the text equals it.  Repeated words
    are those inside three-word windows found twice or more in the text.
    """
    data, offsets = tx.flat(column)
    found = [_measure(part, bounds) for _, _, part, bounds in tx.pieces(data, offsets)]
    return {name: np.concatenate([np.zeros(0, np.int64), *(x[name] for x in found)]) for name in MEASURES}


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    starts, ends, firsts = tx.words(data, offsets)
    texts = tx.owner(firsts)
    n = len(offsets) - 1
    rolling = tx.Rolling(data)
    words = rolling.ranges(starts, ends)
    # The text's number goes into the hash, so that equal windows of different texts differ.
    windows, of = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(words) > 2:
        whole = np.flatnonzero(texts[:-2] == texts[2:])
        windows, of = tx.shingles(words, firsts, 3)[0][:len(whole)], texts[whole]
    twice = np.zeros(len(words) + 3, np.int64)
    if len(windows):
        again = whole[_occurs(windows, of) > 1]
        np.add.at(twice, again, 1)
        np.add.at(twice, again + 3, -1)
    repeated = np.cumsum(twice)[:len(words)] > 0

    low, high = tx.spans(data != 10, offsets)
    has_word = np.searchsorted(starts, high) > np.searchsorted(starts, low)
    low, high = low[has_word], high[has_word]
    line_text = np.searchsorted(offsets, low, "right") - 1
    copies = np.zeros(n, np.int64)
    last = np.zeros(len(low), bool)
    if len(low):
        lines = tx.mix(rolling.ranges(low, high) + line_text.astype(np.uint64))
        unique = np.unique(lines, return_index=True)[1]
        copies = np.bincount(line_text, minlength=n) - np.bincount(line_text[unique], minlength=n)
        last = _STOPS[data[ends[np.searchsorted(starts, high) - 1] - 1]]
    letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])
    return {
        "n_words": np.diff(firsts), "word_chars": per_text(~tx.WHITE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOLS[data]), "n_lines": np.bincount(line_text, minlength=n), "n_dup_lines": copies,
        "n_repeat_words": np.bincount(texts[repeated], minlength=n), "n_capitals": per_text(_CAPITALS[data]),
        "n_letters": per_text(_LETTERS[data] & ((data & 0xC0) != 0x80)),
        "n_plain_words": np.bincount(texts[letters[ends] - letters[starts] >= ends - starts - 1], minlength=n),
        "n_sentences": np.bincount(line_text[last], minlength=n)}


def _occurs(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How often each hash occurs within its text."""
    _, place, count = np.unique(tx.mix(hashes + texts.astype(np.uint64)), return_inverse=True, return_counts=True)
    return count[place]


def with_measures(docs: DataFrame, columns: tuple[str, ...], text: str = "text") -> DataFrame:
    """``columns`` of each row and its text's measures; other columns are not read."""
    schema = T.StructType([*[docs.schema[c] for c in columns], *[T.StructField(m, T.LongType()) for m in MEASURES]])
    arrow = to_arrow_schema(schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from tx.table(arrow, **{c: batch[c] for c in columns}, **measures(batch[text])).to_batches()

    return docs.select(*dict.fromkeys([*columns, text])).mapInArrow(add, schema)


def votes() -> list[Column]:
    """Each rule's vote: 1 to keep, -1 to reject, 0 to abstain."""
    return [F.when(F.expr(reject), -1).when(F.expr(keep), 1).otherwise(0) for reject, keep in RULES.values()]


def base_failed() -> Column:
    """Texts that no vote can save: too short, or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def learn(patterns: list[tuple[tuple[int, ...], int]], turns: int = 200) -> list[float]:
    """The weight of each rule's vote: the log odds that it is right.

    ``patterns`` are vote patterns with their counts.  Rules are taken to err
    independently, and to be right more often than not: each starts with four
    right votes of five.  Good and bad texts count as equally likely beforehand, so
    that a text on which most rules are silent is judged by the votes it has.
    """
    if not patterns:
        return [0.0] * len(RULES)
    seen = np.array([p for p, _ in patterns])
    count = np.array([n for _, n in patterns], float)
    weights = np.full(seen.shape[1], math.log(4))
    for _ in range(turns):
        good = 1 / (1 + np.exp(-np.clip(seen @ weights, -500, 500)))
        right = count @ np.where(seen > 0, good[:, None], np.where(seen < 0, 1 - good[:, None], 0))
        accuracy = np.maximum(0.5, (right + 4) / (count @ np.abs(seen) + 5))
        before, weights = weights, np.log(accuracy / (1 - accuracy))
        if np.abs(weights - before).max() < 1e-9:
            break
    return weights.tolist()


def fit(measured: DataFrame) -> Column:
    """The probability that a text is good, as a column over its measures, learnt from all rows."""
    counts = measured.groupBy(*[v.alias(f"v{j}") for j, v in enumerate(votes())]).count().collect()
    weights = learn(sorted((tuple(r[:-1]), r[-1]) for r in counts))
    return 1 / (1 + F.exp(-reduce(Column.__add__, [v * w for v, w in zip(votes(), weights, strict=True)], F.lit(0.0))))


def judge(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``columns`` with the measures, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    A null or empty text has no words and fails.  Rows that occur twice count
    twice.  Texts are read twice: once to learn, once to judge.
    """
    chance = fit(with_measures(docs, (), text))
    return with_measures(docs, columns, text).withColumns({"base_failed": base_failed(), "quality": chance}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(tables.read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
