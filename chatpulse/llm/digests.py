"""Similarity digests from a text's improbable features.

Every 64-byte window has an entropy.  How often each entropy level occurs in
the collection ranks the windows: the rarer the level, the more a window says
about its text.  Windows that stay the rarest of their surroundings for long
enough become features.  A text with few of them, as every short one, has all its
8-byte windows as features too.  They go into a chain of Bloom filters, which is
the text's fingerprint.  Two fingerprints are as alike as their filters overlap
beyond what chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chatpulse.llm import text as tx

WINDOW = 64
LEVELS = 1001
LEAST_WINS = 16
LEAST_FEATURES, SHORT_WINDOW = 4, 8
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5

_N = np.arange(WINDOW + 2)
_WEIGHT = np.rint(2**16 * _N * np.log2(np.maximum(_N, 1))).astype(np.int64)
_STEP = np.diff(_WEIGHT)


def entropies(data: np.ndarray) -> np.ndarray:
    """The entropy of the window from each byte on, in levels from 0 to 1000."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    # How often each byte stands in the 63 places before it, and in those after it.
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = (data[k:] == data[:-k]).view(np.uint8)
        before[k:] += same
        after[:-k] += same
    change = _STEP[before]
    change[WINDOW:] -= _STEP[after[:-WINDOW]]
    sums = np.cumsum(change)[WINDOW - 1:]
    return ((6 - sums / (WINDOW * 2**16)) * ((LEVELS - 1) / 6)).astype(np.int64).clip(0, LEVELS - 1)


def _same_text(offsets: np.ndarray, size: int, n: int) -> np.ndarray:
    """For each of ``n`` places, whether the next ``size`` bytes belong to one text."""
    left = np.repeat(offsets[1:], np.diff(offsets))[:n]
    return np.arange(n) + size <= left


def learn_rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The rank of every entropy level, the rarest first, over all windows of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, _, data, offsets in tx.pieces(*tx.flat(batch[text])):
                levels = entropies(data)
                total += np.bincount(levels[_same_text(offsets, WINDOW, len(levels))], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "n"])

    rows = docs.select(text).mapInArrow(count, "level long, n long").groupBy("level").sum("n").collect()
    counts = np.zeros(LEVELS, np.int64)
    for level, n in rows:
        counts[level] = n
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable")


def fingerprints(column: pa.Array, rarity: np.ndarray) -> list[np.ndarray]:
    """For each text its Bloom filters, one row of bits each.

    A text shorter than ``SHORT_WINDOW`` is its own only feature; an empty or
    null text has no filters.
    """
    out: list[np.ndarray] = []
    for _, _, data, offsets in tx.pieces(*tx.flat(column)):
        n = len(offsets) - 1
        rolling = tx.Rolling(data)
        places = np.zeros(0, np.int64)
        levels = entropies(data)
        if len(levels) >= WINDOW:
            least = (rarity[levels] << 40) | np.arange(len(levels))
            wide = 1
            while wide < WINDOW:
                least = np.minimum(least[:-wide], least[wide:])
                wide *= 2
            winners = least[_same_text(offsets, 2 * WINDOW - 1, len(least))] & ((1 << 40) - 1)
            places, wins = np.unique(winners, return_counts=True)
            places = places[wins >= LEAST_WINS]
        texts = np.searchsorted(offsets, places, "right") - 1
        features = rolling.ranges(places, places + WINDOW)
        few = np.repeat(np.bincount(texts, minlength=n) < LEAST_FEATURES, np.diff(offsets))
        inside = _same_text(offsets, SHORT_WINDOW, max(0, len(data) - SHORT_WINDOW + 1))
        starts = np.flatnonzero(few[:len(inside)] & inside)
        texts = np.concatenate([texts, np.searchsorted(offsets, starts, "right") - 1])
        features = np.concatenate([features, rolling.ranges(starts, starts + SHORT_WINDOW)])
        bare = np.setdiff1d(np.flatnonzero(np.diff(offsets) > 0), texts)
        texts = np.concatenate([texts, bare])
        features = np.concatenate([features, rolling.ranges(offsets[bare], offsets[bare + 1])])
        # A feature counts once in a text, where it stands first.
        _, first = np.unique(tx.mix(features + texts.astype(np.uint64)), return_index=True)
        first.sort()
        texts, features = texts[first], features[first]
        order = np.argsort(texts, kind="stable")
        texts, features = texts[order], features[order]
        counts = np.bincount(texts, minlength=n)
        filters = -(-counts // FILTER_FEATURES)
        ends = np.cumsum(filters)
        row = (ends - filters)[texts] + (np.arange(len(texts)) - (np.cumsum(counts) - counts)[texts]) // FILTER_FEATURES
        bits = np.zeros((int(ends[-1]), FILTER_BITS), bool)
        for k in range(FEATURE_BITS):
            bits[row, ((features >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
        out += np.split(bits, ends[:-1])
    return out


def write(filters: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(np.packbits(filters).tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    return np.unpackbits(np.frombuffer(base64.b64decode(fingerprint), np.uint8)).reshape(-1, FILTER_BITS).astype(bool)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """How alike two fingerprints are, from 0 to 1; two empty ones are equal.

    Each filter of the shorter chain is held against its best match.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if len(one) > len(other):
        one, other = other, one
    x, y = one.astype(np.float32), other.astype(np.float32)
    ones, others = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
    chance = ones * others / FILTER_BITS
    most = np.minimum(ones, others)
    overlap = (x @ y.T - chance) / np.maximum(most - chance, 1e-6)
    return float(np.average(overlap.clip(0, 1).max(axis=1), weights=ones[:, 0]))


def with_fingerprints(docs: DataFrame, rarity: np.ndarray, columns: tuple[str, ...], texts: dict[str, str],
                      compare: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``columns`` with a fingerprint for each text column and likenesses between text columns.

    ``texts`` maps new columns to text columns, ``compare`` new columns to pairs
    of text columns.  Equal texts have equal fingerprints.  Columns not named
    are not read.
    """
    compare = compare or {}
    schema = T.StructType([*[docs.schema[c] for c in columns], *[T.StructField(c, T.StringType()) for c in texts],
                           *[T.StructField(c, T.DoubleType()) for c in compare]])
    arrow = to_arrow_schema(schema)
    needed = dict.fromkeys([*texts.values(), *[c for pair in compare.values() for c in pair]])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                found = {c: fingerprints(batch[c], rarity) for c in needed}
                values = {name: [write(x) for x in found[c]] for name, c in texts.items()}
                for name, (a, b) in compare.items():
                    values[name] = [likeness(x, y) for x, y in zip(found[a], found[b], strict=True)]
                yield from tx.table(arrow, **{c: batch[c] for c in columns}, **values).to_batches()

    return docs.select(*dict.fromkeys([*columns, *needed])).mapInArrow(add, schema)
