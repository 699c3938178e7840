"""Removing byte strings that occur more than once in a collection.

A byte goes when a string of ``min_bytes`` bytes covers it that also starts
anywhere else, in the same text or another.  Strings never cross texts.

A full suffix array would move every suffix of the collection.  Here each
string is represented by one sampled suffix, and what holds for the samples is
carried over to all strings around them:

1. Of all short grams inside a string, the one with the least hash is its
   anchor.  Equal strings have equal anchors at equal places.  All strings
   with one anchor form a stretch of text.
2. Anchors and stretches are counted over the whole collection.  Strings in a
   stretch that occurs twice are repeated.  If every occurrence of an anchor
   has the same stretch, nothing else is to be known.
3. Only where an anchor stands in different stretches, one copy of each
   stretch counts its strings one by one.

So copies cost one entry a block, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chatpulse.llm import exchange as ex
from chatpulse.llm import tables
from chatpulse.llm import text as tx

MIN_BYTES = 200
_PLACE = np.uint64((1 << 28) - 1)
_STRETCH = np.uint64(0x632BE59BD9B4E019)


def remove_repeats(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text: str = "text",
                   min_bytes: int = MIN_BYTES, whole_characters: bool = False,
                   block_bytes: int = ex.BLOCK_BYTES) -> DataFrame:
    """``columns`` of each row with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` holds the remaining bytes after one another; ``n_spans`` counts the
    runs removed.  With ``whole_characters`` a character goes as a whole, so
    that ``kept`` stays valid UTF-8.  A null text counts as empty and keeps
    nothing; texts shorter than ``min_bytes`` stay as they are.  Rows that occur
    twice repeat each other.  Other columns of ``docs`` are not read.
    """
    rows, n = ex.blocks(docs.select(*dict.fromkeys([*columns, text])), text, block_bytes)
    parts = ex.parts_for(n)
    by_block = rows.groupBy(ex.BLOCK)
    anchors = ex.answer(by_block.applyInArrow(
        ex.asking(lambda t: _Block(t, text, min_bytes).anchor_keys(), parts), ex.ASKED))

    def ask_strings(t: pa.Table, told: pa.Table) -> pa.Table:
        return ex.asking(lambda t: _Block(t, text, min_bytes).string_keys(told), parts)(t) if len(t) \
            else ex.ASKED_ARROW.empty_table()

    strings = ex.answer(by_block.cogroup(anchors.groupBy(ex.BLOCK)).applyInArrow(ask_strings, ex.ASKED))
    told = anchors.unionByName(strings.withColumn("part", F.col("part") + parts))
    schema = T.StructType([*[docs.schema[c] for c in columns], *T.StructType.fromDDL(
        "kept binary, n_bytes long, n_removed long, n_spans long").fields])
    arrow = to_arrow_schema(schema)

    def remove(t: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(t):
            return arrow.empty_table()
        late = pc.greater_equal(answers["part"], parts)
        found = _Block(t, text, min_bytes).removed(answers.filter(pc.invert(late)), answers.filter(late), whole_characters)
        return tx.table(arrow, **{c: t[c] for c in columns}, **found)

    return by_block.cogroup(told.groupBy(ex.BLOCK)).applyInArrow(remove, schema)


def _merged(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges in order, with those that overlap or touch joined."""
    if not len(first):
        return first, end
    order = np.argsort(first)
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], first[1:] > end[:-1]])
    return first[new], end[np.append(new[1:], True)]


class _Block:
    """The texts of one block with their anchors."""

    def __init__(self, rows: pa.Table, text: str, size: int):
        self.data, self.offsets = tx.flat(rows[text])
        self.size = size
        found = [self._anchors(data, offsets, self.offsets[first])
                 for first, _, data, offsets in tx.pieces(self.data, self.offsets)]
        # First and last string of each stretch, its anchor's key and its own.
        self.low, self.high, self.anchor, self.stretch = (np.concatenate(x) for x in zip(*found, strict=True))

    def _anchors(self, data: np.ndarray, offsets: np.ndarray, base: int):
        n_strings = len(data) - self.size + 1
        none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        if n_strings <= 0:
            return none
        gram = self.size * 2 // 5
        rolling = tx.Rolling(data)
        least = rolling.windows(gram)
        least &= ~_PLACE
        least |= np.arange(len(least), dtype=np.uint64)
        wide, width = 1, self.size - gram + 1
        while wide * 2 <= width:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        least = np.minimum(least[:n_strings], least[width - wide:width - wide + n_strings])
        inside = np.zeros(n_strings + 1, np.int8)
        long = np.flatnonzero(np.diff(offsets) >= self.size)
        inside[offsets[long]] += 1
        inside[offsets[long + 1] - self.size + 1] -= 1
        strings = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        if not len(strings):
            return none
        places = (least[strings] & _PLACE).astype(np.int64)
        new = np.concatenate([[True], places[1:] != places[:-1]])
        low, place = strings[new], places[new]
        high = strings[np.concatenate([new[1:], [True]])]
        stretch = tx.mix(rolling.ranges(low, high + self.size) + (place - low).astype(np.uint64) * _STRETCH)
        return low + base, high + base, rolling.ranges(place, place + gram), stretch

    def anchor_keys(self) -> tuple[np.ndarray, np.ndarray]:
        return ex.distinct(np.concatenate([self.anchor, self.stretch]))

    def _known(self, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which stretches are repeated, and which must count their strings."""
        keys, _ = self.anchor_keys()
        totals, first = ex.read_answer(told)
        anchor, stretch = np.searchsorted(keys, self.anchor), np.searchsorted(keys, self.stretch)
        mixed = totals[stretch] < totals[anchor]
        return totals[stretch] > 1, mixed & first[stretch]

    def _strings(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and keys of all strings in the marked stretches."""
        low, counts = self.low[which], (self.high - self.low + 1)[which]
        starts = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        keys = [np.zeros(0, np.uint64)]
        for first, end, data, _ in tx.pieces(self.data, self.offsets):
            a, b = np.searchsorted(starts, [self.offsets[first], self.offsets[end]])
            if b > a:
                own = starts[a:b] - self.offsets[first]
                keys.append(tx.Rolling(data).ranges(own, own + self.size))
        return starts, np.concatenate(keys)

    def string_keys(self, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.low):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        _, asking = self._known(told)
        # Copies of a stretch inside the block count once.
        once = np.zeros(len(asking), bool)
        once[np.unique(self.stretch, return_index=True)[1]] = True
        return ex.distinct(self._strings(asking & once)[1])

    def _whole_characters(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges, widened to the characters that they touch; a character has at most four bytes."""
        follows = np.append((self.data & 0xC0) == 0x80, False)
        for _ in range(3):
            first, end = first - follows[first], end + follows[end]
        return first, end

    def removed(self, told: pa.Table, told_strings: pa.Table, whole_characters: bool) -> dict:
        gone = np.zeros(len(self.data), bool)
        if len(self.low):
            repeated, asking = self._known(told)
            starts, keys = self._strings(asking & ~repeated)
            if len(starts):
                asked, _ = self.string_keys(told)
                starts = starts[ex.read_answer(told_strings)[0][np.searchsorted(asked, keys)] > 1]
            first, end = _merged(np.concatenate([self.low[repeated], starts]),
                                 np.concatenate([self.high[repeated], starts]) + self.size)
            if whole_characters:
                first, end = _merged(*self._whole_characters(first, end))
            edges = np.zeros(len(gone) + 1, np.int8)
            edges[first], edges[end] = 1, -1
            gone = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
        firsts, ends = tx.spans(gone, self.offsets)
        sizes = np.diff(self.offsets)
        lost = np.bincount(np.searchsorted(self.offsets, firsts, "right") - 1, ends - firsts, len(sizes)).astype(np.int64)
        left = np.concatenate([[0], np.cumsum(sizes - lost)])
        kept = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
            None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(self.data[~gone])])
        return {"kept": kept.cast(pa.binary()), "n_bytes": sizes, "n_removed": lost,
                "n_spans": np.diff(np.searchsorted(firsts, self.offsets))}


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document after removing repeated strings of 200 bytes."""
    found = remove_repeats(tables.read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
