"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence, and the pieces are
packed by best-fit decreasing, many partitions at once.  A lower bound from
dual-feasible functions certifies each partition: where its sequence count
equals the bound, nothing can be saved.  Partitions with a gap give up the
sequences they could not fill, exchange those pieces and pack them again.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chatpulse.llm import tables
from chatpulse.llm import text as tx
from chatpulse.session import materialized

LENGTH = 2048
END_ID = 0
GROUP_PIECES = 50_000
_CUTS = np.zeros(256, bool)
_CUTS[list(b".,!?;:#$%&*()")] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


class WordEncoder:
    """Token ids of whole texts from a tokenizer that never joins words across white space.

    Words repeat a lot, so each distinct word is encoded once and its ids are
    looked up after that.  ``max_words`` bounds the memory of that table; a full
    table starts anew.
    """

    def __init__(self, definition: str, max_words: int = 1 << 20):
        self.definition, self.max_words = definition, max_words
        self._clear()

    def __getstate__(self):
        return self.definition, self.max_words

    def __setstate__(self, state):
        self.__init__(*state)

    def _clear(self) -> None:
        self.places: dict[int, int] = {}
        self.first, self.size = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int64)
        self.ids, self.used = np.zeros(1 << 14, np.uint32), 0

    @cached_property
    def whole(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_str(self.definition)

    @cached_property
    def plain(self):
        """The same model for normalised words of letters only, many to a string."""
        from tokenizers import Tokenizer
        parts = json.loads(self.definition)
        level = parts["pre_tokenizer"]["pretokenizers"][-1]
        return Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": {
            "type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, level]}}))

    @cached_property
    def word_ends(self) -> np.ndarray:
        vocabulary = self.whole.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        return ends

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        out: list = [None] * len(words)
        simple, other = [], []
        for i, word in enumerate(words):
            low = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
            (simple if low.isalpha() and not re.search("[Σσς]", low) else other).append((i, low))
        groups = [simple[k:k + 500] for k in range(0, len(simple), 500)]
        for group, found in zip(groups, self.plain.encode_batch_fast(
                [" ".join(w for _, w in g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, np.uint32)
            for (i, _), own in zip(group, np.split(ids, np.flatnonzero(self.word_ends[ids])[:-1] + 1), strict=True):
                out[i] = own
        for (i, _), found in zip(other, self.whole.encode_batch_fast(
                [words[i] for i, _ in other], add_special_tokens=False), strict=True):
            out[i] = np.array(found.ids, np.uint32)
        return out

    def _learn(self, keys: list[int], words: list[str]) -> None:
        found = self._encode(words)
        sizes = np.array([len(x) for x in found], np.int64)
        n, total = len(self.places), int(sizes.sum())
        while n + len(found) > len(self.first):
            self.first, self.size = (np.concatenate([x, np.zeros_like(x)]) for x in (self.first, self.size))
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + total] = np.concatenate(found)
        self.first[n:n + len(found)] = self.used + np.cumsum(sizes) - sizes
        self.size[n:n + len(found)] = sizes
        self.used += total
        self.places.update(zip(keys, range(n, n + len(found)), strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after one another, each with an end id, and where each text's ids start."""
        found = []
        for first, _, part, bounds in tx.pieces(data, offsets):
            # The tokenizer always parts a letter from these signs.
            cuts = np.flatnonzero(_LETTERS[part[:-1]] & _CUTS[part[1:]]) + 1
            starts, ends = tx.spans(~tx.WHITE[part], bounds, cuts)
            found.append((starts + offsets[first], ends + offsets[first], tx.Rolling(part).ranges(starts, ends)))
        starts, ends, keys = (np.concatenate(x) for x in zip(*found, strict=True))
        distinct, sample, place = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.places) + len(distinct) > self.max_words:
            self._clear()
        wanted = distinct.tolist()
        new = [i for i, key in enumerate(wanted) if key not in self.places]
        if new:
            raw = data.tobytes()
            self._learn([wanted[i] for i in new], [raw[starts[s]:ends[s]].decode() for s in sample[new]])
        known = np.fromiter(map(self.places.__getitem__, wanted), np.int64, len(wanted))
        firsts = np.searchsorted(starts, offsets)
        ids_first = np.insert(self.first[known][place], firsts[1:], 0)
        sizes = np.insert(self.size[known][place], firsts[1:], 1)
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(ids_first - (ends - sizes), sizes) + np.arange(ends[-1])]
        closing = ends[firsts[1:] + np.arange(len(offsets) - 1)]
        ids[closing - 1] = END_ID
        return ids, np.concatenate([[0], closing])


def token_pieces(docs: DataFrame, tokenizer: str, columns: tuple[str, ...] = ("doc_id",), text: str = "text",
                 length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """``columns`` with ``piece``, ``start``, ``length`` and ``ids_crc32`` for each piece of each text.

    ``tokenizer`` is the path of a tokenizer file whose words end at white
    space.  A text's ids end with an end id, so an empty or null text has one.
    ``with_ids`` adds ``ids``, the piece's ids as little-endian 32-bit numbers.
    Columns not named are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(file.read()))
    extra = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    schema = T.StructType([*[docs.schema[c] for c in columns], *T.StructType.fromDDL(extra).fields])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tx.flat(batch[text])
            for first, end, part, bounds in tx.pieces(data, offsets, 1 << 20):
                ids, edges = encoder.value.encode(part, bounds)
                sizes = np.diff(edges)
                pieces = -(-sizes // length)
                row = np.repeat(np.arange(end - first), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                size = np.minimum(length, sizes[row] - start)
                raw = memoryview(ids.astype("<u4").tobytes())
                own = [raw[a:b] for a, b in zip(4 * (edges[row] + start), 4 * (edges[row] + start + size), strict=True)]
                taken = batch.slice(first, end - first).take(pa.array(row))
                values = {"piece": piece, "start": start, "length": size, "ids_crc32": [crc32(x) for x in own]}
                if with_ids:
                    values["ids"] = [bytes(x) for x in own]
                yield from tx.table(arrow, **{c: taken[c] for c in columns}, **values).to_batches()

    return docs.select(*dict.fromkeys([*columns, text])).mapInArrow(cut, schema)


def least_bins(sizes: np.ndarray, length: int = LENGTH) -> int:
    """A lower bound on the sequences that pieces of these sizes need.

    Every dual-feasible function of the sizes gives one.  The functions here
    round sizes above ``length - e`` up to a whole sequence and those below
    ``e`` down to nothing, for each ``e`` up to half a sequence.
    """
    count = np.bincount(sizes, minlength=length + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(length + 1))
    e = np.arange(length // 2 + 1)
    large = number[-1] - number[length - e]
    middle = total[length - e] - np.where(e > 0, total[np.maximum(e - 1, 0)], 0)
    return int((large + -(-middle // length)).max())


def best_fit(sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and its offset there."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms, used = 0, 0  # bit r of rooms: some sequence has room for exactly r more
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at, used = length, used, used + 1
        bins[i], offsets[i] = at, length - room
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins, offsets


_PLACED = ("piece_key long, length long, partition long, sequence_id long, offset long, filled long, gap long")


def _pack(pieces: DataFrame, partitions: int, turn: int, length: int) -> DataFrame:
    """Best-fit decreasing inside random partitions, with each partition's gap to its bound."""
    schema = to_arrow_schema(T.StructType.fromDDL(_PLACED))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece_key")
        sizes = rows["length"].to_numpy()
        bins, offsets = best_fit(sizes, length)
        partition = rows["partition"][0].as_py()
        n = len(sizes)
        return tx.table(schema, piece_key=rows["piece_key"], length=sizes, partition=np.full(n, partition),
                        sequence_id=(((turn << 30) + partition) << 26) + bins, offset=offsets,
                        filled=np.bincount(bins, sizes).astype(np.int64)[bins],
                        gap=np.full(n, bins.max() + 1 - least_bins(sizes, length)))

    return pieces.select("piece_key", "length", F.pmod(F.xxhash64("piece_key", F.lit(turn)), F.lit(
        partitions)).alias("partition")).groupBy("partition").applyInArrow(pack, _PLACED)


def pack_sequences(pieces: DataFrame, length: int = LENGTH, max_turns: int = 8) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the piece's ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``length`` in each row; all its other
    columns stay as they are.  The sequences have no gaps.  Each turn packs what
    the partitions with a gap, or with unfilled sequences left, could not fill;
    it ends when that saves nothing more.
    """
    keyed = tables.stored(pieces.withColumn("piece_key", F.monotonically_increasing_id()))
    n = keyed.count()
    placed = materialized(_pack(keyed, max(1, -(-n // GROUP_PIECES)), 0, length))
    for turn in range(1, max_turns):
        # A certified partition keeps all but its least filled sequences.
        loose = (F.col("gap") > 0) & (F.col("filled") < length) | (F.col("filled") < length * 15 // 16)
        given = placed.where(loose)
        n, before = given.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if before < 2:
            break
        again = materialized(_pack(given, max(1, -(-n // GROUP_PIECES)), turn, length))
        if again.select("sequence_id").distinct().count() >= before:
            break
        placed = placed.where(~loose).union(again)
    return keyed.join(placed.select("piece_key", "sequence_id", "offset"), "piece_key").drop("piece_key")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces with their places in sequences of 2048 tokens."""
    return pack_sequences(token_pieces(tables.read(spark, data_dir, "documents"), default_tokenizer())).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
