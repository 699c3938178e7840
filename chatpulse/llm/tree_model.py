"""A byte-level language model by context-tree weighting.

The next byte is predicted bit by bit.  For every context of up to ``depth``
bytes, and every prefix of bits within the byte, the model has a
Krichevsky-Trofimov estimate.  Context-tree weighting mixes the estimates of all
depths with the weights that the training texts give them, which is the same as
averaging over all context trees.  The mixture is exact for everything seen in
training; a context not seen there is predicted from the longest part of it
that was.

The tree never stands in one place.  Blocks of texts ask for their distinct byte
strings, and say how often each occurs in training.  The strings are added up by
a hash, then dealt out by the last three bytes of their contexts, so that a task
holds whole subtrees.  What a subtree weighs goes to the tasks of the shorter
contexts, up to the root, and the mixed chances come back the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import exchange as ex
from chatpulse.llm import tables
from chatpulse.llm import text as tx

DEPTH = 5
END = 255  # stands in no UTF-8 text: ends a text, and fills the context before it
# Strings have at most six bytes.  Spread over all 48-bit numbers they stand in a key's six high bytes.
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_GATHER = np.uint64(pow(int(_SCATTER), -1, 2**48))
_LOW = np.uint64(16)
_ASKED = pa.schema([("part", pa.int32()), ("source", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
                    ("below", pa.binary())])
_TOLD = pa.schema([("part", pa.int64()), ("source", pa.int32()), ("values", pa.binary())])
_ASKED_DDL = "part int, source long, keys binary, counts binary, below binary"
_TOLD_DDL = "part long, source int, values binary"


def strings(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Every byte and end of the texts, each packed behind the ``depth`` bytes before it."""
    n = len(offsets) - 1
    padded = np.full(len(data) + depth * (n + 1), END, np.uint8)
    shift = depth * np.repeat(np.arange(1, n + 1), np.diff(offsets))
    padded[np.arange(len(data)) + shift] = data
    packed = np.zeros(len(padded) - depth, np.uint64)
    for k in range(depth + 1):
        packed <<= np.uint64(8)
        packed |= padded[k:k + len(packed)]
    keep = np.ones(len(packed), bool)
    ends = offsets[1:] + depth * np.arange(n)
    for k in range(1, depth):
        keep[(ends + k)[ends + k < len(keep)]] = False
    return packed[keep]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = x.copy()
    for k in range(1, 8):
        shift *= x + k
    np.log(shift, out=shift)
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


class _Level:
    """The nodes of all contexts of one length, as seen from each string and each bit of its last byte.

    ``keys`` are sorted strings, ``counts`` how often training holds them.
    ``below`` has the log weights of the subtrees one level deeper; each stands
    at one of the strings that share the node.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, below: np.ndarray | None):
        shape = 8, len(keys)
        self.totals, self.seen = np.zeros(shape), np.zeros(shape, bool)
        # The chance of the string's own bit, the node's share in the mixture and that of all deeper ones.
        self.chance, self.own, self.deeper = (np.full(shape, x, np.float32) for x in (0, 1, 0))
        for bit in range(8):
            known = keys >> np.uint64(8 - bit)
            first = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]]))
            node = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
            is_one = ((keys >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
            n = np.add.reduceat(counts, first).astype(float)
            ones = np.add.reduceat(np.where(is_one, counts, 0), first).astype(float)
            total = own = _log_gamma(n - ones + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(n + 1) - math.log(math.pi)
            if below is not None:
                under = np.add.reduceat(below[bit], first)
                total = np.logaddexp(own, under) - math.log(2)
                self.own[bit] = np.exp(own - math.log(2) - total)[node]
                self.deeper[bit] = np.exp(under - math.log(2) - total)[node]
            self.totals[bit, first] = total
            self.seen[bit] = n[node] > 0
            self.chance[bit] = (np.where(is_one, ones[node], (n - ones)[node]) + 0.5) / (n[node] + 1)

    def mixed(self, shorter: np.ndarray) -> np.ndarray:
        """What the contexts up to this length say of each string's bits, given what the ``shorter`` ones say.

        The first row is the part of the chance that is settled, the second the
        share left to deeper nodes, and the third the chance if there are none.
        Only positive terms are added, so that no chance is ever rounded to 0.
        """
        settled, left, chance = shorter
        return np.stack([np.where(self.seen, settled + left * self.own * self.chance, chance),
                         np.where(self.seen, left * self.deeper, 0),
                         np.where(self.seen, settled + left * self.chance, chance)])


class _Tier:
    """The strings that one task holds, and the nodes of their contexts of ``most`` to ``least`` bytes.

    ``rows`` hold what each source asks for.  A tier without levels
    (``least > most``) only adds up the blocks' counts.
    """

    def __init__(self, rows: pa.Table, most: int, least: int):
        self.rows = rows.sort_by("source")
        self.part = rows["part"][0].as_py()
        adding = least > most
        keys = [ex.from_planes(x.as_buffer(), np.uint64, 2 * adding) for x in self.rows["keys"]]
        self.ends = np.cumsum([len(x) for x in keys])
        counts = np.concatenate([ex.from_planes(x.as_buffer(), np.uint32 if adding else np.int64)
                                 for x in self.rows["counts"]])
        keys, self.place = np.unique(np.concatenate(keys), return_inverse=True)
        below = None
        if self.rows["below"][0].is_valid:
            below = np.concatenate([np.frombuffer(x.as_buffer()).reshape(8, -1) for x in self.rows["below"]], axis=1)
            below = self._add(self.place, below)
        counts = np.bincount(self.place, counts).astype(np.int64)
        self.levels = []
        for length in range(most, least - 1, -1):
            level = _Level(keys, counts, below)
            keys, up = np.unique(keys & np.uint64((1 << (8 * length)) - 1), return_inverse=True)
            counts, below = np.bincount(up, counts).astype(np.int64), self._add(up, level.totals)
            del level.totals
            self.levels.append((level, up))
        if adding:
            keys = (keys >> _LOW) * _GATHER & np.uint64(2**48 - 1)
        self.keys, self.counts, self.below = keys, counts, below

    @staticmethod
    def _add(place: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(place, x) for x in values])

    def _dealt(self, least: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """The order in which the strings left go to the next tier's tasks, and the task of each."""
        part = tx.mix((self.keys >> np.uint64(8)) & np.uint64((1 << (8 * least)) - 1)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        return order, part[order]

    def ask(self, least: int, parts: int) -> pa.Table:
        """Rows that ask the next tier, whose shortest contexts have ``least`` bytes."""
        order, part = self._dealt(least, parts)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        return pa.Table.from_pylist([{
            "part": int(p), "source": self.part, "keys": ex.planes(self.keys[at]), "counts": ex.planes(self.counts[at]),
            "below": None if self.below is None else self.below[:, at].tobytes()}
            for p, at in zip(part[first], np.split(order, first[1:]), strict=True)], _ASKED)

    def tell(self, told: pa.Table | None, least: int, parts: int, last: bool) -> pa.Table:
        """Each source's answers in the order of its keys: mixtures, or from the ``last`` levels on log10 probabilities."""
        if told is None:
            values = np.repeat(np.array([0, 1, 0.5], np.float32), 8).reshape(3, 8, 1)
        else:
            values = np.concatenate([np.frombuffer(x.as_buffer(), np.float32).reshape(
                (3, 8, -1) if self.levels else (1, -1)) for x in told.sort_by("source")["values"]], axis=-1)
            order, _ = self._dealt(least, parts)
            back = np.empty_like(order)
            back[order] = np.arange(len(order))
            values = values[..., back]
        for level, up in reversed(self.levels):
            values = level.mixed(values[..., up])
        if last and self.levels:
            values = np.log10(values[2]).sum(axis=0, dtype=float)[None]
        values = values.astype(np.float32)[..., self.place]
        return pa.Table.from_arrays([
            self.rows["source"].combine_chunks(), pa.array([self.part] * len(self.rows), pa.int32()),
            pa.array([x.tobytes() for x in np.split(values, self.ends[:-1], axis=-1)], pa.binary())], schema=_TOLD)


def ask_strings(block: int, packed: np.ndarray, used: np.ndarray, parts: int) -> pa.Table:
    """Rows that ask for the scores of packed strings; training holds each ``used`` times."""
    keys = packed * _SCATTER << _LOW
    if used.max(initial=0) < 1 << 16:  # fits below the string, and plain sorting is much faster
        marked = np.sort(keys | used.astype(np.uint64))
        keys, used = marked >> _LOW << _LOW, (marked & np.uint64(0xFFFF)).astype(np.int64)
    else:
        order = np.argsort(keys)
        keys, used = keys[order], used[order]
    keys, counts = ex.totals_of(keys, used)
    return pa.Table.from_pylist([{
        "part": r["part"], "source": block, "keys": ex.planes(np.frombuffer(r["keys"], np.uint64), 2),
        "counts": ex.planes(np.frombuffer(r["counts"], np.uint32))} for r in ex.ask(block, keys, counts, parts)], _ASKED)


def string_scores(asked: DataFrame, parts: int, depth: int = DEPTH) -> DataFrame:
    """The log10 probability of each asked string's last byte after the bytes before it.

    ``asked`` has the rows of ``ask_strings`` from all blocks, and ``read_scores``
    reads a block's rows of the result.
    """
    leasts = [least for least in (3, 1, 0) if least <= depth]
    tiers = [(depth, depth + 1), *zip([depth, *[least - 1 for least in leasts]], leasts, strict=False)]

    def tasks(tier: int) -> int:
        # Nodes take more room than counts.  Short contexts are few however long the texts,
        # and a context of three bytes goes before at most 2**24 strings.
        return min(8 * parts, 32 ** tiers[tier][1])

    def asking(tier: int) -> Callable[[pa.Table], pa.Table]:
        return lambda rows: _Tier(rows, *tiers[tier]).ask(tiers[tier + 1][1], tasks(tier + 1))

    def telling(tier: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda rows, told: _Tier(rows, *tiers[tier]).tell(told, tiers[tier + 1][1], tasks(tier + 1), tier == 1)

    rows = [asked]
    for tier in range(len(tiers) - 1):
        rows.append(rows[-1].groupBy("part").applyInArrow(asking(tier), _ASKED_DDL))
    last = len(tiers) - 1
    told = rows[last].groupBy("part").applyInArrow(
        lambda rows: _Tier(rows, *tiers[last]).tell(None, 0, 1, last == 1), _TOLD_DDL)
    for tier in range(last - 1, -1, -1):
        told = rows[tier].groupBy("part").cogroup(told.groupBy(F.col("part").cast("int"))).applyInArrow(
            telling(tier), _TOLD_DDL)
    return told.select(F.col("part").alias(ex.BLOCK), F.col("source").alias("part"), "values")


def read_scores(packed: np.ndarray, told: pa.Table) -> np.ndarray:
    """The score of each packed string of a block, from the block's rows of ``string_scores``."""
    if not len(packed):
        return np.zeros(0)
    scores = np.concatenate([np.frombuffer(x.as_buffer(), np.float32) for x in told.sort_by("part")["values"]])
    return scores[np.unique(packed * _SCATTER << _LOW, return_inverse=True)[1]].astype(float)


def _strings(column: pa.ChunkedArray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The packed strings of all texts in lower case, and each text's first."""
    data, offsets = tx.flat(column)
    found = [strings(tx.LOWER[part], bounds, depth) for _, _, part, bounds in tx.pieces(data, offsets)]
    return np.concatenate([np.zeros(0, np.uint64), *found]), offsets + np.arange(len(offsets))


def _words(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words, and each text's first."""
    data, offsets = tx.flat(column)
    hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, part, bounds in tx.pieces(data, offsets):
        part = tx.LOWER[part]
        starts, ends, first = tx.words(part, bounds)
        hashes.append(tx.Rolling(part).ranges(starts, ends))
        firsts.append(first[1:] + firsts[-1][-1])
    return np.concatenate(hashes), np.concatenate(firsts)


def score(docs: DataFrame, training: str, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH) -> DataFrame:
    """The context tree's log10 probability of every text beside that of a word-frequency model.

    ``training`` names a boolean column: both models learn from its true rows.
    A to Z count as lower case.  For the second model each text is its words and one
    end.  A token seen ``c`` times among ``train_tokens`` has the chance
    ``(c + 1) / (train_tokens + distinct + 1)``.
    A null text counts as empty.  ``n_known`` counts the tokens seen in training.
    ``bits_per_byte`` is the tree's code length of the text and its end, shared
    out over the text's bytes and the end.  Repeated rows are scored alike, and
    each counts in training.  Other columns of ``docs`` are not read.
    """
    rows, n = ex.blocks(docs.select(F.col(doc_id).alias("doc_id"), F.col(training).alias("training"), F.col(text).alias(
        "text")), "text")
    parts = ex.parts_for(n)
    by_block = rows.groupBy(ex.BLOCK)

    def words_of(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, firsts = _words(t["text"])
        used = np.repeat(t["training"].to_numpy().astype(np.int64), np.diff(firsts))
        order = np.argsort(hashes, kind="stable")
        return ex.totals_of(hashes[order], used[order])

    def strings_of(t: pa.Table) -> pa.Table:
        packed, firsts = _strings(t["text"], depth)
        used = np.repeat(t["training"].to_numpy().astype(np.int64), np.diff(firsts))
        return ask_strings(t[ex.BLOCK][0].as_py(), packed, used, parts)

    told = ex.answer(by_block.applyInArrow(ex.asking(words_of, parts), ex.ASKED), exact=True)
    scores = string_scores(by_block.applyInArrow(strings_of, _ASKED_DDL), parts, depth)
    ends = docs.where(training).count()
    whole = told.agg(F.struct(
        (F.coalesce(F.sum("known"), F.lit(0)) + int(ends > 0)).alias("distinct"),
        (F.coalesce(F.sum("total"), F.lit(0)) + ends).alias("tokens"))).scalar()
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counts", pa.float64()),
                        ("score", pa.float64()), ("n_bytes", pa.int64())])

    def rate(t: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(t):
            return schema.empty_table()
        hashes, firsts = _words(t["text"])
        _, place = np.unique(hashes, return_inverse=True)
        totals, _ = ex.read_answer(answers.filter(pc.is_valid(answers["totals"])), exact=True)
        seen = totals.astype(np.int64)[place] if len(hashes) else np.zeros(0, np.int64)
        known = np.diff(np.concatenate([[0], np.cumsum(seen > 0)])[firsts]) + (ends > 0)
        chance = np.diff(np.concatenate([[0], np.cumsum(np.log10(seen + 1))])[firsts]) + math.log10(ends + 1)
        n_tokens = np.diff(firsts) + 1
        packed, firsts = _strings(t["text"], depth)
        found = read_scores(packed, answers.filter(pc.is_valid(answers["values"])))
        return tx.table(schema, doc_id=t["doc_id"], n_tokens=n_tokens, n_known=known, counts=chance, n_bytes=np.diff(firsts),
                        score=np.diff(np.concatenate([[0], np.cumsum(found)])[firsts]))

    rated = by_block.cogroup(told.unionByName(scores, allowMissingColumns=True).groupBy(ex.BLOCK)).applyInArrow(
        rate, "doc_id long, n_tokens long, n_known long, counts double, score double, n_bytes long")
    return rated.withColumn("_whole", whole).select(
        "doc_id", "n_tokens", "n_known", F.col("_whole.tokens").alias("train_tokens"), (F.col("counts") - F.col(
            "n_tokens") * F.log10(F.col("_whole.tokens") + F.col("_whole.distinct") + 1)).alias("base_score"), "score",
        (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"))


def held_out() -> F.Column:
    """One document in seven, by a checksum of its id, is kept from training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by models of six sevenths of them."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", (~held_out()).alias("training"))
    return score(docs, "training").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte")
