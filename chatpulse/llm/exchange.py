"""Counting keys over a whole collection, and telling every text its counts.

Texts are dealt into blocks of a few megabytes by a hash of their row.  Each
block asks for its distinct keys once, packed into arrays by key range; the
ranges are summed up in parallel, and each block gets its keys' totals back.
A key that a third of all texts share thus costs one entry a block, no task
sees more than one range, and nothing passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm import text as tx

BLOCK = "_block"
BLOCK_BYTES = 4 << 20
ASKED = "_block long, part int, keys binary, counts binary"
TOLD = "_block long, part int, totals binary, first binary, known long, total long"
ASKED_ARROW = pa.schema([(BLOCK, pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
TOLD_ARROW = pa.schema([(BLOCK, pa.int64()), ("part", pa.int32()), ("totals", pa.binary()), ("first", pa.binary()),
                        ("known", pa.int64()), ("total", pa.int64())])


def blocks(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with a block number that depends on the row's content only, and their count.

    A block that is computed again after a lost executor holds the same rows.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(*docs.columns), F.lit(n).cast("long"))), n


def parts_for(n_blocks: int) -> int:
    """Key ranges for so many blocks: each holds about as much as a few blocks ask for."""
    return max(1, n_blocks // 2)


def ask(block: int, keys: np.ndarray, counts: np.ndarray, parts: int, short: bool = False) -> Iterator[dict]:
    """Rows that ask for the totals of sorted distinct 64-bit keys.

    ``short`` sends 32 bits of a key beside its range.  That halves the data,
    and a few keys then share one total.
    """
    starts = edges_of(parts)
    edges = np.searchsorted(keys, starts)
    shift = np.uint64(max(0, ((1 << 64) // parts).bit_length() - 32))
    for part, (a, b) in enumerate(zip(edges, [*edges[1:], len(keys)], strict=True)):
        if b > a:
            sent = ((keys[a:b] - starts[part]) >> shift).astype(np.uint32) if short else keys[a:b]
            yield {BLOCK: block, "part": part, "keys": sent.tobytes(), "counts": counts[a:b].astype(np.uint32).tobytes()}


def edges_of(parts: int) -> np.ndarray:
    """Where each of the equal key ranges starts."""
    return np.array([(i << 64) // parts for i in range(parts)], np.uint64)


def asking(keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], parts: int, short: bool = False
           ) -> Callable[[pa.Table], pa.Table]:
    """A function of one block's rows that asks for the keys and counts that ``keys_of`` finds."""
    def run(rows: pa.Table) -> pa.Table:
        keys, counts = keys_of(rows)
        return pa.Table.from_pylist(list(ask(rows[BLOCK][0].as_py(), keys, counts, parts, short)), ASKED_ARROW)
    return run


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    return totals_of(np.sort(keys), None)


def totals_of(keys: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a sorted array with their summed counts."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first)


def planes(values: np.ndarray, skip: int = 0) -> bytes:
    """The values' bytes without the ``skip`` lowest: all of one place, then all of the next.

    High bytes are often equal, and compress well when they stand together.
    """
    return values.view(np.uint8).reshape(-1, values.itemsize).T[skip:].tobytes()


def from_planes(raw: pa.Buffer, dtype: type, skip: int = 0) -> np.ndarray:
    """The values that ``planes`` wrote, with zeros for the bytes left out."""
    size = np.dtype(dtype).itemsize
    found = np.frombuffer(raw, np.uint8).reshape(size - skip, -1)
    out = np.zeros((found.shape[1], size), np.uint8)
    out[:, skip:] = found.T
    return out.view(dtype).ravel()


def answer(asked: DataFrame, exact: bool = False) -> DataFrame:
    """For each asked key its total over all blocks, and whether the block is the first to hold it.

    ``known`` counts the keys with a total that the row is the first to hold, and
    ``total`` sums them up, so both can be added over all rows.  Without ``exact``,
    totals of 2**32 and more are told as 2**32 - 1, which is enough to tell rare
    keys from common ones.
    """
    return asked.groupBy("part").applyInArrow(lambda rows: _sum_up(rows, exact), TOLD)


def _sum_up(rows: pa.Table, exact: bool) -> pa.Table:
    tx.return_memory()
    rows = rows.sort_by(BLOCK)
    counts = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["counts"]]
    ends = np.cumsum([len(c) for c in counts])
    counts = np.concatenate(counts).astype(np.int64)
    keys = b"".join(x.as_py() for x in rows["keys"])
    keys = np.frombuffer(keys, np.uint32 if len(keys) == 4 * len(counts) else np.uint64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    sums = np.add.reduceat(counts[order], np.flatnonzero(new))
    totals, first = np.empty(len(keys), np.uint64 if exact else np.uint32), np.empty(len(keys), bool)
    totals[order] = (sums if exact else np.minimum(sums, 2**32 - 1))[np.cumsum(new) - 1]
    first[order] = new
    totals, first = np.split(totals, ends[:-1]), np.split(first, ends[:-1])
    return pa.Table.from_arrays([
        rows[BLOCK].combine_chunks(), rows["part"].combine_chunks(),
        pa.array([planes(x) if exact else x.tobytes() for x in totals], pa.binary()),
        pa.array([np.packbits(x).tobytes() for x in first], pa.binary()),
        pa.array([int(np.count_nonzero(t[f])) for t, f in zip(totals, first, strict=True)], pa.int64()),
        pa.array([int(t[f].sum(dtype=np.int64)) for t, f in zip(totals, first, strict=True)], pa.int64())], schema=TOLD_ARROW)


def read_answer(told: pa.Table, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A block's totals and first marks, in the order of its sorted distinct keys."""
    if not len(told):
        return np.zeros(0, np.uint32), np.zeros(0, bool)
    told = told.sort_by("part")
    totals = [from_planes(x.as_buffer(), np.uint64) if exact else np.frombuffer(x.as_buffer(), np.uint32)
              for x in told["totals"]]
    first = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=len(t)).astype(bool)
             for x, t in zip(told["first"], totals, strict=True)]
    return np.concatenate(totals), np.concatenate(first)
