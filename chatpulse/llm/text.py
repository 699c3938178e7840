"""Vectorised reading of text columns: flat bytes, words and their hashes.

Arrow hands a text column over as one byte buffer with offsets.  The helpers
here work on that buffer directly, so tasks never loop over single words.
Null texts count as empty ones.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII white space: the space and the characters 9 to 13.
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


@cache
def return_memory() -> None:
    """From now on, this process hands arrays of a megabyte and more back to the system once they are freed.

    Python workers wait for their next task with what they hold, and the C library
    would keep ever larger arrays for reuse.  Does nothing where that library has
    no such setting.
    """
    setting = getattr(ctypes.CDLL(None), "mallopt", None)
    if setting:
        map_from, trim_from = -3, -1  # M_MMAP_THRESHOLD and M_TRIM_THRESHOLD
        setting(map_from, 1 << 20)
        setting(trim_from, 1 << 20)
        pa.set_memory_pool(pa.system_memory_pool())


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts after one another, and where each text starts.

    The offsets have one entry more than there are texts: the end of the last.
    """
    return_memory()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray, limit: int = 1 << 16
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first text, end, bytes, offsets.

    Keeps the working arrays small; a longer text forms a run of its own.
    """
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values >> np.uint64(30)
    x ^= values
    x *= np.uint64(0xBF58476D1CE4E5B9)
    half = x >> np.uint64(27)
    x ^= half
    x *= np.uint64(0x94D049BB133111EB)
    np.right_shift(x, np.uint64(31), out=half)
    x ^= half
    return x


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose values of ``column``, texts or lists, have about ``limit`` bytes or items each.

    A longer value forms a part of its own.
    """
    length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
    first = total = 0
    for i, size in enumerate(pc.fill_null(length(batch[column]), 0).to_pylist()):
        if total and total + size > limit:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += size
    if first < len(batch):
        yield batch.slice(first)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Rolling:
    """Hashes of any byte range of a buffer, after one pass over it."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.up, self.down = _powers(1 << max(17, int(n).bit_length()))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.up[:n - 1], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A well mixed hash of the bytes from each start to its end."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position on; equals ``ranges`` there."""
        if len(self.sums) <= size:
            return np.zeros(0, np.uint64)
        h = self.sums[size:] - self.sums[:-size]
        h *= self.down[:len(h)]
        h += np.uint64(size)
        return mix(h)


def spans(inside: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds, cut at the texts' ends and before ``cuts``."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    joined = np.zeros(n + 1, bool)
    joined[1:n] = inside[1:] & inside[:-1]
    joined[offsets] = False
    if cuts is not None:
        joined[cuts] = False
    return np.flatnonzero(inside & ~joined[:n]), np.flatnonzero(inside & ~joined[1:]) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words between white space, and each text's first word.

    The last array has one entry more than there are texts, like ``offsets``.
    """
    starts, ends = spans(~WHITE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def owner(firsts: np.ndarray) -> np.ndarray:
    """For each item, the text it belongs to, given each text's first item."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each run's text.

    A text with fewer words, but at least one, gives one run of all its words.
    """
    texts = owner(firsts)
    n = len(hashes) - size + 1
    if n > 0:
        total = hashes[:n].copy()
        for k in range(1, size):
            total *= np.uint64(0xD6E8FEB86659FD93)
            total += hashes[k:k + n]
        whole = texts[:n] == texts[size - 1:]
        found, of = mix(total[whole]), texts[:n][whole]
    else:
        found, of = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    counts = np.diff(firsts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            use = counts[short] > k
            extra[use] = extra[use] * np.uint64(0xD6E8FEB86659FD93) + hashes[firsts[short[use]] + k]
        extra = mix(extra + counts[short].astype(np.uint64))
        found, of = np.concatenate([found, extra]), np.concatenate([of, short])
    return found, of


def table(schema: pa.Schema, **columns) -> pa.Table:
    """An Arrow table with the given columns in the schema's order and types."""
    return pa.Table.from_arrays([columns[f.name] if isinstance(columns[f.name], (pa.Array, pa.ChunkedArray))
                                 and columns[f.name].type == f.type
                                 else pa.array(columns[f.name], f.type) for f in schema], schema=schema)
