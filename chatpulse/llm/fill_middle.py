"""Fill-in-the-middle training texts: the middle part moves to the end, and can be put back.

A document is a list of pieces over two buffers that never change: its own text
and the control strings.  Cutting splits a piece, arranging permutes the pieces,
and a digest runs over them; characters are copied only where a text is written
out.  The inverse permutation restores the document from what was written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chatpulse.llm import tables
from chatpulse.llm import text as tx

CONTROLS = memoryview(b"<P><S><M>")
_CONTROL = re.compile(rb"<[PSM]>")
_LINE = re.compile(rb"[^\n]*\n|[^\n]+")


class Piece(NamedTuple):
    """A range of bytes in one of the buffers."""

    buffer: memoryview
    start: int
    end: int

    def bytes(self) -> memoryview:
        return self.buffer[self.start:self.end]


# The control string before the prefix, the middle and the suffix.
MARKS = (Piece(CONTROLS, 0, 3), Piece(CONTROLS, 6, 9), Piece(CONTROLS, 3, 6))
# The order in which a form writes the prefix (0), the middle (1) and the suffix (2).
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


def cut(pieces: Sequence[Piece], at: Sequence[int]) -> list[Piece]:
    """Split pieces at rising distances from their common start; cuts at one place leave an empty piece."""
    out, todo, passed = [], list(pieces), 0
    for place in at:
        while todo and passed + todo[0].end - todo[0].start < place:
            passed += todo[0].end - todo[0].start
            out.append(todo.pop(0))
        buffer, start, end = todo.pop(0)
        middle = start + place - passed
        out.append(Piece(buffer, start, middle))
        todo.insert(0, Piece(buffer, middle, end))
        passed = place
    return out + todo


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each after its control string."""
    return [piece for k in ORDERS[form] for piece in (MARKS[k], parts[k])]


def restored(output: bytes, form: str) -> list[Piece]:
    """The pieces of a written text in the order of the document that it was made from."""
    whole = Piece(memoryview(output), 0, len(output))
    if form not in ORDERS:
        return [whole]
    ends = [m.end() for m in _CONTROL.finditer(output)]
    starts = [*[end - 3 for end in ends[1:]], len(output)]
    written = [Piece(whole.buffer, a, b) for a, b in zip(ends, starts, strict=True)]
    return [written[ORDERS[form].index(k)] for k in range(3)]


def digest(pieces: Sequence[Piece]) -> str:
    """The SHA-256 of the pieces after one another."""
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.bytes())
    return state.hexdigest()


def _characters(piece: Piece) -> int:
    return len(str(piece.bytes(), "utf-8"))


def fill_in_middle(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text: str = "text", key: str = "doc_id",
                   seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """``columns`` with ``n, form, prefix_chars, middle_chars, output, output_sha256`` for each text.

    A text is cut between its ``n`` lines at two places drawn from ``seed`` and
    ``key`` alone, so reruns agree and repeated rows are cut alike.  ``percent``
    of the texts are rearranged, and ``suffix_first`` percent of those have the
    form ``spm``, the others ``psm``.  An empty or null text, and one that holds
    a control string, stays ``plain``, without the lengths.  A null ``key`` counts
    as empty text.  Columns of ``columns`` that are named like a result are replaced.
    """
    result = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    new = T.StructType.fromDDL(result)
    kept = [c for c in columns if c not in new.fieldNames()]
    schema = T.StructType([*[docs.schema[c] for c in kept], *new.fields])
    arrow = to_arrow_schema(schema)

    def one(value: bytes | None, drawn: str) -> tuple:
        value = value or b""
        ends = [0, *[m.end() for m in _LINE.finditer(value)]]
        n = len(ends) - 1
        h = hashlib.sha256(f"{seed}:{drawn}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[k:k + 8], 16) for k in range(0, 32, 8))
        pieces = [Piece(memoryview(value), 0, len(value))]
        if not value or _CONTROL.search(value) or h3 % 100 >= percent:
            return n, "plain", None, None, value, digest(pieces)
        form = "spm" if h4 % 100 < suffix_first else "psm"
        parts = cut(pieces, [ends[k] for k in sorted((h1 % (n + 1), h2 % (n + 1)))])
        pieces = arrange(parts, form)
        return (n, form, _characters(parts[0]), _characters(parts[1]), b"".join(p.bytes() for p in pieces),
                digest(pieces))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (small for batch in batches for small in tx.slices(batch, text)):
            values = part[text].cast(pa.large_binary()).to_pylist()
            found = zip(*map(one, values, part["_drawn"].to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], *[
                _column(v, arrow.field(name)) for v, name in zip(found, new.fieldNames(), strict=True)]], schema=arrow)

    drawn = F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_drawn")
    return docs.select(*dict.fromkeys([*kept, text]), drawn).mapInArrow(rearrange, schema)


def restore(rows: DataFrame, columns: tuple[str, ...] = ("doc_id",), output: str = "output", form: str = "form",
            text: str = "restored") -> DataFrame:
    """``columns`` with ``text``, the document from which ``output`` was made in the given ``form``.

    A null or empty output gives the empty text.
    """
    kept = [c for c in columns if c != text]
    schema = T.StructType([*[rows.schema[c] for c in kept], T.StructField(text, T.StringType())])
    arrow = to_arrow_schema(schema)

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (small for batch in batches for small in tx.slices(batch, output)):
            values = zip(part[output].cast(pa.large_binary()).to_pylist(), part[form].to_pylist(), strict=True)
            found = [b"".join(p.bytes() for p in restored(value or b"", how)) for value, how in values]
            yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], _column(found, arrow.field(text))],
                                             schema=arrow)

    return rows.select(*dict.fromkeys([*kept, output, form])).mapInArrow(put_back, schema)


def _column(values: Sequence, field: pa.Field) -> pa.Array:
    if values and isinstance(values[0], bytes):
        return pa.array(values, pa.large_binary()).cast(pa.large_string()).cast(field.type)
    return pa.array(values, field.type)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents as fill-in-the-middle texts, and of the documents restored from these."""
    rows = fill_in_middle(tables.read(spark, data_dir, "documents"))
    columns = ("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256")
    return restore(rows, columns).select(*columns, F.sha2("restored", 256).alias("restored_sha256"))
