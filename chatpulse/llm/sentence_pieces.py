"""Token ids of whole texts from a SentencePiece model, and the texts back from the ids.

A model whose pieces never run from a character into a following white-space
marker segments each marked word (its markers and the characters up to the next
marker) on its own.  Words repeat a lot, so a task segments each distinct marked
word once, keeps its ids in a table and joins them in the order of the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chatpulse.llm import tables
from chatpulse.llm import text as tx

MARK = "▁"
_WORD = re.compile(f"{MARK}+[^{MARK}]*")
# Long texts are taken in blocks that end between two marked words.
_BLOCK = re.compile(f"(?s).{{1,1000000}}{MARK}*[^{MARK}]*")


class MarkedWords(dict):
    """The ids of marked words, as little-endian 32-bit numbers, segmented when they first occur.

    A table with more than ``most`` characters in its words starts anew.
    """

    def __init__(self, model: bytes, most: int = 8 << 20):
        from sentencepiece import SentencePieceProcessor
        super().__init__()
        self.processor = SentencePieceProcessor(model_proto=model)
        self.most, self.characters = most, 0
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("the model has pieces that run from one word into the next")
        if self.processor.normalize(" a  b\t  ") != f"{MARK}{MARK}a{MARK}{MARK}b\t{MARK}{MARK}":
            raise ValueError("the model changes white space, or adds no marker before the text")

    def _learn(self, words: set[str]) -> None:
        if self.characters > self.most:
            self.clear()
            self.characters = 0
        new = list(words.difference(self))
        # The library puts one marker before what it encodes; a lone marker is a piece.
        found = self.processor.encode([word[1:] for word in new], num_threads=1)
        raw = np.fromiter(chain.from_iterable(found), "<i4").tobytes()
        ends = np.cumsum([4 * len(ids) for ids in found]).tolist()
        self.update((word, raw[start:end]) for word, start, end in zip(new, [0, *ends], ends, strict=False))
        self[MARK] = np.array([self.processor.piece_to_id(MARK)], "<i4").tobytes()
        self.characters += sum(map(len, new))

    def _joined(self, blocks: list[str]) -> list[bytes]:
        words = [_WORD.findall(block) for block in blocks]
        self._learn({word for own in words for word in own})
        return [b"".join(map(self.__getitem__, own)) for own in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, which are those that the library gives for the whole text."""
        marked = [MARK + text.replace(" ", MARK) if text else "" for text in texts]
        if len(marked) > 1:
            return self._joined(marked)
        return [b"".join(ids for block in _BLOCK.findall(text) for ids in self._joined([block])) for text in marked]


def encode_texts(docs: DataFrame, model: str, columns: tuple[str, ...] = ("doc_id",), text: str = "text",
                 ids: str = "ids") -> DataFrame:
    """``columns`` with ``ids``, an array of each text's token ids without begin or end ids.

    ``model`` is the path of a SentencePiece model file that the calling process
    can read.  A null or empty text has an empty array.  Repeated rows stay, each
    with its ids.  Columns that are not named are not read, and one named like
    ``ids`` is replaced.
    """
    columns = tuple(c for c in columns if c != ids)
    with open(model, "rb") as file:
        proto = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([*[docs.schema[c] for c in columns], T.StructField(ids, T.ArrayType(T.IntegerType()))])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = MarkedWords(proto.value)
        for part in (small for batch in batches for small in tx.slices(batch, text)):
            found = words.encode([one or "" for one in part[text].to_pylist()])
            edges = np.cumsum([0, *map(len, found)]) // 4
            values = pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                              pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([*[part[c] for c in columns], values.cast(arrow.field(ids).type)],
                                             schema=arrow)

    return docs.select(*dict.fromkeys([*columns, text])).mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``rows`` with ``text``, what the model's library decodes from the array ``ids``, in place of ``ids``.

    A null or empty array gives the empty text.
    """
    with open(model, "rb") as file:
        proto = rows.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in rows.columns if c not in (ids, text)]
    schema = T.StructType([*[rows.schema[c] for c in others], T.StructField(text, T.StringType())])
    arrow = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        processor = SentencePieceProcessor(model_proto=proto.value)
        for part in (small for batch in batches for small in tx.slices(batch, ids, 1 << 20)):
            found = [processor.decode(one.values.to_numpy()) if one.is_valid and len(one) else "" for one in part[ids]]
            yield pa.RecordBatch.from_arrays([*[part[c] for c in others], pa.array(found, pa.string())], schema=arrow)

    return rows.select(*others, ids).mapInArrow(decode, schema)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' token ids and of the texts decoded from them."""
    docs = encode_texts(tables.read(spark, data_dir, "documents"), default_model())
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    rows = docs.withColumns({"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(listed, 256)})
    return decode_ids(rows, default_model()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
