"""Web pages as WARC records in seekable Zstandard bundles.

Each bundle groups records into frames that decompress on their own, and ends
with a seek table: a skippable frame that lists every frame's compressed and
full size.  An index maps each record to its bundle, its frame and its offset
in the frame, so one record can be read without the rest of the bundle.

Of records with equal payloads one keeps the payload, the others refer to it.
Bundles are written by the tasks themselves, through the file system that the
folder's address names; a task that runs again replaces its own bundle.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chatpulse.llm import tables
from chatpulse.session import fresh_dir, materialized

FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 64 << 20
# Numbers that the seekable format fixes: the skippable frame's and the table's.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, bundle string, frame long, frame_bytes long, offset long, length long"
_RECORDS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long")


class Bundle:
    """Collects records into frames and closes them with a seek table."""

    def __init__(self):
        import zstandard
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.records: list[bytes] = []
        self.open = self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The start of the record's frame in the bundle, and its offset there."""
        if self.open + len(record) > FRAME_BYTES and self.records:
            self.flush()
        place = self.written, self.open
        self.records.append(record)
        self.open += len(record)
        return place

    def flush(self) -> None:
        if self.records:
            frame = self.compressor.compress(b"".join(self.records))
            self.frames.append(frame)
            self.sizes.append((len(frame), self.open))
            self.written += len(frame)
            self.records, self.open = [], 0

    def finish(self) -> bytes:
        self.flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        return b"".join([*self.frames, struct.pack("<II", _SKIPPABLE, len(table)), table])


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, read from the bundle's end."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    sizes = [s for s, _ in struct.iter_unpack("<II", file.read(8 * count))]
    starts = [0]
    for s in sizes:
        starts.append(starts[-1] + s)
    return list(zip(starts, sizes, strict=False))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the response's head and drops its payload."""
    revisit = refers_to is not None
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if revisit else head + payload
    own = "" if page_id is None else page_id
    address = "".join(c for c in url or "" if c not in "\r\n")
    fields = [f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{own}>",
              f"WARC-Target-URI: {address}", "WARC-Date: 1970-01-01T00:00:00Z",
              f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}"]
    if revisit:
        fields += [f"WARC-Profile: {_IDENTICAL}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(frame: bytes) -> Iterator[tuple]:
    """The records of a frame, in the order of the fields that ``read_archives`` returns."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(x.split(": ", 1) for x in frame[at:end].decode().split("\r\n")[1:])
        start, size = end + 4, int(fields["Content-Length"])
        block, at = frame[start:start + size], start + size + 4
        head, _, payload = block.partition(b"\r\n\r\n")
        full = int(head.rpartition(b"Content-Length: ")[2])
        page, other = (fields[f][10:-1] if f in fields else "" for f in ("WARC-Record-ID", "WARC-Refers-To"))
        kind = fields["WARC-Type"]
        yield (int(page) if page else None, fields["WARC-Target-URI"], payload if kind == "response" else None, full,
               fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind, int(other) if other else None)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write all rows into bundles under ``folder`` and return the index of the records.

    A null payload counts as empty, a null address as an empty one.  Of rows with
    equal payloads those with the largest id are responses, the others revisits;
    rows without an id are responses unless another row with their payload has
    one.  Columns not named are not read.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.encode(F.coalesce(
        F.col(payload), F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    shared = rows.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select(
        "digest", "kept")
    rows = rows.join(tables.beside(materialized(shared)), "digest", "left").withColumn(
        "refers_to", F.expr("CASE WHEN NOT (page_id <=> kept) THEN kept END"))
    arrow = to_arrow_schema(T.StructType.fromDDL(_INDEX))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = pafs.FileSystem.from_uri(folder)
        part, number = TaskContext.get().partitionId(), 0
        bundle, index = Bundle(), []

        def close() -> pa.RecordBatch:
            name = f"part-{part:05d}-{number:05d}.warc.zst"
            draft = f"{top}/.{name}.{uuid.uuid4().hex}"
            with files.open_output_stream(draft) as out:
                out.write(bundle.finish())
            files.move(draft, f"{top}/{name}")
            sizes, start = {}, 0
            for size, _ in bundle.sizes:
                sizes[start], start = size, start + size
            return pa.RecordBatch.from_pylist([{"page_id": i, "bundle": name, "frame": f, "frame_bytes": sizes[f],
                                                "offset": o, "length": n} for i, f, o, n in index], arrow)

        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                i, *rest = (x.as_py() for x in row)
                record = _record(i, *rest)
                index.append((i, *bundle.add(record), len(record)))
                if bundle.written >= BUNDLE_BYTES:
                    yield close()
                    bundle, index, number = Bundle(), [], number + 1
        if index:
            yield close()

    files, top = pafs.FileSystem.from_uri(folder)
    files.create_dir(top, recursive=True)
    return tables.stored(rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, _INDEX))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """All records of the bundles that ``index`` names, frame by frame."""
    arrow = to_arrow_schema(T.StructType.fromDDL(_RECORDS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        files, top = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["bundle"]:
                with files.open_input_file(f"{top}/{name}") as file:
                    for start, size in seek_table(file):
                        file.seek(start)
                        records = list(parse(zstandard.ZstdDecompressor().decompress(file.read(size))))
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(
                            zip(*records, strict=True), arrow, strict=True)], schema=arrow)

    names = index.select("bundle").distinct()
    return names.repartition("bundle").mapInArrow(read, _RECORDS)


def read_record(folder: str, bundle: str, frame: int, frame_bytes: int, offset: int, length: int) -> tuple:
    """One record by its entry in the index, decompressing its frame only."""
    import zstandard
    files, top = pafs.FileSystem.from_uri(folder)
    with files.open_input_file(f"{top}/{bundle}") as file:
        file.seek(frame)
        text = zstandard.ZstdDecompressor().decompress(file.read(frame_bytes))
    return next(parse(text[offset:offset + length]))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's record as read back from freshly written archives."""
    folder = fresh_dir(spark, "warc")
    index = write_archives(tables.read(spark, data_dir, "pages"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
