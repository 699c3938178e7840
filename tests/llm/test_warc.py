"""Archives: every page comes back, copies refer to the largest id, single records can be read."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from chatpulse.llm.warc import read_archives, read_record, write_archives

PAGES = [(i, f"http://site{i}.example/\r\n", ["", None, "<p>é</p>", "x" * 70_000, "\r\n\r\nWARC/1.1\r\n"][i % 5] if i < 40
          else f"<b>{i}</b>" * i) for i in range(300)] + [(None, None, "<p>é</p>"), (None, None, "alone"), (7, "u", "y")]


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    folder = f"file://{tmp_path}/warc"
    df = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    index = write_archives(df.repartition(3), folder)
    rows = read_archives(index, folder).collect()
    largest = {}
    for i, _, html in PAGES:
        largest[digest(html)] = max(largest.get(digest(html), -1), -1 if i is None else i)
    want = [(i, len((h or "").encode()), digest(h), "response" if largest[digest(h)] == (-1 if i is None else i) else "revisit")
            for i, _, h in PAGES]
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type) for r in rows), key=repr) == sorted(
        want, key=repr)
    for r in rows:
        assert r.refers_to == (largest[r.payload_digest] if r.record_type == "revisit" else None)
        assert r.payload is None if r.refers_to is not None else digest(bytes(r.payload).decode()) == r.payload_digest
    for entry in index.where("page_id in (3, 299, 42)").collect():
        found = read_record(folder, *entry[1:])
        assert found[0] == entry.page_id
    for bundle in (tmp_path / "warc").glob("*.zst"):  # any reader of the format skips the seek table
        with bundle.open("rb") as file:
            assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read().startswith(b"WARC/1.1")


def test_empty_table(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    index = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(index, folder).collect() == []
