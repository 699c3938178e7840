"""Plain-file inputs; the file contents are made up for the test."""

from __future__ import annotations

from chatpulse.operators import lexicon as lx
from chatpulse.plans import directory as dq
from chatpulse.sources import files
from tests.conftest import spark_rows


def test_lexicon_text_keeps_blank_lines(spark, tmp_path):
    path = tmp_path / "lexicon.txt"
    path.write_text(":)\nZap\n\nzap \nzap\n\n")
    lines = spark_rows(files.lexicon_from_text(spark, str(path)))
    assert lines == sorted([(1, ":)"), (2, "Zap"), (3, ""), (4, "zap "), (5, "zap"), (6, "")], key=repr)
    terms = spark_rows(lx.lexicon_terms(files.lexicon_from_text(spark, str(path))))
    assert terms == sorted([(":)", 1), ("zap", 2), ("", 3), ("zap ", 4)], key=repr)


def test_directory_files_feed_the_slot_walk(spark, tmp_path):
    folder = tmp_path / "directory"
    folder.mkdir()
    (folder / "0001.json").write_text('{"streams": [{"channel": {"name": "a"}}, {"channel": {"name": "b"}}]}')
    (folder / "0002.json").write_text('{"streams": [{"channel": {"name": "c"}')
    snaps = files.directory_from_files(spark, str(folder))
    data = tmp_path / "data"
    snaps.write.parquet(str(data / "directory_snapshots.parquet"))
    assert spark_rows(dq.subscriptions(spark, str(data))) == [(1, "a", 0), (1, "b", 1)]
    assert [r[:3] for r in spark_rows(dq.directory_rejects(spark, str(data)))] == [(2, None, "malformed_body")]
