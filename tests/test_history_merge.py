"""Merging new chat into the stored report rewrites only the windows it touches.

The chat rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from chatpulse.plans import windows as wq
from chatpulse.plans.context import ChatHistory
from chatpulse.plans.history import HistoryReport
from chatpulse.sources import tables
from tests.conftest import spark_rows

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def row(i, minute, second, channel, text):
    return (i, DAY.replace(minute=minute, second=second), channel, "u", None, None, text)


FIRST = [row(1, 9, 31, "#a", "zap"), row(2, 9, 40, "#b", "zap wow"), row(3, 29, 45, "#a", "plain"),
         row(4, 39, 50, "#c", "wow")]
SECOND = [row(5, 9, 55, "#b", "zap"), row(6, 19, 31, "#c", "zap"), row(7, 9, 58, "#b", "ZAP")]


def files_under(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_merge_rewrites_only_touched_windows(spark, tmp_path):
    data = str(tmp_path / "data")
    spark.createDataFrame(FIRST + SECOND, tables.CHAT_LINES).write.parquet(f"{data}/chat_lines.parquet")
    spark.createDataFrame([(1, "zap"), (2, "wow")], tables.LEXICON_LINES).write.parquet(
        f"{data}/lexicon_lines.parquet")
    history = ChatHistory(spark, data)
    report = HistoryReport(spark, str(tmp_path / "report"), history)
    report.build(spark.createDataFrame(FIRST, tables.CHAT_LINES))
    before = files_under(report.report_path)
    untouched = {p: t for p, t in before.items() if "window_id=1704069000" in p or "window_id=1704069600" in p}
    assert untouched, "the 00:30 and 00:40 windows were written"

    spark.createDataFrame(FIRST, tables.CHAT_LINES).write.parquet(f"{tmp_path}/half/chat_lines.parquet")
    spark.createDataFrame([(1, "zap"), (2, "wow")], tables.LEXICON_LINES).write.parquet(
        f"{tmp_path}/half/lexicon_lines.parquet")
    assert spark_rows(report.read()) == spark_rows(wq.history_report(spark, f"{tmp_path}/half"))

    for _ in range(2):  # a repeated merge changes nothing
        report.merge(spark.createDataFrame(SECOND, tables.CHAT_LINES), "second")
    after = files_under(report.report_path)
    assert all(after.get(p) == t for p, t in untouched.items())
    assert spark_rows(report.read()) == spark_rows(wq.history_report(spark, data))
