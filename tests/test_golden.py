"""End to end on a small, made-up chat history whose answers are worked out by hand.

The messages below are invented for the test; each one exercises one rule
(window edges, case, punctuation, blank terms, tabs, tie breaks).
"""

from __future__ import annotations

import datetime as dt

import pytest

from chatpulse.plans import records as rq
from chatpulse.plans import windows as wq
from chatpulse.sources import tables
from tests.conftest import spark_rows

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(h, m, s, us=0):
    return DAY.replace(hour=h, minute=m, second=s, microsecond=us)


def us(t):
    return int(t.timestamp() * 1_000_000)


CHAT = [
    (1, at(0, 9, 29, 999999), "#a", "zap"),          # just before the window
    (2, at(0, 9, 30), "#a", "ZAP"),                  # start is inclusive; case folds
    (3, at(0, 9, 35), "#a", "zap zap wow"),          # one hit, credited to wow
    (4, at(0, 9, 40), "#a", "zap!"),                 # whole tokens only
    (5, at(0, 9, 41), "#b", "wow zap wow"),          # credited to zap
    (6, at(0, 9, 42), "#b", "hi  there"),            # double space: the blank term
    (7, at(0, 9, 43), "#b", "hi  "),                 # trailing empty tokens dropped
    (8, at(0, 9, 44), "#c", "   "),                  # only spaces: no tokens
    (9, at(0, 9, 59, 999999), "#c", "zap\twow"),     # a tab does not split
    (10, at(0, 10, 0), "#a", "zap"),                 # end is exclusive
    (11, at(0, 19, 30), "#a", ""),                   # empty text is one empty token
    (12, at(0, 19, 31), "#a", " :]"),                # a leading empty token stays
    (13, at(0, 19, 32), "#c", "(?"),                 # terms are not patterns
    (14, at(0, 29, 45), "#a", "plain"),              # a window with no hits
    (15, at(0, 9, 50), "#z", "zap"),
    (16, at(0, 9, 51), "#z", None),                  # no text: left out
]
LEXICON = ["Zap", "zap", "WOW", ":]", "(?", ""]

W10, W20, W30 = us(at(0, 10, 0)), us(at(0, 20, 0)), us(at(0, 30, 0))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    rows = [(i, t, c, "u", None, None, x) for i, t, c, x in CHAT]
    spark.createDataFrame(rows, tables.CHAT_LINES).write.parquet(f"{path}/chat_lines.parquet")
    spark.createDataFrame(list(enumerate(LEXICON, 1)), tables.LEXICON_LINES).write.parquet(
        f"{path}/lexicon_lines.parquet")
    return path


def test_counts(spark, folder):
    assert spark_rows(wq.channel_message_counts(spark, folder)) == sorted([
        (W10, "#a", 3), (W10, "#b", 3), (W10, "#c", 2), (W10, "#z", 1),
        (W20, "#a", 2), (W20, "#c", 1), (W30, "#a", 1)], key=repr)
    assert spark_rows(wq.channel_hit_counts(spark, folder)) == sorted([
        (W10, "#a", 2), (W10, "#b", 2), (W10, "#z", 1), (W20, "#a", 2), (W20, "#c", 1)], key=repr)


def test_terms(spark, folder):
    assert spark_rows(wq.term_counts(spark, folder)) == sorted([
        (W10, "#a", "zap", 1), (W10, "#a", "wow", 1), (W10, "#b", "", 1), (W10, "#b", "zap", 1),
        (W10, "#z", "zap", 1), (W20, "#a", "", 1), (W20, "#a", ":]", 1), (W20, "#c", "(?", 1)], key=repr)
    assert spark_rows(wq.term_counts_all(spark, folder)) == sorted([
        (W10, "#a", "zap", 2), (W10, "#a", "wow", 1), (W10, "#b", "", 1), (W10, "#b", "wow", 1),
        (W10, "#b", "zap", 1), (W10, "#z", "zap", 1), (W20, "#a", "", 2), (W20, "#a", ":]", 1),
        (W20, "#c", "(?", 1)], key=repr)
    top = {(w, c): t for w, c, t, _ in spark_rows(wq.top_term_per_channel(spark, folder))}
    assert top == {(W10, "#a"): "zap", (W10, "#b"): "zap", (W10, "#z"): "zap", (W20, "#a"): ":]",
                   (W20, "#c"): "(?"}


def test_leaders_and_ties(spark, folder):
    assert spark_rows(wq.top_channel(spark, folder)) == sorted([(W10, "#b", 2), (W20, "#a", 2)], key=repr)
    assert spark_rows(wq.top_channel_no_blank(spark, folder)) == sorted([(W10, "#a", 2), (W20, "#c", 1)],
                                                                        key=repr)


def test_records_and_commands(spark, folder):
    recs = [r for r in spark_rows(rq.window_records(spark, folder)) if r[0] == W10]
    assert recs == sorted([
        (W10, "hostNewChannel", None, "#b"),
        (W10, "a_results", None, "TotalMemes,2"), (W10, "b_results", None, "TotalMemes,2"),
        (W10, "z_results", None, "TotalMemes,1"),
        (W10, "a_results", None, "TotalMsg,3"), (W10, "b_results", None, "TotalMsg,3"),
        (W10, "c_results", None, "TotalMsg,2"), (W10, "z_results", None, "TotalMsg,1")], key=repr)
    assert spark_rows(rq.host_commands(spark, folder, home="#home")) == sorted([
        (W10, "#home", ".host b"), (W20, "#home", ".host a")], key=repr)


def test_report(spark, folder):
    assert spark_rows(wq.history_report(spark, folder)) == sorted([
        (W10, "#a", 3, 2, "zap", False), (W10, "#b", 3, 2, "zap", True), (W10, "#c", 2, 0, None, False),
        (W10, "#z", 1, 1, "zap", False), (W20, "#a", 2, 2, ":]", True), (W20, "#c", 1, 1, "(?", False),
        (W30, "#a", 1, 0, None, False)], key=repr)
