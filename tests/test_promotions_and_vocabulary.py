"""Reports on promotions and on the words of the chat; small chats are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from chatpulse.plans import promotions as pq
from chatpulse.plans import vocabulary as vq
from chatpulse.sources import tables
from tests.conftest import assert_same_rows, data_dir, duck_connection, spark_rows

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(pq.promotion_effect, pq.PROMOTION_EFFECT_SQL),
                                       (pq.sampling_accuracy, pq.SAMPLING_ACCURACY_SQL),
                                       (vq.channel_signature_terms, vq.CHANNEL_SIGNATURE_TERMS_SQL),
                                       (vq.lexicon_candidates, vq.LEXICON_CANDIDATES_SQL)],
                         ids=["effect", "accuracy", "signature", "candidates"])
def test_report_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same_rows(query(spark, path), duck_connection(path), sql)


@pytest.fixture
def small(spark, tmp_path):
    """Writes ``(minute, second, channel, sender, text)`` as chat, with the one term ``zap``."""
    def write(rows):
        chat = [(i, DAY + dt.timedelta(minutes=m, seconds=s), c, w, None, None, t) for i, (m, s, c, w, t) in enumerate(rows)]
        spark.createDataFrame(chat, tables.CHAT_LINES).write.parquet(f"{tmp_path}/chat_lines.parquet")
        spark.createDataFrame([(1, "Zap")], tables.LEXICON_LINES).write.parquet(f"{tmp_path}/lexicon_lines.parquet")
        return str(tmp_path)
    return write


def at(minute):
    return int((DAY + dt.timedelta(minutes=minute)).timestamp() * 1_000_000)


def test_effect_of_two_promotions(spark, small):
    folder = small([(1, 0, "#b", "ann", "hi"), (9, 40, "#b", "bob", "zap"), (9, 59, "#a", "ann", "no"),
                    (10, 0, "#b", "ann", "hi"), (10, 1, "#b", "cat", "hi"), (12, 0, "#b", "cat", None),
                    (12, 0, "#a", "cat", "x"), (19, 59, "#a", "dan", "zap")])
    assert spark_rows(pq.promotion_effect(spark, folder)) == sorted([
        (at(10), "#b", 2, 2, 2, 2, 1, 3, 4), (at(20), "#a", 2, 0, 2, 0, 0, 4, 0)], key=repr)
    assert spark_rows(pq.sampling_accuracy(spark, folder)) == sorted([
        (at(10), "#b", 1, "#b", 1, True), (at(20), "#a", 1, "#a", 1, True)], key=repr)


def test_a_sample_can_miss_the_leader_or_everything(spark, small):
    folder = small([(1, 0, "#a", "x", "zap"), (2, 0, "#a", "x", "zap"), (9, 31, "#b", "x", "zap"),
                    (11, 0, "#c", "x", "zap")])
    assert spark_rows(pq.sampling_accuracy(spark, folder)) == sorted([
        (at(10), "#a", 2, "#b", 1, False), (at(20), "#c", 1, None, None, False)], key=repr)


def test_shouts_ignore_case_and_spaces(spark, small):
    folder = small([(0, 0, "#a", "ann", "  KEK kek  "), (0, 0, "#b", "bob", "kek"), (0, 0, "#b", "bob", "kek"),
                    (0, 0, "#a", "ann", "zap zap"), (0, 0, "#a", "ann", "kek!"), (0, 0, "#a", "ann", "kek no"),
                    (0, 0, "#a", "ann", " "), (0, 0, "#a", "ann", ""), (0, 0, "#a", "ann", None)])
    assert spark_rows(vq.lexicon_candidates(spark, folder)) == [(1, "kek", 2, 2, 3), (2, "kek!", 1, 1, 1)]


def test_lift_in_a_single_channel_is_one(spark, small):
    folder = small([(0, 0, "#a", "ann", "zap zap"), (0, 0, "#a", "ann", "no"), (0, 0, "#a", "ann", None)])
    assert spark_rows(vq.channel_signature_terms(spark, folder)) == [("#a", "zap", 1, 1.0)]
