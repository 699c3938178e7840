"""The forecast of hits against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from chatpulse.plans import promotions as pq
from chatpulse.plans.windows import MATCHED_MESSAGES_SQL
from chatpulse.sources import tables
from tests.conftest import data_dir, duck_connection, duck_rows, spark_rows

SPAN = 600_000_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_the_mean_of_the_spans_before_and_beats_the_last_one(spark, folder):
    con = duck_connection(data_dir(folder))
    hits = {(c, s): n for c, s, n in duck_rows(con, MATCHED_MESSAGES_SQL + f"""
        SELECT channel, epoch_us(ts) // {SPAN}, count(*) FILTER (WHERE is_hit) FROM annotated GROUP BY ALL""")}
    begin, last = min(s for _, s in hits), max(s for _, s in hits)
    want, errors = [], [0, 0]
    for channel in {c for c, _ in hits}:
        first = min((s for (c, s), n in hits.items() if c == channel and n), default=last + 1)
        for span in range(max(first + 1, last - last % 144), last + 2):
            seen = [hits.get((channel, s), 0) for s in range(max(begin, span - pq.FORECAST_SPANS), span)]
            real = hits.get((channel, span), 0) if span <= last else None
            want.append((span * SPAN, channel, round(sum(seen) / len(seen), 9), real))
            if real is not None:
                errors[0] += (want[-1][2] - real) ** 2
                errors[1] += (seen[-1] - real) ** 2
    assert spark_rows(pq.promotion_forecast(spark, data_dir(folder))) == sorted(want, key=repr)
    assert errors[0] <= 0.8 * errors[1]


def test_forecast_of_a_history_without_chat_is_empty(spark, tmp_path):
    spark.createDataFrame([], tables.CHAT_LINES).write.parquet(str(tmp_path / "chat_lines.parquet"))
    spark.createDataFrame([(1, "kappa")], tables.LEXICON_LINES).write.parquet(str(tmp_path / "lexicon_lines.parquet"))
    assert pq.promotion_forecast(spark, str(tmp_path)).collect() == []


def test_later_chat_does_not_change_a_forecast(spark, tmp_path):
    # A made-up chat.
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(minutes=7 * i), "#c", "a", None, None, "kappa") for i in range(12)]
    found = []
    for name, chat in (("short", rows[:6]), ("long", rows)):
        spark.createDataFrame(chat, tables.CHAT_LINES).write.parquet(str(tmp_path / name / "chat_lines.parquet"))
        spark.createDataFrame([(1, "Kappa")], tables.LEXICON_LINES).write.parquet(str(tmp_path / name / "lexicon_lines.parquet"))
        found.append({r.span_start: r.forecast for r in pq.promotion_forecast(spark, str(tmp_path / name)).collect()})
    assert len(found[0]) == 4 and found[0].items() <= found[1].items()
