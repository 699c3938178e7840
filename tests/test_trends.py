"""Hourly term trends and message bursts against their DuckDB statements."""

from __future__ import annotations

import pytest

from chatpulse.plans import trends as tq
from tests.conftest import assert_same_rows, data_dir, duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(tq.term_trends, tq.TERM_TRENDS_SQL),
                                       (tq.channel_bursts, tq.CHANNEL_BURSTS_SQL),
                                       (tq.repeated_texts, tq.REPEATED_TEXTS_SQL),
                                       (tq.top_senders, tq.TOP_SENDERS_SQL)],
                         ids=["term_trends", "channel_bursts", "repeated_texts", "top_senders"])
def test_trend_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same_rows(query(spark, path), duck_connection(path), sql)
