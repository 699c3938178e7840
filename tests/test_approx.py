"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from chatpulse.plans import messages as mq
from chatpulse.plans.windows import MATCHED_MESSAGES_SQL
from tests.conftest import data_dir, duck_connection, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_senders_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = {(d, c): n for d, c, n in duck_rows(duck_connection(path), """
        SELECT strftime(ts, '%Y-%m-%d'), channel, count(DISTINCT sender) FROM chat_lines GROUP BY ALL""")}
    got = {(d, c): n for d, c, n in spark_rows(mq.approx_distinct_senders(spark, path))}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_terms_within_bounds(spark, folder):
    path = data_dir(folder)
    exact = dict(duck_rows(duck_connection(path), MATCHED_MESSAGES_SQL + """
        SELECT m.term, count(*) FROM (SELECT unnest(matches) AS term FROM annotated) m GROUP BY ALL"""))
    total = sum(exact.values())
    got = spark_rows(mq.approx_top_terms(spark, path))
    assert len(got) == min(20, len(exact))
    assert len({t for t, _ in got}) == len(got)
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for term, est in got:
        assert abs(est - exact[term]) <= 0.001 * total
        assert exact[term] >= twentieth - 0.002 * total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_volume_quantiles_are_close_ranks(spark, folder):
    path = data_dir(folder)
    counts = {}
    for channel, n in duck_rows(duck_connection(path), """
            SELECT channel, count(*) FROM chat_lines
            WHERE text IS NOT NULL AND epoch_us(ts) % 600000000 >= 570000000
            GROUP BY channel, epoch_us(ts) // 600000000"""):
        counts.setdefault(channel, []).append(n)
    got = {c: (w, p50, p99) for c, w, p50, p99 in spark_rows(mq.approx_window_volume_quantiles(spark, path))}
    assert got.keys() == counts.keys()
    for channel, values in counts.items():
        values.sort()
        windows, p50, p99 = got[channel]
        assert windows == len(values)
        for q, est in ((0.5, p50), (0.99, p99)):
            slack = max(1, math.ceil(0.01 * len(values)))
            ranks = [i for i, v in enumerate(values) if v == est]
            target = q * (len(values) - 1)
            assert ranks and min(abs(r - target) for r in ranks) <= slack + 1, (channel, q)
