"""Windowed reports against their DuckDB statements, on clean and odd data."""

from __future__ import annotations

import pytest

from chatpulse.plans import windows as wq
from tests.conftest import assert_same_rows, data_dir, duck_connection

CASES = [
    (wq.channel_hit_counts, wq.CHANNEL_HIT_COUNTS_SQL),
    (wq.channel_message_counts, wq.CHANNEL_MESSAGE_COUNTS_SQL),
    (wq.term_counts, wq.TERM_COUNTS_SQL),
    (wq.term_counts_all, wq.TERM_COUNTS_ALL_SQL),
    (wq.top_channel, wq.TOP_CHANNEL_SQL),
    (wq.top_channel_no_blank, wq.TOP_CHANNEL_NO_BLANK_SQL),
    (wq.top_term_per_channel, wq.TOP_TERM_PER_CHANNEL_SQL),
    (wq.top_term_all, wq.TOP_TERM_ALL_SQL),
    (wq.channel_hit_rate, wq.CHANNEL_HIT_RATE_SQL),
    (wq.window_leader_margin, wq.WINDOW_LEADER_MARGIN_SQL),
    (wq.window_top_terms_global, wq.WINDOW_TOP_TERMS_GLOBAL_SQL),
    (wq.channel_activity_tumbling, wq.CHANNEL_ACTIVITY_TUMBLING_SQL),
    (wq.channel_hit_counts_swapped, wq.CHANNEL_HIT_COUNTS_SWAPPED_SQL),
    (wq.top_channel_swapped, wq.TOP_CHANNEL_SWAPPED_SQL),
    (wq.history_report, wq.HISTORY_WINDOW_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same_rows(query(spark, path), duck_connection(path), sql)


def test_preview_is_printed(spark, capsys):
    from chatpulse.plans import records as rq
    rows = rq.result_preview(spark, data_dir("odd")).collect()
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(rows)
    assert printed == sorted(printed, key=lambda line: line[:19])
