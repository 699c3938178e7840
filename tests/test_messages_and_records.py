"""Message-level queries and record queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from chatpulse.plans import messages as mq
from chatpulse.plans import records as rq
from tests.conftest import assert_same_rows, data_dir, duck_connection

CASES = [
    (mq.lexicon_terms, mq.LEXICON_TERMS_SQL),
    (mq.normalized_messages, mq.NORMALIZED_MESSAGES_SQL),
    (mq.message_tokens, mq.MESSAGE_TOKENS_SQL),
    (mq.message_matches, mq.MESSAGE_MATCHES_SQL),
    (mq.hit_messages, mq.HIT_MESSAGES_SQL),
    (mq.credited_terms, mq.CREDITED_TERMS_SQL),
    (mq.chat_envelopes, mq.CHAT_ENVELOPES_SQL),
    (mq.sampled_messages, mq.SAMPLED_MESSAGES_SQL),
    (mq.message_dedup, mq.MESSAGE_DEDUP_SQL),
    (mq.term_totals, mq.TERM_TOTALS_SQL),
    (mq.daily_channel_summary, mq.DAILY_CHANNEL_SUMMARY_SQL),
    (mq.leader_share, mq.LEADER_SHARE_SQL),
    (rq.leader_records, rq.LEADER_RECORDS_SQL),
    (rq.hit_records, rq.HIT_RECORDS_SQL),
    (rq.message_records, rq.MESSAGE_RECORDS_SQL),
    (rq.window_result_records, rq.WINDOW_RESULT_RECORDS_SQL),
    (rq.host_commands, rq.HOST_COMMANDS_SQL),
    (rq.result_preview, rq.RESULT_PREVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same_rows(query(spark, path), duck_connection(path), sql)
