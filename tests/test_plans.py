"""Physical plan properties: pruning, pushdown, no Python on the message path, bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from chatpulse.plans import broker as bq
from chatpulse.plans import messages as mq
from chatpulse.plans import records as rq
from chatpulse.plans import subscribed as sq
from chatpulse.plans import windows as wq
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [wq.top_channel, wq.term_counts, wq.channel_hit_counts_swapped,
                                   mq.hit_messages, mq.daily_channel_summary, bq.decoded_messages])
def test_message_path_stays_in_the_jvm(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan
    assert len(re.findall(r"FileScan parquet", plan)) == 1


def test_scan_reads_only_needed_columns_with_pushed_filters(spark):
    plan = plan_of(wq.top_channel(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<ts:timestamp,channel:string,text:string>" in plan
    assert "IsNotNull(text)" in plan
    decoded = plan_of(bq.decoded_messages(spark, data_dir("sf0.01")))
    assert "IsNotNull(key)" in decoded and "IsNotNull(value)" in decoded


def test_subscription_is_broadcast(spark):
    plan = plan_of(sq.subscribed_top_channel(spark, data_dir("sf0.01")))
    assert "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_multi_output_queries_do_not_rescan_chat(spark):
    for df in (rq.window_records(spark, data_dir("sf0.01")), wq.history_report(spark, data_dir("sf0.01"))):
        assert "chat_lines" not in plan_of(df)


def test_window_records_count_without_sorting(spark, monkeypatch):
    summaries = []
    monkeypatch.setattr(rq, "materialized", lambda df: summaries.append(df) or df)
    rq.window_records(spark, data_dir("sf0.01"))
    assert "Sort" not in summaries[0]._jdf.queryExecution().executedPlan().toString()
