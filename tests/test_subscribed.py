"""Queries over followed channels, checked with an independent subscription and DuckDB."""

from __future__ import annotations

import json

import pytest

from chatpulse.plans import directory as dq
from chatpulse.plans import ingest as iq
from chatpulse.plans import subscribed as sq
from chatpulse.plans.windows import MATCHED_MESSAGES_SQL
from tests.conftest import assert_same_rows, data_dir, duck_connection, duck_rows, spark_rows


def _names(node, in_channel=False):
    """Recursive pre-order search for name slots (a second implementation)."""
    out = []
    if isinstance(node, Obj):
        for k, v in node:
            if in_channel and k == "name":
                out.append(v)
            out.extend(_names(v, in_channel or k == "channel"))
    elif isinstance(node, list):
        for v in node:
            out.extend(_names(v, in_channel))
    return out


class Obj(list):
    pass


def brute_subscriptions(con):
    subs = {}
    for sid, fetched, body in con.sql("SELECT snapshot_id, fetched_at, body FROM directory_snapshots").fetchall():
        if body is None:
            continue
        try:
            doc = json.loads(body, object_pairs_hook=Obj)
        except ValueError:
            continue
        names = _names(doc)[:11]
        subs[sid] = (fetched, sorted({n for n in names if isinstance(n, str)}))
    return subs


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_subscriptions_match_brute_force(spark, folder):
    path = data_dir(folder)
    subs = brute_subscriptions(duck_connection(path))
    got = {}
    for sid, topic, _ in spark_rows(dq.subscriptions(spark, path)):
        got.setdefault(sid, []).append(topic)
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, (_, v) in subs.items() if v}


def _topics_sql(topics):
    return "[" + ", ".join("'" + t.replace("'", "''") + "'" for t in topics) + "]"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subscribed_top_channel(spark, folder):
    path = data_dir(folder)
    con = duck_connection(path)
    subs = brute_subscriptions(con)
    topics = subs[min(subs)][1]
    sql = MATCHED_MESSAGES_SQL + f"""
    SELECT window_end, channel, hits FROM (
      SELECT window_end, channel, count(*) AS hits FROM sampled
      WHERE is_hit AND list_contains({_topics_sql(topics)}, substr(channel, 2)) GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, channel DESC) = 1
    """
    assert_same_rows(sq.subscribed_top_channel(spark, path), con, sql)
    msgs = f"SELECT * FROM chat_lines WHERE list_contains({_topics_sql(topics)}, substr(channel, 2))"
    assert_same_rows(sq.subscribed_messages(spark, path), con, msgs)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_asof_subscribed_hits(spark, folder):
    path = data_dir(folder)
    con = duck_connection(path)
    subs = brute_subscriptions(con)
    hits = duck_rows(con, MATCHED_MESSAGES_SQL +
                     "SELECT window_end, channel, count(*) FROM sampled WHERE is_hit GROUP BY ALL")
    snaps = sorted((int(f.timestamp() * 1_000_000), sid) for sid, (f, _) in subs.items())
    want = []
    for end, channel, n in hits:
        gov = [sid for f, sid in snaps if f <= end]
        if gov and channel[1:] in subs[gov[-1]][1]:
            want.append((end, channel, gov[-1], n))
    assert spark_rows(sq.asof_subscribed_hits(spark, path)) == sorted(want, key=repr)


def test_ingest_routes_followed_channels_with_shards(spark):
    path = data_dir("sf0.01")
    con = duck_connection(path)
    subs = brute_subscriptions(con)
    sid = min(subs)
    body = con.sql(f"SELECT body FROM directory_snapshots WHERE snapshot_id = {sid}").fetchall()[0][0]
    slots = _names(json.loads(body, object_pairs_hook=Obj))[:11]
    first = {}
    for i, n in enumerate(slots):
        if isinstance(n, str):
            first.setdefault(n, i // 4)
    cases = " ".join(f"WHEN '#{n}' THEN {s}" for n, s in first.items())
    sql = f"""SELECT substr(channel, 2), channel, text, ts, CASE channel {cases} END
              FROM chat_lines WHERE text IS NOT NULL AND list_contains({_topics_sql(['#' + n for n in first])}, channel)"""
    assert_same_rows(iq.ingest_routing_job(spark, path), con, sql)


def test_routed_messages_round_trip(spark):
    path = data_dir("odd")
    con = duck_connection(path)
    sql = "SELECT substr(channel, 2), channel, text, ts FROM chat_lines WHERE text IS NOT NULL"
    assert_same_rows(iq.routed_messages(spark, path), con, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_subscription_changes(spark, folder):
    path = data_dir(folder)
    subs = brute_subscriptions(duck_connection(path))
    order = sorted(subs, key=lambda sid: (subs[sid][0], sid))
    want = []
    for prev, cur in zip(order, order[1:]):
        a, b = set(subs[prev][1]), set(subs[cur][1])
        want += [(cur, prev, t, "added") for t in b - a] + [(cur, prev, t, "removed") for t in a - b]
    assert spark_rows(dq.subscription_changes(spark, path)) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_rank_history(spark, folder):
    path = data_dir(folder)
    con = duck_connection(path)
    seen = {}
    for sid, fetched, body in con.sql("SELECT snapshot_id, fetched_at, body FROM directory_snapshots").fetchall():
        try:
            doc = json.loads(body, object_pairs_hook=Obj) if body is not None else None
        except ValueError:
            continue
        if doc is None:
            continue
        for pos, name in enumerate(_names(doc)):
            if isinstance(name, str):
                s = seen.setdefault(name, {"snaps": set(), "best": pos, "times": []})
                s["snaps"].add(sid)
                s["best"] = min(s["best"], pos)
                s["times"].append(int(fetched.timestamp() * 1_000_000))
    want = sorted(((n, len(s["snaps"]), s["best"], min(s["times"]), max(s["times"])) for n, s in seen.items()),
                  key=repr)
    assert spark_rows(dq.directory_rank_history(spark, path)) == want
