"""Audience reports against SQL and against plain Python; small chats are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatpulse.operators.visits import add_covering, visits
from chatpulse.plans import audience as aq
from chatpulse.sources import tables
from tests.conftest import assert_same_rows, data_dir, duck_connection, duck_rows, spark_rows
from tests.test_subscribed import brute_subscriptions

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(aq.chatter_visits, aq.CHATTER_VISITS_SQL),
                                       (aq.chatter_retention, aq.CHATTER_RETENTION_SQL),
                                       (aq.channel_engagement, aq.CHANNEL_ENGAGEMENT_SQL),
                                       (aq.audience_flow, aq.AUDIENCE_FLOW_SQL)],
                         ids=["visits", "retention", "engagement", "flow"])
def test_audience_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same_rows(query(spark, path), duck_connection(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_related_channels_equal_all_pairs(spark, folder):
    con = duck_connection(data_dir(folder))
    people = {}
    for channel, sender in duck_rows(con, "SELECT DISTINCT channel, sender FROM chat_lines"):
        people.setdefault(channel, set()).add(sender)
    subs = brute_subscriptions(con)
    want = []
    for name in subs[min(s for s, (_, topics) in subs.items() if topics)][1]:
        own = people.get("#" + name, set())
        near = sorted(((len(own & p) / len(own | p), c.encode(), len(own & p)) for c, p in people.items()
                       if c != "#" + name and own & p), reverse=True)[:5]
        want += [("#" + name, i + 1, c.decode(), n, round(o, 9)) for i, (o, c, n) in enumerate(near)]
    assert spark_rows(aq.related_channels(spark, data_dir(folder))) == sorted(want, key=repr)


def test_visits_end_at_a_full_gap_and_late_rows_join_them(spark):
    minutes = [0, 29, 59, 58, 120, 90, 149.999, 200]
    rows = [("a", "#c", START + dt.timedelta(minutes=m)) for m in minutes] + [("a", "#d", START)]
    got = visits(spark.createDataFrame(rows, "sender string, channel string, ts timestamp"), 1800)
    times = [(round((r.visit_start.timestamp() - START.timestamp()) / 60, 3),
              round((r.visit_end.timestamp() - START.timestamp()) / 60, 3), r.messages)
             for r in got.where("channel = '#c'").orderBy("visit_start").collect()]
    assert times == [(0, 59, 4), (90, 90, 1), (120, 149.999, 2), (200, 200, 1)] and got.count() == 5


INTERVAL = st.tuples(st.sampled_from("ab"), st.integers(0, 80), st.integers(1, 50), st.integers(1, 3))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(INTERVAL, max_size=12), st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 120)), min_size=1,
                                                 max_size=12))
def test_points_get_the_sum_of_the_intervals_that_cover_them(spark, spans, asked):
    second = 1_000_000
    intervals = spark.createDataFrame([(k, a * second, (a + n) * second, x) for k, a, n, x in spans],
                                      "key string, after long, until long, amount long")
    points = spark.createDataFrame([(i, k, dt.datetime.fromtimestamp(t, dt.timezone.utc))
                                    for i, (k, t) in enumerate(asked)], "id long, key string, t timestamp")
    got = add_covering(points, intervals, ["key"], "t", ["amount"], slot_s=10).collect()
    assert {r.id: r.amount for r in got} == {
        i: sum(x for k2, a, n, x in spans if k2 == k and a < t <= a + n) for i, (k, t) in enumerate(asked)}


def test_repeated_deliveries_add_no_move(spark, tmp_path):
    """Made-up chat: copies lie in other files than their originals, also at the edges of half-hour slots."""
    rows = [(i, START + dt.timedelta(minutes=m), c, "ann", None, None, None)
            for i, (m, c) in enumerate([(0, "#a"), (29, "#b"), (31, "#a"), (31, "#b"), (61, "#a"), (70, "#a")])]
    for part in (rows, rows[1:], rows[:4]):
        spark.createDataFrame(part, tables.CHAT_LINES).write.mode("append").parquet(f"{tmp_path}/chat_lines.parquet")
    assert spark_rows(aq.audience_flow(spark, str(tmp_path))) == [("#a", "#b", 2, 1, 1.0), ("#b", "#a", 1, 1, 1.0)]
