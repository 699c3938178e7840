"""Properties of the windowed counts on generated chat, and of the top-k helper."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatpulse.operators import matching as mt
from chatpulse.operators import messages as msg
from chatpulse.operators import tallies as tl
from tests.conftest import spark_rows

TERMS = sorted({"zap", "wow", "", ":]"})
WORDS = st.sampled_from(["zap", "ZAP", "wow", "zap!", ":]", "", " ", "hi", "x"])
BASE = dt.datetime(2026, 11, 2, 0, 9, 0, tzinfo=dt.timezone.utc)

MESSAGES = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 3000), st.lists(WORDS, max_size=6).map(" ".join)),
    min_size=1, max_size=60)


def frame(spark, rows, parts):
    data = [(i, BASE + dt.timedelta(seconds=s / 10), f"#c{c}", text) for i, (c, s, text) in enumerate(rows)]
    return spark.createDataFrame(data, "msg_id long, ts timestamp, channel string, text string").repartition(parts)


@settings(max_examples=12, deadline=None)
@given(MESSAGES)
def test_counts_are_consistent_and_ignore_partitioning(spark, rows):
    results = []
    for parts in (1, 5):
        sampled = msg.sampled(frame(spark, rows, parts))
        tallies = tl.window_tallies(mt.with_credited_term(sampled, TERMS))
        summary = spark_rows(tl.channel_summary(tallies).select("window_end", "channel", "messages", "hits"))
        credited = spark_rows(tallies.where("term IS NOT NULL")
                              .groupBy("window_end", "channel").agg(F.sum("n")))
        hits = {(w, c): h for w, c, _, h in summary if h > 0}
        assert all(h <= m for _, _, m, h in summary)
        assert dict(((w, c), n) for w, c, n in credited) == hits
        results.append(summary)
    assert results[0] == results[1]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.text("abcxyz", max_size=3)), min_size=1, max_size=80),
       st.integers(1, 6))
def test_first_k_equals_plain_ranking(spark, rows, k):
    df = spark.createDataFrame(rows, "g int, v string")
    got = spark_rows(tl.first_k(df, ["g"], [F.col("v")], k, spread=4).select("g", "v", "rank"))
    w = Window.partitionBy("g").orderBy("v")
    plain = spark_rows(df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    # Equal values may swap ranks; compare the kept values and the rank numbers per group.
    assert sorted((g, v) for g, v, _ in got) == sorted((g, v) for g, v, _ in plain)
    assert sorted((g, r) for g, _, r in got) == sorted((g, r) for g, _, r in plain)
