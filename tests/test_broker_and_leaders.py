"""Broker queries and leader sequences against DuckDB, and the look-back helper."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chatpulse.operators import sequence as sq
from chatpulse.plans import broker as bq
from chatpulse.plans import leaders as lq
from tests.conftest import assert_same_rows, data_dir, duck_connection, spark_rows

CASES = [
    (bq.decoded_messages, bq.DECODED_MESSAGES_SQL),
    (bq.rejected_messages, bq.REJECTED_MESSAGES_SQL),
    (bq.topic_offset_gaps, bq.TOPIC_OFFSET_GAPS_SQL),
    (lq.leader_changes, lq.LEADER_CHANGES_SQL),
    (lq.leader_streaks, lq.LEADER_STREAKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same_rows(query(spark, path), duck_connection(path), sql)


def test_offset_gaps_across_small_blocks(spark):
    path = data_dir("odd")
    assert_same_rows(bq.topic_offset_gaps(spark, path, block=3), duck_connection(path),
                     bq.TOPIC_OFFSET_GAPS_SQL)


def test_with_previous_matches_plain_lag(spark):
    rows = [(p, o) for p in ("a", "b") for o in (1, 2, 5, 9, 10, 17, 40, 41, 90)]
    df = spark.createDataFrame(rows, "p string, o long")
    got = sq.with_previous(df, ["p"], ["o"], ["o"], F.floor(F.col("o") / 8))
    want = {(p, o, prev) for p in ("a", "b") for o, prev in
            zip((1, 2, 5, 9, 10, 17, 40, 41, 90), (None, 1, 2, 5, 9, 10, 17, 40, 41))}
    assert set(spark_rows(got.select("p", "o", "prev_o"))) == want


def test_with_previous_keeps_equal_rows_and_null_keys(spark):
    orders = (1, 1, 2, 9, 9, 9, 30)
    df = spark.createDataFrame([(p, o) for p in ("a", None) for o in orders], "p string, o long")
    got = sq.with_previous(df, ["p"], ["o"], ["o"], F.floor(F.col("o") / 8))
    want = [(p, o, prev) for p in ("a", None) for o, prev in zip(orders, (None, *orders))]
    assert spark_rows(got.select("p", "o", "prev_o")) == sorted(want, key=repr)


def test_with_previous_shuffles_all_rows_only_once(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("p"), F.col("id").alias("o"))
    got = sq.with_previous(df, ["p"], ["o"], ["o"], F.floor(F.col("o") / 8))
    got.collect()
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Join" not in plan
    assert plan.count("ReusedExchange") == 1 and plan.count("- Exchange hashpartitioning") == 2


def test_fill_forward_carries_over_empty_buckets(spark):
    rows = [(1, 10), (2, None), (15, None), (16, 20), (33, None), (50, None)]
    df = spark.createDataFrame(rows, "t long, v long")
    got = sq.fill_forward(df, ["t"], "v", F.floor(F.col("t") / 8), out="f")
    assert set(spark_rows(got.select("t", "f"))) == {(1, 10), (2, 10), (15, 10), (16, 20), (33, 20), (50, 20)}


def test_offset_gaps_on_a_dump_with_holes(spark, tmp_path):
    """A made-up dump: holes inside partitions, a repeated record and NULL keys still count as present."""
    import datetime as dt

    from chatpulse.sources import tables
    ts = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    offsets = {("a", 0): [5, 6, 9, 10, 10, 14], ("a", 1): [0, 1, 2], ("b", 0): [100, 103]}
    rows = [(t, p, o, ts, 0, None if o == 9 else b"#" + t.encode(), b"x")
            for (t, p), offs in offsets.items() for o in offs]
    path = str(tmp_path)
    spark.createDataFrame(rows, tables.BROKER_RECORDS).write.parquet(f"{path}/topic_log.parquet")
    for block in (2, 1 << 20):
        got = spark_rows(bq.topic_offset_gaps(spark, path, block=block))
        assert got == sorted([("a", 0, 7, 8, 2), ("a", 0, 11, 13, 3), ("b", 0, 101, 102, 2)], key=repr)


def test_records_left_out_are_counted(spark, caplog):
    path = data_dir("odd")
    rejected = duck_connection(path).sql(bq.REJECTED_MESSAGES_SQL)
    want = dict(rejected.filter("source = 'topic_log'").aggregate("reason, count(*)").fetchall())
    assert want
    bq.decoded_messages(spark, path)
    assert {r.args[1]: r.args[0] for r in caplog.records if r.name == bq.__name__} == want
