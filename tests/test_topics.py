"""Topic folders keep odd topic names intact; the records are made up for the test."""

from __future__ import annotations

import datetime as dt

from chatpulse.sources import tables, topics
from tests.conftest import spark_rows


def test_odd_topic_names_round_trip(spark, tmp_path):
    ts = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    names = ["7", "007", "a/b", "x=y", "café", "sp ace", "%41"]
    rows = [(n, "#" + n, f"text {i}", ts) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, tables.ENVELOPE)
    path = str(tmp_path / "topics")
    topics.write_by_topic(df, path)
    assert spark_rows(topics.read_topics(spark, path, tables.ENVELOPE)) == spark_rows(df)
    only = spark_rows(topics.read_topics(spark, path, tables.ENVELOPE, topics=["007"]))
    assert only == [("007", "#007", "text 1", int(ts.timestamp() * 1_000_000))]


def test_existing_output_is_never_replaced(spark, tmp_path):
    import pytest
    df = spark.createDataFrame([("a", "#a", "x", None)], tables.ENVELOPE)
    path = str(tmp_path / "topics")
    topics.write_by_topic(df, path)
    with pytest.raises(Exception):
        topics.write_by_topic(df, path)


def most_tasks(spark, run):
    """What ``run`` returns, and the tasks of the largest listing of folders that it took."""
    listings = []
    status = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "list the topic folders")
    try:
        got = run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for job in status.getJobIdsForGroup("listing"):
        listings += [status.getStageInfo(s).numTasks for s in status.getJobInfo(job).stageIds]
    return got, max(listings)


def test_many_topic_folders_are_listed_by_few_tasks(spark, tmp_path):
    df = spark.range(50).selectExpr("'t' || id AS topic", "'k' AS key", "'v' AS value", "timestamp_seconds(id) AS timestamp")
    path = str(tmp_path / "topics")
    topics.write_by_topic(df, path)
    got, tasks = most_tasks(spark, lambda: topics.read_topics(spark, path, tables.ENVELOPE))
    assert tasks <= 8
    assert spark_rows(got) == spark_rows(df)
