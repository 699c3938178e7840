"""Ingest, analytics and promotion side by side; the chat is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from chatpulse.functions import records as rec
from chatpulse.plans.records import RECORD_SCHEMA
from chatpulse.sources import tables, topics
from chatpulse.streaming import chain
from tests.conftest import spark_rows

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SHARDS = {"#a": 0, "#b": 0, "#c": 1}


def end(minute):
    return int((DAY + dt.timedelta(minutes=minute)).timestamp() * 1_000_000)


def chat(*rows):
    """``(minute, second, channel, text)`` as captured chat."""
    return [(i, DAY + dt.timedelta(minutes=m, seconds=s), c, "who", None, None, t)
            for i, (m, s, c, t) in enumerate(rows)]


FILES = [
    chat((9, 31, "#a", "zap"), (9, 31, "#a", "zap"), (9, 40, "#b", "ZAP zap"), (9, 41, "#b", "no"), (9, 50, "#a", None)),
    chat((9, 45, "#other", "zap"), (19, 40, "#b", "zap"), (9, 45, "#b", "zap"), (19, 41, "#a", "zap")),
    chat((25, 0, "#c", "no"), (29, 40, "#b", "no zapping")),
    chat((39, 59, "#b", "zap"), (40, 0, "#a", "zap")),
    chat((71, 0, "#c", "no")),
]
COMMANDS = [(end(10), "#home", ".host b"), (end(20), "#home", ".host b"), (end(40), "#home", ".host b")]
RECORDS = [
    (end(10), "a_results", None, "TotalMemes,2"), (end(10), "a_results", None, "TotalMsg,2"),
    (end(10), "b_results", None, "TotalMemes,2"), (end(10), "b_results", None, "TotalMsg,3"),
    (end(20), "a_results", None, "TotalMemes,1"), (end(20), "a_results", None, "TotalMsg,1"),
    (end(20), "b_results", None, "TotalMemes,1"), (end(20), "b_results", None, "TotalMsg,1"),
    (end(30), "b_results", None, "TotalMsg,1"),
    (end(40), "b_results", None, "TotalMemes,1"), (end(40), "b_results", None, "TotalMsg,1"),
    *[(end(m), "hostNewChannel", None, "#b") for m in (10, 20, 40)],
]


class Chain:
    """The three jobs over one set of folders."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def publish(self, i):
        df = self.spark.createDataFrame(FILES[i], tables.CHAT_LINES)
        df.coalesce(1).write.parquet(f"{self.folder}/chat/f{i}")

    def start(self, job):
        spark, f = self.spark, self.folder
        if job == "ingest":
            source = spark.readStream.schema(tables.CHAT_LINES).parquet(f"{f}/chat/*")
            return chain.start_ingest(source, SHARDS, f"{f}/topics", f"{f}/ingest")
        if job == "analytics":
            return chain.start_analytics(spark, f"{f}/topics", ["zap"], f"{f}/records", f"{f}/analytics",
                                         delay="20 minutes")
        return chain.start_promotion(chain.leaders_from_folders(spark, f"{f}/records"), f"{f}/commands",
                                     f"{f}/promotion")

    def commands(self):
        return spark_rows(chain.issued_commands(self.spark, f"{self.folder}/commands"))


def test_commands_appear_while_all_jobs_run(spark, tmp_path):
    jobs = Chain(spark, tmp_path)
    jobs.publish(0)
    running = [jobs.start(job) for job in ("promotion", "analytics", "ingest")]     # readers first
    try:
        for i in range(1, len(FILES)):
            jobs.publish(i)
            for query in reversed(running):
                query.processAllAvailable()
            if i == 3:                                                                  # 00:10 and 00:20 have closed
                assert jobs.commands() == COMMANDS[:2]
                assert all(query.isActive for query in running)
    finally:
        for query in running:
            query.stop()
    assert jobs.commands() == COMMANDS
    assert spark_rows(topics.read_topics(spark, f"{tmp_path}/records", RECORD_SCHEMA)) == sorted(RECORDS, key=repr)
    assert chain.set_aside_rows(spark, f"{tmp_path}/topics") == 1


@pytest.mark.parametrize("stopped", ["ingest", "analytics", "promotion"])
def test_a_job_that_stops_and_resumes_loses_and_repeats_nothing(spark, tmp_path, stopped):
    jobs = Chain(spark, tmp_path)
    running = {job: jobs.start(job) for job in ("ingest", "analytics", "promotion")}
    try:
        for i in range(len(FILES)):
            jobs.publish(i)
            running[stopped].stop()                     # wherever it is with the new file
            for job, query in running.items():
                if job != stopped:
                    query.processAllAvailable()
            running[stopped] = jobs.start(stopped)
        for query in running.values():
            query.processAllAvailable()
    finally:
        for query in running.values():
            query.stop()
    assert jobs.commands() == COMMANDS


def test_a_micro_batch_that_runs_again_adds_nothing(spark, tmp_path):
    """Analytics dies after writing its files, but before its checkpoint says so."""
    jobs = Chain(spark, tmp_path)
    for i in range(len(FILES)):
        jobs.publish(i)
    for job in ("ingest", "analytics"):
        query = jobs.start(job)
        query.processAllAvailable()
        query.stop()
    done = sorted((tmp_path / "analytics" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))[-1]
    for path in (done, done.with_name(f".{done.name}.crc")):
        path.unlink(missing_ok=True)
    for job in ("analytics", "promotion"):
        query = jobs.start(job)
        query.processAllAvailable()
        query.stop()
    assert jobs.commands() == COMMANDS


def test_kafka_rows_keep_their_event_time(spark):
    sent_at = DAY + dt.timedelta(minutes=47)
    leaders = spark.createDataFrame([(DAY, rec.LEADER_TOPIC, None, "#b")], RECORD_SCHEMA)
    sink = topics.to_kafka(leaders, "window_end").collect()
    # What Kafka's source returns for these records, and for one of another producer.
    schema = "topic string, key binary, value binary, timestamp timestamp, headers array<struct<key: string, value: binary>>"
    raw = spark.createDataFrame([(r.topic, r.key, r.value, sent_at, r.headers) for r in sink]
                                + [("a", b"#a", "é".encode(), sent_at, None)], schema)
    assert spark_rows(topics.from_kafka(raw, "window_end")) == sorted([
        (rec.LEADER_TOPIC, None, "#b", end(0)), ("a", "#a", "é", end(47))], key=repr)


def test_a_leader_sent_twice_gives_one_command(spark, tmp_path):
    row = spark.createDataFrame([(DAY, rec.LEADER_TOPIC, None, "#b")], RECORD_SCHEMA)
    for i in range(3):
        row.write.parquet(f"{tmp_path}/records/f{i}")
    leaders = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/records/*")
    chain.start_promotion(chain.once_a_window(leaders), f"{tmp_path}/commands", f"{tmp_path}/promotion",
                          trigger={"availableNow": True}).awaitTermination()
    assert spark_rows(chain.issued_commands(spark, f"{tmp_path}/commands")) == [(end(0), "#home", ".host b")]
