"""Ingest, analytics and promotion as three jobs that only share topics.

Ingest sends captured chat to one topic per followed channel.  Analytics reads
those topics, counts messages and hits in every sampling window, and sends the
counts to the channels' results topics and each window's leader to the leader
topic.  Promotion reads the leader topic and issues one host command per window.

Each job starts on its own, in any order, and resumes from its own checkpoint.
Topics are folders written by Spark's file sink, whose commit log tells the next
job which files count.  So a micro-batch that fails and runs again adds nothing
twice, and no job needs to remember what it has seen.  With Kafka in between,
records can be sent twice after a failure; see :func:`leaders_from_kafka`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions import records as rec
from chatpulse.functions import windows as W
from chatpulse.operators import matching as mt
from chatpulse.plans.records import DEFAULT_HOME, RECORD_SCHEMA, command_rows
from chatpulse.session import ensure_dir
from chatpulse.sources import tables, topics

# Topic for messages without a text.  Readers tell them by their missing value, not by this name.
SET_ASIDE_TOPIC = "null.text"

CHAT_RECORD = T.StructType([*tables.ENVELOPE.fields, T.StructField("shard", T.IntegerType())])
COMMAND = "window_end timestamp, target string, command string"


def _to_topics(records: DataFrame, folder: str, checkpoint: str, trigger: dict | None, kafka_servers: str | None,
               time: str) -> StreamingQuery:
    """Send each record to its topic: a folder under ``folder``, or a Kafka topic."""
    if kafka_servers:
        writer = topics.to_kafka(records, time).writeStream.format("kafka").option(
            "kafka.bootstrap.servers", kafka_servers)
    else:
        writer = records.writeStream.format("parquet").option("path", folder).partitionBy("topic")
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _topic_folders(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    ensure_dir(spark, folder)  # the job that writes there may start later
    # Streams read a folder's columns by position, with the one that names the folders last.
    stored = T.StructType([*[f for f in schema if f.name != "topic"], schema["topic"]])
    return spark.readStream.schema(stored).parquet(folder)


# ---------------------------------------------------------------- ingest


def topic_records(chat: DataFrame, shards: Mapping[str, int]) -> DataFrame:
    """The followed channels' messages as topic records; those without a text go to a topic of their own."""
    shard = F.create_map(*[F.lit(x) for item in shards.items() for x in item])[F.col("channel")] if shards else F.lit(0)
    topic = F.when(F.col("text").isNull(), SET_ASIDE_TOPIC).otherwise(rec.topic_of(F.col("channel")))
    return chat.where(F.col("channel").isin(list(shards))).select(
        topic.alias("topic"), F.col("channel").alias("key"), F.col("text").alias("value"),
        F.col("ts").alias("timestamp"), shard.cast("int").alias("shard"))


def start_ingest(chat: DataFrame, shards: Mapping[str, int], topics_dir: str, checkpoint: str,
                 trigger: dict | None = None, kafka_servers: str | None = None) -> StreamingQuery:
    """Send a stream of captured chat to its channels' topics.

    ``shards`` names the channels to follow and each one's connection shard.
    """
    return _to_topics(topic_records(chat, shards), topics_dir, checkpoint, trigger, kafka_servers, "timestamp")


def set_aside_rows(spark: SparkSession, topics_dir: str) -> int:
    """How many messages ingest has set aside so far because they had no text."""
    return spark.read.schema(CHAT_RECORD).parquet(topics_dir).where(F.col("value").isNull()).count()


# ---------------------------------------------------------------- analytics


def _leader(channels: Column) -> Column:
    """The channel with most hits, the greatest name among equals; NULL without a hit."""
    hit = F.filter(channels, lambda c: c["hits"] > 0)
    return F.array_max(F.transform(hit, lambda c: F.struct(c["hits"].alias("hits"), c["channel"].alias("channel"))))[
        "channel"]


def _record(topic: Column, value: Column) -> Column:
    return F.struct(topic.alias("topic"), rec.null_key().alias("key"), value.alias("value"))


def window_records(records: DataFrame, terms: Sequence[str], delay: str) -> DataFrame:
    """Leader, hit and message records of every closed sampling window, from a stream of topic records.

    Messages are counted per window and channel first; what a window then gathers
    is one row for each followed channel, of which there are at most 11.  A
    record that comes more than ``delay`` behind the newest one may be left out.
    """
    slide = f"{W.SAMPLE_SLIDE_SECONDS} seconds"
    sampled = (records.where(F.col("value").isNotNull()).withWatermark("timestamp", delay)
               .where(W.in_sampling_window(F.col("timestamp"))))
    counts = (mt.with_hit(sampled, terms, "value")
              .groupBy(F.window("timestamp", slide).alias("w"), F.col("key").alias("channel"))
              .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_hit").alias("hits")))
    windows = (counts.groupBy(F.window(F.window_time("w"), slide).alias("w"))
               .agg(F.collect_list(F.struct("channel", "messages", "hits")).alias("channels")))
    leader = _leader(F.col("channels"))
    sent = F.concat(
        F.filter(F.array(_record(F.lit(rec.LEADER_TOPIC), leader)), lambda r: r["value"].isNotNull()),
        F.transform(F.filter("channels", lambda c: c["hits"] > 0), lambda c: _record(
            rec.results_topic(c["channel"]), rec.count_value(rec.HITS_PREFIX, c["hits"]))),
        F.transform("channels", lambda c: _record(
            rec.results_topic(c["channel"]), rec.count_value(rec.MESSAGES_PREFIX, c["messages"]))))
    return windows.select(F.col("w.end").alias("window_end"), F.inline(sent))


def start_analytics(spark: SparkSession, topics_dir: str, terms: Sequence[str], records_dir: str, checkpoint: str, *,
                    delay: str, trigger: dict | None = None) -> StreamingQuery:
    """Read the channels' topic folders and send each closed window's records to their topics."""
    records = _topic_folders(spark, topics_dir, CHAT_RECORD)
    return _to_topics(window_records(records, terms, delay), records_dir, checkpoint, trigger, None, "window_end")


def start_analytics_on_kafka(spark: SparkSession, kafka_servers: str, channels: Sequence[str], terms: Sequence[str],
                             checkpoint: str, *, delay: str, trigger: dict | None = None) -> StreamingQuery:
    """The same between Kafka topics; ``channels`` are those that ingest follows."""
    raw = topics.kafka_stream(spark, kafka_servers, [c[1:] for c in channels])
    return _to_topics(window_records(topics.from_kafka(raw), terms, delay), "", checkpoint, trigger, kafka_servers,
                      "window_end")


# ---------------------------------------------------------------- promotion


def leaders_from_folders(spark: SparkSession, records_dir: str) -> DataFrame:
    """The leader topic as a stream, from the folder that analytics writes to."""
    return _topic_folders(spark, records_dir, RECORD_SCHEMA).where(F.col("topic") == rec.LEADER_TOPIC)


def leaders_from_kafka(spark: SparkSession, kafka_servers: str) -> DataFrame:
    """The leader topic as a stream from Kafka; a leader sent again within a day is dropped."""
    return once_a_window(topics.from_kafka(topics.kafka_stream(spark, kafka_servers, [rec.LEADER_TOPIC]), "window_end"))


def once_a_window(leaders: DataFrame) -> DataFrame:
    """Leader records without repeats of a window that come within a day of it."""
    return leaders.withWatermark("window_end", "1 day").dropDuplicatesWithinWatermark(["window_end"])


def start_promotion(leaders: DataFrame, commands_dir: str, checkpoint: str, home: str = DEFAULT_HOME,
                    trigger: dict | None = None) -> StreamingQuery:
    """Issue a host command to ``home`` for every leader record, as it appears."""
    writer = (command_rows(leaders, home).writeStream.format("parquet").outputMode("append")
              .option("path", commands_dir).option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()


def issued_commands(spark: SparkSession, commands_dir: str) -> DataFrame:
    """The commands issued so far."""
    ensure_dir(spark, commands_dir)
    return spark.read.schema(COMMAND).parquet(commands_dir)
