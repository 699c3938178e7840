"""Declared schemas and readers for the stored tables.

Every reader passes its schema explicitly, so Spark never infers one and the
Parquet scan only touches the columns a plan selects (column pruning) and the
row groups its filters allow (predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chatpulse.session import table_path

CHAT_LINES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("login", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("text", T.StringType()),
])

# The record shape a message broker hands to a consumer.
BROKER_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

DIRECTORY_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LEXICON_LINES = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Topic records as the ingest job produces them.
ENVELOPE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def chat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages as delivered by the chat service (one row per delivery)."""
    return _read(spark, data_dir, "chat_lines", CHAT_LINES)


def topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dump of the broker's per-channel topics (raw key and value bytes)."""
    return _read(spark, data_dir, "topic_log", BROKER_RECORDS)


def directory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored responses of the live-stream directory."""
    return _read(spark, data_dir, "directory_snapshots", DIRECTORY_SNAPSHOTS)


def lexicon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emote and catchphrase list, one line per row."""
    return _read(spark, data_dir, "lexicon_lines", LEXICON_LINES)
