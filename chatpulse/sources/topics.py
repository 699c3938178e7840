"""Topic folders: a file-based stand-in for a message broker.

Records are written with one folder per topic (``topic=<name>``), so a reader
of one topic touches only its folder (partition pruning), and each record is
stored under its own topic and nowhere else.  Before a write, a ``REBALANCE``
hint lets adaptive execution split a busy topic over several tasks and merge
quiet ones, so a topic that carries a large share of the records does not end
up in one task, and quiet topics do not produce a file per task.

The same records can go to a Kafka cluster with :func:`kafka_writer`; the
reader and writer options follow Spark's Kafka connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.session import read_folders


def write_by_topic(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write records into one folder per value of their ``topic`` column.

    By default the folder must not exist yet, so no earlier output is replaced.
    """
    (records.hint("rebalance", "topic")
     .write.mode(mode).partitionBy("topic").parquet(path))


def read_topics(spark: SparkSession, path: str, schema: T.StructType,
                topics: list[str] | None = None) -> DataFrame:
    """Read records back from topic folders; ``topics`` prunes to those folders.

    ``schema`` must hold a ``topic`` string column, so topic names that look
    like numbers stay strings.
    """
    df = read_folders(spark, path, schema)
    if topics is not None:
        df = df.where(F.col("topic").isin(topics))
    return df.select(*schema.fieldNames())


# Header of a Kafka record that holds its event time, in microseconds since the epoch.
TIME_HEADER = "event_time_us"


def to_kafka(records: DataFrame, time: str = "timestamp") -> DataFrame:
    """Rows for Kafka's sink: each record goes to its ``topic`` and keeps its event time in a header.

    The sink itself stamps records with the time of sending.
    """
    at = F.unix_micros(time).cast("string").cast("binary")
    return records.select("topic", F.col("key").cast("binary"), F.col("value").cast("binary"),
                          F.array(F.struct(F.lit(TIME_HEADER).alias("key"), at.alias("value"))).alias("headers"))


def from_kafka(raw: DataFrame, time: str = "timestamp") -> DataFrame:
    """``topic, key, value`` as text and the event time, from rows of Kafka's source.

    A record of another producer, without the header, counts at the time it was sent.
    """
    header = F.try_element_at(F.filter("headers", lambda h: h["key"] == TIME_HEADER), F.lit(1))
    at = F.timestamp_micros(header["value"].cast("string").cast("long"))
    return raw.select("topic", F.col("key").cast("string"), F.col("value").cast("string"),
                      F.coalesce(at, F.col("timestamp")).alias(time))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str]) -> DataFrame:
    """Kafka's source over ``topics`` from their first record on, with headers."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .option("includeHeaders", "true").load())


def kafka_writer(records: DataFrame, bootstrap_servers: str):
    """Write ``topic, key, value`` rows to Kafka (batch); each row goes to its topic."""
    return (records.select("topic", F.col("key").cast("string"), F.col("value").cast("string"))
            .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers))
