"""The ingest job: route captured chat into one topic folder per channel.

The live job joined 11 channels over three chat connections (4, 4 and 3
channels) and forwarded every message to its channel's topic.  Over stored
chat the same routing is a semi join with the chosen snapshot's subscription
followed by a write partitioned by topic.  Rows without a text are set aside
in their own folder and counted.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions import json_slots as js
from chatpulse.functions import records as rec
from chatpulse.operators import directory as dr
from chatpulse.session import fresh_dir
from chatpulse.sources import tables, topics

log = logging.getLogger(__name__)

ROUTED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("shard", T.IntegerType()),
])


@dataclass
class RoutingOutcome:
    """Where a routing run wrote its records, and what it set aside."""

    records_path: str
    set_aside_path: str
    set_aside_rows: int
    rejected_names: int = 0


def envelopes(chat: DataFrame) -> DataFrame:
    """Chat rows as topic records: topic, key (the channel), value (the text), timestamp."""
    return chat.select(rec.topic_of(F.col("channel")).alias("topic"), F.col("channel").alias("key"),
                       F.col("text").alias("value"), F.col("ts").alias("timestamp"))


def _set_aside(chat: DataFrame, path: str) -> int:
    chat.where(F.col("text").isNull()).select(*tables.CHAT_LINES.fieldNames()).write.parquet(path)
    return chat.sparkSession.read.schema(tables.CHAT_LINES).parquet(path).count()


def route(chat: DataFrame, out_dir: str, with_shard: bool = False) -> RoutingOutcome:
    """Write every chat row with a text to its channel's topic folder.

    With ``with_shard``, ``chat`` carries a ``shard`` column that each record keeps.
    """
    routed = chat.where(F.col("text").isNotNull())
    records = envelopes(routed)
    if with_shard:
        records = routed.select(rec.topic_of(F.col("channel")).alias("topic"), F.col("channel").alias("key"),
                                F.col("text").alias("value"), F.col("ts").alias("timestamp"),
                                F.col("shard").cast("int").alias("shard"))
    topics.write_by_topic(records, f"{out_dir}/records")
    set_aside = _set_aside(chat, f"{out_dir}/null_text")
    return RoutingOutcome(f"{out_dir}/records", f"{out_dir}/null_text", set_aside)


def routed_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route all chat into topic folders and read back the stored records."""
    out = out_dir or fresh_dir(spark, "routed-messages")
    outcome = route(tables.chat_lines(spark, data_dir), out)
    log.info("routed messages into %s; %d rows without text set aside in %s",
             outcome.records_path, outcome.set_aside_rows, outcome.set_aside_path)
    return topics.read_topics(spark, outcome.records_path, tables.ENVELOPE)


def connection_shards(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``channel, shard`` of a snapshot's subscription, and its rejected name slots."""
    parsed = dr.parsed_once(snapshot)
    slot_rows = dr.slots(parsed)
    subs = dr.subscriptions(slot_rows)
    shards = subs.select(F.concat(F.lit("#"), F.col("topic")).alias("channel"),
                         F.floor(F.col("pos") / dr.SHARD_SIZE).cast("int").alias("shard"))
    unreadable = parsed.where(F.col("status") != F.lit(js.OK))
    rejected = (unreadable.select("snapshot_id", F.lit(None).cast("long").alias("pos"))
                .unionByName(slot_rows.where((F.col("pos") < dr.SUBSCRIPTION_SLOTS) & ~F.col("is_string"))
                             .select("snapshot_id", "pos")))
    return shards, rejected


def run_ingest(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
               out_dir: str | None = None) -> RoutingOutcome:
    """Pick the snapshot's channels, shard them and route their chat.

    A subscription holds at most 11 channels, so it is read into the plan as
    a literal list: the channel test becomes an ``IN`` filter that the Parquet
    scan applies itself (skipping row groups whose channel range misses every
    followed channel), and the shard is a literal map lookup, with no join.
    """
    out = out_dir or fresh_dir(spark, "ingest")
    snapshot = dr.chosen(tables.directory_snapshots(spark, data_dir), snapshot_id)
    shards, rejected = connection_shards(snapshot)
    rejected.write.parquet(f"{out}/rejected_names")
    pairs = shards.limit(dr.SUBSCRIPTION_SLOTS + 1).collect()
    if len(pairs) > dr.SUBSCRIPTION_SLOTS:
        raise ValueError("a subscription holds at most 11 channels")
    channels = sorted(r.channel for r in pairs)
    shard_of = F.create_map(*[x for r in pairs for x in (F.lit(r.channel), F.lit(r.shard))]) if pairs else None
    chat = tables.chat_lines(spark, data_dir).where(F.col("channel").isin(channels))
    followed = chat.withColumn("shard", shard_of[F.col("channel")] if pairs else F.lit(None).cast("int"))
    outcome = route(followed, out, with_shard=True)
    outcome.rejected_names = spark.read.parquet(f"{out}/rejected_names").count()
    return outcome


def ingest_routing_job(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """The ingest job over stored chat; returns the records read back from the topic folders."""
    outcome = run_ingest(spark, data_dir, snapshot_id, out_dir)
    log.info("ingest: %d rejected name slots, %d rows without text set aside",
             outcome.rejected_names, outcome.set_aside_rows)
    return topics.read_topics(spark, outcome.records_path, ROUTED_SCHEMA)
