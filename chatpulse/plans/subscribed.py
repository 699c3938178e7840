"""Chat restricted to the channels a directory snapshot tells the jobs to follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import json_slots as js
from chatpulse.functions import records as rec
from chatpulse.functions import windows as W
from chatpulse.operators import directory as dr
from chatpulse.operators import sequence as sq
from chatpulse.operators import tallies as tl
from chatpulse.plans import windows as wq
from chatpulse.plans.context import ChatHistory
from chatpulse.session import materialized
from chatpulse.sources import tables


def subscription(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """``topic, pos`` of one snapshot (the first snapshot when ``snapshot_id`` is None).

    At most 11 rows by construction, which is what makes broadcasting it safe.
    """
    snaps = dr.chosen(tables.directory_snapshots(spark, data_dir), snapshot_id)
    return dr.subscriptions(dr.slots(dr.parsed(snaps))).select("topic", "pos")


def followed(chat: DataFrame, subs: DataFrame) -> DataFrame:
    """Chat rows whose channel, without its prefix, is a subscribed topic (a semi join)."""
    topics = F.broadcast(subs.select(F.col("topic").alias("_topic")))
    return chat.join(topics, rec.topic_of(F.col("channel")) == F.col("_topic"), "left_semi")


def subscribed_messages(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """The chat history of the channels followed per one directory snapshot."""
    return followed(tables.chat_lines(spark, data_dir), subscription(spark, data_dir, snapshot_id))


class _FollowedHistory(ChatHistory):
    def __init__(self, spark, data_dir, snapshot_id):
        super().__init__(spark, data_dir)
        self.snapshot_id = snapshot_id

    def chat(self) -> DataFrame:
        return followed(super().chat(), subscription(self.spark, self.data_dir, self.snapshot_id))


def subscribed_top_channel(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Among the followed channels, the one with most hit messages in each window."""
    return tl.leaders(wq.hit_counts(_FollowedHistory(spark, data_dir, snapshot_id)))


def governing_snapshots(windows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each ``window_end``, the parsable snapshot fetched last at or before it.

    An as-of lookup: windows and snapshots go on one timeline and each window
    takes the last snapshot id before it; among snapshots fetched at the same
    instant the greatest id wins.  Windows before the first snapshot get none.
    """
    timeline = (snapshots.select(F.col("fetched_at").alias("t"), F.lit(0).alias("kind"), "snapshot_id")
                .unionByName(windows.select(F.col("window_end").alias("t"), F.lit(1).alias("kind"),
                                            F.lit(None).cast("long").alias("snapshot_id"))))
    # Buckets of one sampling slide: a handful of snapshots and one window each.
    bucket = F.floor(F.unix_micros("t") / F.lit(W.SAMPLE_SLIDE_SECONDS * W.MICROS_PER_SECOND))
    filled = sq.fill_forward(timeline, ["t", "kind", "snapshot_id"], "snapshot_id", bucket, out="governing")
    return (filled.where((F.col("kind") == 1) & F.col("governing").isNotNull())
            .select(F.col("t").alias("window_end"), F.col("governing").alias("snapshot_id")))


def asof_subscribed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per window of the channels followed at the time, by the latest snapshot."""
    hits = materialized(wq.hit_counts(ChatHistory(spark, data_dir)))
    parsed = dr.parsed_once(tables.directory_snapshots(spark, data_dir))
    ok = parsed.where(F.col("status") == F.lit(js.OK)).select("snapshot_id", "fetched_at")
    gov = governing_snapshots(hits.select("window_end").distinct(), ok)
    subs = dr.subscriptions(dr.slots(parsed)).select("snapshot_id", "topic")
    return (hits.join(gov, "window_end")
            .join(subs, ["snapshot_id"])
            .where(rec.topic_of(F.col("channel")) == F.col("topic"))
            .select("window_end", "channel", "snapshot_id", "hits"))
