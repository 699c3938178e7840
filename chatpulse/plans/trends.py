"""Trends over the whole chat history: hourly term use and message bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import windows as W
from chatpulse.operators import tallies as tl
from chatpulse.plans.context import ChatHistory
from chatpulse.session import materialized
from chatpulse.plans.windows import MATCHED_MESSAGES_SQL

HOUR_SECONDS = 3600
BURST_BUCKET_SECONDS = 30


def term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term and UTC hour: hit messages using it, the previous hour's count and the change.

    Every row with a text counts, repeated deliveries included.  The previous
    hour is found by an equi-join on ``hour - 1 h``, so there is no ordering
    step; an hour without use counts as zero.
    """
    h = ChatHistory(spark, data_dir)
    used = h.exploded_matches(h.messages().select("ts", "text"))
    # Both sides of the join read these counts, so the chat is scanned once.
    per_hour = materialized(used.groupBy("term", W.tumbling_window_start(F.col("ts"), HOUR_SECONDS).alias("hour"))
                            .agg(F.count(F.lit(1)).alias("hits")))
    earlier = per_hour.select("term", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                              F.col("hits").alias("previous_hits"))
    return (per_hour.join(earlier, ["term", "hour"], "left")
            .select("term", "hour", "hits", F.coalesce("previous_hits", F.lit(0)).alias("previous_hits"))
            .withColumn("change", F.col("hits") - F.col("previous_hits")))


def channel_bursts(spark: SparkSession, data_dir: str, factor: float = 3.0, floor: int = 5) -> DataFrame:
    """30-second buckets where a channel's message count jumps above its usual level.

    A bucket is a burst when it holds at least ``floor`` messages and at least
    ``factor`` times the channel's mean over the buckets in which it has
    messages.  Bucket counts are partial aggregates; the per-channel mean is
    an aggregate of those, joined back by channel.
    """
    h = ChatHistory(spark, data_dir)
    buckets = (h.messages().groupBy("channel", W.tumbling_window_start(F.col("ts"), BURST_BUCKET_SECONDS)
                                    .alias("bucket_start"))
               .agg(F.count(F.lit(1)).alias("messages")))
    usual = buckets.groupBy("channel").agg(F.avg("messages").alias("mean_messages"))
    return (buckets.join(usual, "channel")
            .where((F.col("messages") >= floor) & (F.col("messages") >= F.lit(factor) * F.col("mean_messages")))
            .select("channel", "bucket_start", "messages", "mean_messages"))


def repeated_texts(spark: SparkSession, data_dir: str, at_least: int = 3, window_s: int = 600) -> DataFrame:
    """Senders who post the same text at least ``at_least`` times in one 10-minute window.

    Bots and spammers repeat one line many times; repeats are counted per
    channel, sender, exact text and epoch-aligned window.  A hot line is a
    hot grouping key, which the partial aggregate collapses before the
    shuffle.
    """
    h = ChatHistory(spark, data_dir)
    counts = (h.messages("sender")
              .groupBy(W.tumbling_window_start(F.col("ts"), window_s).alias("window_start"),
                       "channel", "sender", "text")
              .agg(F.count(F.lit(1)).alias("posts")))
    return counts.where(F.col("posts") >= at_least)


def top_senders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day and channel, the ``k`` senders with most messages, with their hits.

    Ties go to the sender name in binary order.  Counts are partial
    aggregates per day, channel and sender; the ranking is two-step
    (``first_k``), so a channel with very many senders is never sorted in
    one task.
    """
    h = ChatHistory(spark, data_dir)
    per_sender = (h.with_hit(h.messages("sender"))
                  .groupBy(W.utc_day(F.col("ts")).alias("day"), "channel", "sender")
                  .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_hit").alias("hits")))
    top = tl.first_k(per_sender, ["day", "channel"], [F.col("messages").desc(), F.col("sender").asc()], k)
    return top.select("day", "channel", F.col("rank").cast("int").alias("rank"), "sender", "messages", "hits")


# ---------------------------------------------------------------- SQL statements for DuckDB

TERM_TRENDS_SQL = MATCHED_MESSAGES_SQL + """
, per_hour AS (
  SELECT m.term, make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS hour, count(*) AS hits
  FROM (SELECT ts, unnest(matches) AS term FROM annotated) m GROUP BY ALL)
SELECT a.term, a.hour, a.hits, coalesce(b.hits, 0) AS previous_hits, a.hits - coalesce(b.hits, 0) AS change
FROM per_hour a LEFT JOIN per_hour b ON b.term = a.term AND b.hour = a.hour - INTERVAL 1 HOUR
"""

CHANNEL_BURSTS_SQL = """
WITH buckets AS (
  SELECT channel, make_timestamp(epoch_us(ts) // 30000000 * 30000000) AS bucket_start, count(*) AS messages
  FROM chat_lines WHERE text IS NOT NULL GROUP BY ALL),
usual AS (SELECT channel, avg(messages) AS mean_messages FROM buckets GROUP BY channel)
SELECT b.channel, b.bucket_start, b.messages, u.mean_messages
FROM buckets b JOIN usual u USING (channel)
WHERE b.messages >= 5 AND b.messages >= 3.0 * u.mean_messages
"""

REPEATED_TEXTS_SQL = """
SELECT make_timestamp(epoch_us(ts) // 600000000 * 600000000) AS window_start, channel, sender, text,
       count(*) AS posts
FROM chat_lines WHERE text IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3
"""

TOP_SENDERS_SQL = MATCHED_MESSAGES_SQL + """
SELECT day, channel, rank::INTEGER AS rank, sender, messages, hits FROM (
  SELECT day, channel, sender, messages, hits,
         row_number() OVER (PARTITION BY day, channel ORDER BY messages DESC, sender ASC) AS rank
  FROM (SELECT strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d') AS day, channel, sender,
               count(*) AS messages, count(*) FILTER (WHERE is_hit) AS hits
        FROM annotated GROUP BY ALL))
WHERE rank <= 10
"""
