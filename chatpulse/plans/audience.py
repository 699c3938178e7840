"""Who chats where: visits, returning chatters, shared audiences and listed viewers.

Every chat row counts, with or without a text.  Senders and channels are
compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions import windows as W
from chatpulse.operators import directory as dr
from chatpulse.operators import sequence as sq
from chatpulse.operators import tallies as tl
from chatpulse.operators import visits as vs
from chatpulse.session import materialized
from chatpulse.sources import tables

VISIT_GAP_SECONDS = 1800
ENGAGEMENT_SECONDS = 600


def related_channels(spark: SparkSession, data_dir: str, snapshot_id: int | None = None, k: int = 5) -> DataFrame:
    """For each followed channel, the ``k`` channels whose audience overlaps most with its own.

    The overlap is the Jaccard similarity of the sets of senders.  Each sender
    carries the followed channels that they chat in, at most 11, so channels
    without a shared sender never meet.
    """
    followed = list(dr.followed_channels(tables.directory_snapshots(spark, data_dir), snapshot_id))
    audience = materialized(tables.chat_lines(spark, data_dir).select("channel", "sender").distinct())
    sizes = audience.groupBy("channel").agg(F.count(F.lit(1)).alias("size"))
    shared_by = audience.where(F.col("channel").isin(followed)).groupBy("sender").agg(
        F.collect_set("channel").alias("followed"))
    shared = (audience.withColumnRenamed("channel", "related").join(shared_by, "sender")
              .select("related", F.explode("followed").alias("channel")).where("related <> channel")
              .groupBy("channel", "related").agg(F.count(F.lit(1)).alias("shared")))
    either = F.col("size") + F.col("related_size") - F.col("shared")
    pairs = (shared.join(sizes, "channel")
             .join(sizes.toDF("related", "related_size"), "related")
             .select("channel", "related", "shared", (F.col("shared") / either).alias("overlap")))
    best = tl.first_k(pairs, ["channel"], [F.col("overlap").desc(), F.col("related").desc()], k)
    return best.select("channel", F.col("rank").cast("int"), "related", "shared", "overlap")


def chatter_visits(spark: SparkSession, data_dir: str, gap_s: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Each person's visits to a channel: messages less than ``gap_s`` seconds apart."""
    return vs.visits(tables.chat_lines(spark, data_dir), gap_s)


def chatter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and channel: chatters, new ones, and those of the day before who returned or stayed away.

    The chat is reduced to one row per chatter and day, which is compared with
    the chatter's day before.
    """
    day = F.floor(F.unix_micros("ts") / F.lit(W.MICROS_PER_DAY)).cast("int")
    days = tables.chat_lines(spark, data_dir).select("channel", "sender", day.alias("n")).distinct()
    before = F.lag("n").over(Window.partitionBy("channel", "sender").orderBy("n"))
    counts = days.withColumn("before", before).groupBy("channel", "n").agg(
        F.count(F.lit(1)).alias("chatters"), F.count_if(F.col("before").isNull()).alias("new_chatters"),
        F.count_if(F.col("before") == F.col("n") - 1).alias("returned"))
    order = Window.partitionBy("channel").orderBy("n")
    yesterday = F.when(F.lag("n").over(order) == F.col("n") - 1, F.lag("chatters").over(order)).otherwise(0)
    return counts.withColumn("stayed_away", yesterday - F.col("returned")).select(
        F.date_from_unix_date("n").cast("string").alias("day"), "channel", "chatters", "new_chatters", "returned",
        "stayed_away")


def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed channel's viewers next to the people who chat in the ten minutes after the listing.

    A message counts for every listing at most ten minutes older.  A chatter
    counts once for each listing: visits with a gap of ten minutes never leave
    ten minutes between two messages, so exactly one of a chatter's visits
    reaches into the ten minutes in which they write.
    """
    length = ENGAGEMENT_SECONDS * W.MICROS_PER_SECOND
    chat = tables.chat_lines(spark, data_dir)
    listed = materialized(dr.listed_streams(tables.directory_snapshots(spark, data_dir)))
    us = F.unix_micros("ts")
    messages = chat.select("channel", (us - length).alias("after"), us.alias("until"), F.lit(1).alias("messages"),
                           F.lit(0).alias("chatters"))
    chatters = vs.visits(chat, ENGAGEMENT_SECONDS).select(
        "channel", (F.unix_micros("visit_start") - length).alias("after"), F.unix_micros("visit_end").alias("until"),
        F.lit(0).alias("messages"), F.lit(1).alias("chatters"))
    counted = vs.add_covering(listed, messages.unionByName(chatters), ["channel"], "fetched_at",
                              ["messages", "chatters"], ENGAGEMENT_SECONDS)
    return counted.select("snapshot_id", "channel", "game", "viewers", "messages", "chatters", F.when(
        F.col("viewers") > 0, F.col("chatters") / F.col("viewers")).alias("chatters_per_viewer"))


def audience_flow(spark: SparkSession, data_dir: str, gap_s: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Where people go on to chat: moves from one channel to another less than ``gap_s`` seconds later.

    A sender's messages are put in order by slots of ``gap_s`` seconds, so that
    someone who writes a lot keeps many tasks busy.  Repeated deliveries are equal
    rows: they stand next to each other in that order, in one channel, and add no move.
    """
    gap = gap_s * W.MICROS_PER_SECOND
    chat = tables.chat_lines(spark, data_dir).select(
        "msg_id", "sender", "channel", F.unix_micros("ts").alias("us"))
    ordered = sq.with_previous(chat, ["sender"], ["us", "msg_id"], ["channel", "us"], F.floor(F.col("us") / F.lit(gap)))
    moves = ordered.where((F.col("prev_channel") != F.col("channel")) & (F.col("us") - F.col("prev_us") < gap))
    by_person = moves.groupBy(F.col("prev_channel").alias("from_channel"), F.col("channel").alias("to_channel"),
                              "sender").agg(F.count(F.lit(1)).alias("moves"))
    pairs = by_person.groupBy("from_channel", "to_channel").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("chatters"))
    return pairs.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_channel")))


# ---------------------------------------------------------------- SQL statements for DuckDB

CHATTER_VISITS_SQL = """
WITH marked AS (
  SELECT sender, channel, ts,
         coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 1800000000, true) AS starts
  FROM chat_lines WINDOW w AS (PARTITION BY sender, channel ORDER BY ts)),
numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY sender, channel ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit
  FROM marked)
SELECT sender, channel, make_timestamp(epoch_us(min(ts))) AS visit_start,
       make_timestamp(epoch_us(max(ts))) AS visit_end, count(*) AS messages
FROM numbered GROUP BY sender, channel, visit
"""

CHATTER_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT channel, sender, epoch_us(ts) // 86400000000 AS n FROM chat_lines),
counts AS (
  SELECT d.channel, d.n, count(*) AS chatters,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM days e WHERE e.channel = d.channel AND e.sender = d.sender AND e.n < d.n)) AS new_chatters,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM days e WHERE e.channel = d.channel AND e.sender = d.sender AND e.n = d.n - 1)) AS returned
  FROM days d GROUP BY ALL),
away AS (
  SELECT channel, n + 1 AS n, count(*) AS stayed_away FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM days e WHERE e.channel = d.channel AND e.sender = d.sender AND e.n = d.n + 1)
  GROUP BY ALL)
SELECT strftime(make_timestamp(n * 86400000000), '%Y-%m-%d') AS day, channel, chatters, new_chatters, returned,
       coalesce(stayed_away, 0) AS stayed_away
FROM counts LEFT JOIN away USING (channel, n)
"""

CHANNEL_ENGAGEMENT_SQL = """
WITH elements AS (
  SELECT snapshot_id, fetched_at, i, json_extract(body, '$.streams[' || i || ']') AS e
  FROM (SELECT snapshot_id, fetched_at, body,
               unnest(range(coalesce(json_array_length(body, '$.streams'), 0)::BIGINT)) AS i
        FROM directory_snapshots WHERE body IS NOT NULL AND json_valid(body))),
listed AS (
  SELECT snapshot_id, fetched_at, '#' || (e ->> '$.channel.name') AS channel,
         CASE WHEN json_type(e, '$.game') = 'VARCHAR' THEN e ->> '$.game' END AS game,
         CASE WHEN json_type(e, '$.viewers') IN ('UBIGINT', 'BIGINT') THEN (e ->> '$.viewers')::BIGINT END AS viewers
  FROM elements WHERE json_type(e, '$.channel.name') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, e ->> '$.channel.name' ORDER BY i) = 1)
SELECT snapshot_id, l.channel, game, viewers, count(c.ts) AS messages, count(DISTINCT c.sender) AS chatters,
       CASE WHEN viewers > 0 THEN count(DISTINCT c.sender) / viewers END AS chatters_per_viewer
FROM listed l LEFT JOIN chat_lines c
  ON c.channel = l.channel AND c.ts >= fetched_at AND c.ts < fetched_at + INTERVAL 10 MINUTE
GROUP BY snapshot_id, l.channel, game, viewers
"""

AUDIENCE_FLOW_SQL = """
WITH moves AS (
  SELECT sender, channel AS from_channel, lead(channel) OVER w AS to_channel, lead(us) OVER w - us AS wait
  FROM (SELECT DISTINCT msg_id, sender, channel, epoch_us(ts) AS us FROM chat_lines)
  WINDOW w AS (PARTITION BY sender ORDER BY us, msg_id))
SELECT from_channel, to_channel, count(*) AS moves, count(DISTINCT sender) AS chatters,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share
FROM moves WHERE to_channel <> from_channel AND wait < 1800000000 GROUP BY from_channel, to_channel
"""
