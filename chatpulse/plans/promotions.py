"""Whether promotion works: chat before and after each host command, and how good the sample is.

Sampling windows end every ten minutes, and so do the spans compared here.
Chat is therefore counted once per span, and a command is joined with the spans
on its two sides by equality.  Rows without a text are left out and repeated
deliveries count each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions import text as tx
from chatpulse.functions import windows as W
from chatpulse.plans.context import ChatHistory
from chatpulse.plans.windows import MATCHED_MESSAGES_SQL
from chatpulse.session import materialized

FORECAST_SPANS = 12


def _best(count: str, *others: str) -> Column:
    """The row with the greatest ``count``, and the greatest channel among equals; NULL if all are 0."""
    return F.max(F.when(F.col(count) > 0, F.struct(count, "channel", *others)))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat in each promoted channel in the ten minutes before and after its host command, next to all chat.

    New senders have no earlier message in the channel at all.  The chat is read
    once and reduced to one row per span, channel and sender; the first of a
    sender's rows in a channel is the span in which they are new.
    """
    history = ChatHistory(spark, data_dir)
    # Only messages in a sampling window are split into words.
    sampled_hit = F.when(W.in_sampling_window(F.col("ts")), tx.is_hit(tx.tokens(F.col("text")), history.terms))
    people = history.messages("sender").groupBy(
        "channel", "sender", W.next_boundary(F.col("ts")).alias("span_end")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(sampled_hit).alias("hits"))
    first = F.row_number().over(Window.partitionBy("channel", "sender").orderBy("span_end")) == 1
    spans = materialized(people.withColumn("is_new", first).groupBy("span_end", "channel").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("senders"),
        F.count_if("is_new").alias("new_senders"), F.sum("hits").alias("hits")))
    everywhere = spans.groupBy("span_end").agg(F.sum("messages").alias("all"), _best("hits").alias("leader"))
    promotions = everywhere.where("leader IS NOT NULL").select(
        F.col("span_end").alias("window_end"), F.col("leader.channel").alias("channel"), F.col("all").alias("all_before"))
    before = spans.select(F.col("span_end").alias("window_end"), "channel", F.col("messages").alias("messages_before"),
                          F.col("senders").alias("senders_before"))
    start = (F.col("span_end") - F.make_dt_interval(secs=F.lit(W.SAMPLE_SLIDE_SECONDS))).alias("window_end")
    after = spans.select(start, "channel", F.col("messages").alias("messages_after"),
                         F.col("senders").alias("senders_after"), "new_senders")
    all_after = everywhere.select(start, F.col("all").alias("all_after"))
    counts = ["messages_before", "messages_after", "senders_before", "senders_after", "new_senders", "all_before",
              "all_after"]
    return (promotions.join(before, ["window_end", "channel"]).join(after, ["window_end", "channel"], "left")
            .join(all_after, "window_end", "left")
            .select("window_end", "channel", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]))


def sampling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leader of each ten minutes next to the leader of the 30 seconds sampled from them.

    Both are picked from one count of the hits per span and channel.
    """
    history = ChatHistory(spark, data_dir)
    hits = history.with_hit(history.messages()).where("is_hit").groupBy(
        W.next_boundary(F.col("ts")).alias("window_end"), "channel").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(W.in_sampling_window(F.col("ts"))).alias("sampled"))
    spans = hits.groupBy("window_end").agg(_best("hits").alias("whole"), _best("sampled", "hits").alias("sample"))
    return spans.select(
        "window_end", F.col("whole.channel").alias("full_leader"), F.col("whole.hits").alias("full_hits"),
        F.col("sample.channel").alias("sample_leader"), F.col("sample.hits").alias("sample_leader_hits"),
        F.coalesce(F.col("whole.channel") == F.col("sample.channel"), F.lit(False)).alias("agrees"))


def promotion_forecast(spark: SparkSession, data_dir: str, look_back: int = FORECAST_SPANS) -> DataFrame:
    """Hits expected in each channel in the ten minutes to come, for every ten minutes of the latest day.

    The forecast is the mean of the ``look_back`` spans before, silent ones
    included, as far back as the chat goes.  Single spans hold few hits, so their
    mean tells more about the next one than the last span alone.  The chat is
    reduced to one row per channel and span; only the spans looked at are filled up.
    """
    history = ChatHistory(spark, data_dir)
    span = F.floor(F.unix_micros("ts") / F.lit(W.SAMPLE_SLIDE_SECONDS * W.MICROS_PER_SECOND)).alias("span")
    counts = materialized(history.with_hit(history.messages()).groupBy("channel", span).agg(
        F.count_if("is_hit").alias("hits")))
    begin, last = counts.agg(F.coalesce(F.min("span"), F.lit(0)), F.coalesce(F.max("span"), F.lit(0))).first()
    day = last - last % (W.MICROS_PER_DAY // W.MICROS_PER_SECOND // W.SAMPLE_SLIDE_SECONDS)
    lively = counts.where("hits > 0").groupBy("channel").agg(F.min("span").alias("first_hit"))
    spans = lively.withColumn("span", F.explode(F.sequence(F.lit(max(begin, day - look_back)), F.lit(last + 1))))
    filled = spans.join(counts, ["channel", "span"], "left").withColumn("hits", F.coalesce("hits", F.lit(0)))
    before = Window.partitionBy("channel").orderBy("span").rowsBetween(-look_back, -1)
    return filled.withColumn("forecast", F.avg("hits").over(before)).where(
        (F.col("span") >= day) & (F.col("span") > F.col("first_hit"))).select(
        F.timestamp_seconds(F.col("span") * W.SAMPLE_SLIDE_SECONDS).alias("span_start"), "channel", "forecast",
        F.when(F.col("span") <= last, F.col("hits")).alias("hits"))


# ---------------------------------------------------------------- SQL statements for DuckDB

PROMOTION_EFFECT_SQL = MATCHED_MESSAGES_SQL + """
, lead AS (
  SELECT window_end, channel FROM (
    SELECT window_end, channel, count(*) AS hits FROM sampled WHERE is_hit GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, channel DESC) = 1),
chat AS (SELECT make_timestamp(epoch_us(ts)) AS ts, channel, sender FROM chat_lines WHERE text IS NOT NULL),
first_seen AS (SELECT channel, sender, min(ts) AS seen FROM chat GROUP BY ALL)
SELECT l.window_end, l.channel,
       count(*) FILTER (WHERE c.channel = l.channel AND c.ts < l.window_end) AS messages_before,
       count(*) FILTER (WHERE c.channel = l.channel AND c.ts >= l.window_end) AS messages_after,
       count(DISTINCT c.sender) FILTER (WHERE c.channel = l.channel AND c.ts < l.window_end) AS senders_before,
       count(DISTINCT c.sender) FILTER (WHERE c.channel = l.channel AND c.ts >= l.window_end) AS senders_after,
       count(DISTINCT c.sender) FILTER (WHERE c.channel = l.channel AND f.seen >= l.window_end) AS new_senders,
       count(*) FILTER (WHERE c.ts < l.window_end) AS all_before,
       count(*) FILTER (WHERE c.ts >= l.window_end) AS all_after
FROM lead l
JOIN chat c ON c.ts >= l.window_end - INTERVAL 10 MINUTE AND c.ts < l.window_end + INTERVAL 10 MINUTE
JOIN first_seen f ON f.channel = c.channel AND f.sender = c.sender
GROUP BY l.window_end, l.channel
"""

SAMPLING_ACCURACY_SQL = MATCHED_MESSAGES_SQL + """
, spans AS (
  SELECT make_timestamp((epoch_us(ts) // 600000000 + 1) * 600000000) AS span_end, channel, count(*) AS hits
  FROM annotated WHERE is_hit GROUP BY ALL),
whole AS (
  SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY span_end ORDER BY hits DESC, channel DESC) = 1),
sample AS (
  SELECT window_end, channel FROM (
    SELECT window_end, channel, count(*) AS hits FROM sampled WHERE is_hit GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, channel DESC) = 1)
SELECT w.span_end AS window_end, w.channel AS full_leader, w.hits AS full_hits, s.channel AS sample_leader,
       p.hits AS sample_leader_hits, coalesce(w.channel = s.channel, false) AS agrees
FROM whole w LEFT JOIN sample s ON s.window_end = w.span_end
LEFT JOIN spans p ON p.span_end = w.span_end AND p.channel = s.channel
"""
