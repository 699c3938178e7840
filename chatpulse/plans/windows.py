"""Per-window reports over the stored chat history.

Windows are the sampling windows (the last 30 seconds of every 10 minutes)
unless a query says otherwise.  Rows without a text are left out and repeated
deliveries count each time.  Every count is a partial-then-final hash
aggregate; the only joins are between aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import windows as W
from chatpulse.operators import tallies as tl
from chatpulse.plans.context import ChatHistory
from chatpulse.session import materialized

# ---------------------------------------------------------------- building blocks


def hit_counts(history: ChatHistory) -> DataFrame:
    """``window_end, channel, hits`` for every window and channel with a hit."""
    hits = history.with_hit(history.sampled()).where("is_hit")
    return hits.groupBy("window_end", "channel").agg(F.count(F.lit(1)).alias("hits"))


def message_counts(history: ChatHistory) -> DataFrame:
    """``window_end, channel, messages`` for every window and channel."""
    return (history.sampled().groupBy("window_end", "channel")
            .agg(F.count(F.lit(1)).alias("messages")))


def credited_counts(history: ChatHistory) -> DataFrame:
    """``window_end, channel, term, n``: hits credited to each term."""
    credited = history.with_credited_term(history.sampled())
    return (credited.where(F.col("term").isNotNull())
            .groupBy("window_end", "channel", "term").agg(F.count(F.lit(1)).alias("n")))


def containing_counts(history: ChatHistory) -> DataFrame:
    """``window_end, channel, term, n``: hits whose matches include each term."""
    exploded = history.exploded_matches(history.sampled())
    return exploded.groupBy("window_end", "channel", "term").agg(F.count(F.lit(1)).alias("n"))


def tallies(history: ChatHistory) -> DataFrame:
    """``window_end, channel, term, n`` with a NULL term for non-hits."""
    return tl.window_tallies(history.with_credited_term(history.sampled()))


def report(history: ChatHistory) -> DataFrame:
    """Per window and channel: messages, hits, top term and whether it led."""
    return tl.window_report(materialized(tallies(history)))


# ---------------------------------------------------------------- queries


def channel_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit messages per sampling window and channel; no row for zero hits."""
    return hit_counts(ChatHistory(spark, data_dir))


def channel_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages per sampling window and channel, blank texts included."""
    return message_counts(ChatHistory(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per window, channel and term, each hit credited to its last match."""
    return credited_counts(ChatHistory(spark, data_dir))


def term_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per window, channel and term, counting a hit for every term it holds."""
    return containing_counts(ChatHistory(spark, data_dir))


def top_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading channel of each sampling window: the one with most hit messages."""
    return tl.leaders(hit_counts(ChatHistory(spark, data_dir)))


def top_channel_no_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading channel per window when a blank lexicon line is not a term."""
    return tl.leaders(hit_counts(ChatHistory(spark, data_dir, keep_blank=False)))


def top_term_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's leading credited term per window."""
    return tl.top_terms(credited_counts(ChatHistory(spark, data_dir)))


def top_term_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's leading term per window when a hit counts for all its terms."""
    return tl.top_terms(containing_counts(ChatHistory(spark, data_dir)))


def channel_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, hits and the share of hits per window and channel."""
    history = ChatHistory(spark, data_dir)
    flagged = history.with_hit(history.sampled())
    return (flagged.groupBy("window_end", "channel")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if("is_hit").alias("hits"))
            .withColumn("hit_rate", F.col("hits").cast("double") / F.col("messages")))


def window_leader_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leader's hits against the runner-up's, per window with a hit."""
    hits = materialized(hit_counts(ChatHistory(spark, data_dir)))
    lead = tl.leaders(hits)
    others = (hits.alias("h").join(lead.select("window_end", F.col("channel").alias("leader")),
                                   "window_end")
              .where(F.col("channel") != F.col("leader"))
              .groupBy("window_end").agg(F.max("hits").alias("runner_up_hits")))
    return (lead.join(others, "window_end", "left")
            .select("window_end", "channel", "hits",
                    F.coalesce("runner_up_hits", F.lit(0)).cast("long").alias("runner_up_hits"))
            .withColumn("margin", F.col("hits") - F.col("runner_up_hits")))


def window_top_terms_global(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used terms across all channels in each window.

    Counts are per window and term; the first ``k`` are picked in two steps
    (``first_k``), so even a very large lexicon never puts a whole window's
    terms into one sort.
    """
    history = ChatHistory(spark, data_dir)
    per_term = (history.exploded_matches(history.sampled())
                .groupBy("window_end", "term").agg(F.count(F.lit(1)).alias("n")))
    top = tl.first_k(per_term, ["window_end"], [F.col("n").desc(), F.col("term").asc()], k)
    return top.select("window_end", F.col("rank").cast("int").alias("rank"), "term", "n")


def channel_activity_tumbling(spark: SparkSession, data_dir: str, size_s: int = 600) -> DataFrame:
    """Messages and hits per channel in every full window of ``size_s`` seconds."""
    history = ChatHistory(spark, data_dir)
    flagged = history.with_hit(history.messages())
    return (flagged.groupBy(W.tumbling_window_start(F.col("ts"), size_s).alias("window_start"), "channel")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_hit").alias("hits")))


def sliding_hit_counts(history: ChatHistory, length_s: int = 600, every_s: int = 30) -> DataFrame:
    """Hits per channel over the last ``length_s`` seconds, every ``every_s`` seconds.

    Hits are first counted per channel and ``every_s`` bucket, then each
    bucket is fanned out to the ``length_s / every_s`` windows that cover it,
    so the fan-out multiplies buckets, not messages.
    """
    if length_s % every_s:
        raise ValueError("the window length must be a multiple of its refresh interval")
    fan_out = length_s // every_s
    hits = history.with_hit(history.messages()).where("is_hit")
    buckets = (hits.groupBy(W.next_boundary(F.col("ts"), every_s).alias("bucket_end"), "channel")
               .agg(F.count(F.lit(1)).alias("hits")))
    step_us = every_s * W.MICROS_PER_SECOND
    return (buckets.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))))
            .withColumn("window_end", F.timestamp_micros(F.unix_micros("bucket_end") + F.col("k") * F.lit(step_us)))
            .groupBy("window_end", "channel").agg(F.sum("hits").alias("hits")))


def channel_hit_counts_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per channel over the last 10 minutes, refreshed every 30 seconds."""
    return sliding_hit_counts(ChatHistory(spark, data_dir))


def top_channel_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading channel over the last 10 minutes, refreshed every 30 seconds."""
    return tl.leaders(sliding_hit_counts(ChatHistory(spark, data_dir)))


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and channel: messages, hits, top term and the leader flag."""
    return report(ChatHistory(spark, data_dir))


# ---------------------------------------------------------------- SQL statements for DuckDB
#
# Independent statements of the reports above in DuckDB SQL, over views named
# after the stored tables.  They tokenise with list functions instead of
# Spark's split and lambdas, and pick arg-max rows with window functions, so
# they check the plans above by a different route.

# Common table expressions: terms, tokens, matches and sampling windows.
MATCHED_MESSAGES_SQL = """
WITH lexicon AS (
  SELECT list(DISTINCT lower(value)) AS terms FROM lexicon_lines WHERE value IS NOT NULL
),
tokenised AS (
  SELECT msg_id, ts, channel, sender, login, hostname, text,
         CASE WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(lower(text), ' '), ' ') END AS tokens
  FROM chat_lines WHERE text IS NOT NULL
),
term_seq AS (
  SELECT t.*, list_filter(tokens, lambda x: list_contains(l.terms, x)) AS seq
  FROM tokenised t, lexicon l
),
matched AS (
  SELECT msg_id, ts, channel, sender, login, hostname, text, tokens,
         list_filter(seq, lambda x, i: list_position(seq, x) = i) AS matches
  FROM term_seq
),
annotated AS (
  SELECT *, len(matches) > 0 AS is_hit,
         CASE WHEN len(matches) > 0 THEN matches[-1] END AS term,
         CASE WHEN epoch_us(ts) % 600000000 >= 570000000
              THEN make_timestamp((epoch_us(ts) // 600000000 + 1) * 600000000) END AS window_end
  FROM matched
),
sampled AS (SELECT * FROM annotated WHERE window_end IS NOT NULL)
"""

CHANNEL_HIT_COUNTS_SQL = MATCHED_MESSAGES_SQL + """
SELECT window_end, channel, count(*) AS hits FROM sampled WHERE is_hit GROUP BY ALL
"""

CHANNEL_MESSAGE_COUNTS_SQL = MATCHED_MESSAGES_SQL + """
SELECT window_end, channel, count(*) AS messages FROM sampled GROUP BY ALL
"""

TERM_COUNTS_SQL = MATCHED_MESSAGES_SQL + """
SELECT window_end, channel, term, count(*) AS n FROM sampled WHERE is_hit GROUP BY ALL
"""

TERM_COUNTS_ALL_SQL = MATCHED_MESSAGES_SQL + """
SELECT window_end, channel, m.term, count(*) AS n
FROM (SELECT window_end, channel, unnest(matches) AS term FROM sampled) m GROUP BY ALL
"""

TOP_CHANNEL_SQL = MATCHED_MESSAGES_SQL + """
SELECT window_end, channel, hits FROM (
  SELECT window_end, channel, count(*) AS hits FROM sampled WHERE is_hit GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, channel DESC) = 1
"""

TOP_CHANNEL_NO_BLANK_SQL = TOP_CHANNEL_SQL.replace(
    "FROM lexicon_lines WHERE value IS NOT NULL",
    "FROM lexicon_lines WHERE value IS NOT NULL AND value <> ''")

TOP_TERM_PER_CHANNEL_SQL = MATCHED_MESSAGES_SQL + """
SELECT window_end, channel, term, n FROM (
  SELECT window_end, channel, term, count(*) AS n FROM sampled WHERE is_hit GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY window_end, channel ORDER BY n DESC, term DESC) = 1
"""

TOP_TERM_ALL_SQL = MATCHED_MESSAGES_SQL + """
SELECT window_end, channel, term, n FROM (
  SELECT window_end, channel, m.term, count(*) AS n
  FROM (SELECT window_end, channel, unnest(matches) AS term FROM sampled) m GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY window_end, channel ORDER BY n DESC, term DESC) = 1
"""

CHANNEL_HIT_RATE_SQL = MATCHED_MESSAGES_SQL + """
SELECT window_end, channel, count(*) AS messages, count(*) FILTER (WHERE is_hit) AS hits,
       (count(*) FILTER (WHERE is_hit))::DOUBLE / count(*) AS hit_rate
FROM sampled GROUP BY ALL
"""

WINDOW_LEADER_MARGIN_SQL = MATCHED_MESSAGES_SQL + """
, ranked AS (
  SELECT window_end, channel, hits,
         row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, channel DESC) AS r
  FROM (SELECT window_end, channel, count(*) AS hits FROM sampled WHERE is_hit GROUP BY ALL))
SELECT a.window_end, a.channel, a.hits, coalesce(b.hits, 0) AS runner_up_hits,
       a.hits - coalesce(b.hits, 0) AS margin
FROM ranked a LEFT JOIN ranked b ON a.window_end = b.window_end AND b.r = 2
WHERE a.r = 1
"""

WINDOW_TOP_TERMS_GLOBAL_SQL = MATCHED_MESSAGES_SQL + """
SELECT window_end, rank, term, n FROM (
  SELECT window_end, term, n,
         row_number() OVER (PARTITION BY window_end ORDER BY n DESC, term ASC) AS rank
  FROM (SELECT window_end, m.term, count(*) AS n
        FROM (SELECT window_end, unnest(matches) AS term FROM sampled) m GROUP BY ALL))
WHERE rank <= 5
"""

CHANNEL_ACTIVITY_TUMBLING_SQL = MATCHED_MESSAGES_SQL + """
SELECT make_timestamp(epoch_us(ts) // 600000000 * 600000000) AS window_start, channel,
       count(*) AS messages, count(*) FILTER (WHERE is_hit) AS hits
FROM annotated GROUP BY ALL
"""

CHANNEL_HIT_COUNTS_SWAPPED_SQL = MATCHED_MESSAGES_SQL + """
SELECT make_timestamp((epoch_us(ts) // 30000000 + 1 + k) * 30000000) AS window_end, channel,
       count(*) AS hits
FROM annotated, range(20) r(k) WHERE is_hit GROUP BY ALL
"""

TOP_CHANNEL_SWAPPED_SQL = CHANNEL_HIT_COUNTS_SWAPPED_SQL.replace(
    "SELECT make_timestamp((epoch_us(ts) // 30000000 + 1 + k)",
    "SELECT window_end, channel, hits FROM (\nSELECT make_timestamp((epoch_us(ts) // 30000000 + 1 + k)"
) + """)
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, channel DESC) = 1
"""

HISTORY_WINDOW_REPORT_SQL = MATCHED_MESSAGES_SQL + """
, per_channel AS (
  SELECT window_end, channel, count(*) AS messages, count(*) FILTER (WHERE is_hit) AS hits
  FROM sampled GROUP BY ALL),
top AS (
  SELECT window_end, channel, term FROM (
    SELECT window_end, channel, term, count(*) AS n FROM sampled WHERE is_hit GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY window_end, channel ORDER BY n DESC, term DESC) = 1),
lead AS (
  SELECT window_end, channel FROM per_channel WHERE hits > 0
  QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, channel DESC) = 1)
SELECT p.window_end, p.channel, p.messages, p.hits, t.term AS top_term,
       l.channel IS NOT NULL AS is_leader
FROM per_channel p
LEFT JOIN top t ON t.window_end = p.window_end AND t.channel = p.channel
LEFT JOIN lead l ON l.window_end = p.window_end AND l.channel = p.channel
"""
