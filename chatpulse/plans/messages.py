"""Message-level views of the chat history and whole-history summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import records as rec
from chatpulse.functions import text as tx
from chatpulse.functions import windows as W
from chatpulse.operators import messages as msg
from chatpulse.plans.context import ChatHistory
from chatpulse.plans.windows import MATCHED_MESSAGES_SQL


def lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon as match terms: ``term`` and the first line it comes from."""
    return ChatHistory(spark, data_dir).terms_df()


def normalized_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with a text, lower-cased; everything else unchanged."""
    m = ChatHistory(spark, data_dir).messages()
    return m.select("msg_id", "ts", "channel", tx.lowered(F.col("text")).alias("text"))


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's words, split at single spaces like Java's ``split(" ")``."""
    m = ChatHistory(spark, data_dir).messages()
    return m.select("msg_id", tx.tokens(F.col("text")).alias("tokens"))


def message_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's distinct lexicon terms, in order of first appearance."""
    h = ChatHistory(spark, data_dir)
    return h.with_matches(h.messages()).select("msg_id", "matches")


def hit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat rows that hold at least one lexicon term as a whole word."""
    h = ChatHistory(spark, data_dir)
    chat = msg.usable(h.chat())
    return h.with_hit(chat).where("is_hit").drop("is_hit")


def credited_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit message with the one term it is credited to (its last match)."""
    h = ChatHistory(spark, data_dir)
    return (h.with_credited_term(h.messages()).where(F.col("term").isNotNull())
            .select("msg_id", "channel", "ts", "term"))


def chat_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message as a topic record: topic, key (the channel), value, timestamp."""
    m = ChatHistory(spark, data_dir).messages()
    return m.select(rec.topic_of(F.col("channel")).alias("topic"), F.col("channel").alias("key"),
                    F.col("text").alias("value"), F.col("ts").alias("timestamp"))


def sampled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inside a sampling window (NULL texts too), tagged with the window end."""
    chat = ChatHistory(spark, data_dir).chat().select("msg_id", "channel", "ts")
    return msg.sampled(chat).select("msg_id", "channel", "ts", "window_end")


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id: repeated deliveries are identical, any copy will do."""
    return ChatHistory(spark, data_dir).chat().dropDuplicates(["msg_id"])


def term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of every lexicon term over the whole history, unused terms with zeros.

    ``hits`` counts messages whose matches include the term, ``channels`` the
    distinct channels of such messages and ``credited`` the messages whose
    last match it is.
    """
    h = ChatHistory(spark, data_dir)
    exploded = (h.with_matches(h.messages().select("channel", "text")).select("channel", "matches")
                .select("channel", F.size("matches").alias("k"), F.posexplode("matches").alias("pos", "term")))
    per_term = (exploded.groupBy("term")
                .agg(F.count(F.lit(1)).alias("hits"),
                     F.count_distinct("channel").alias("channels"),
                     F.count_if(F.col("pos") == F.col("k") - 1).alias("credited")))
    return (h.terms_df().select("term").join(per_term, "term", "left")
            .select("term", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                              for c in ("hits", "channels", "credited")]))


def daily_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and channel: messages, hits, distinct senders and distinct terms.

    One scan: each message becomes one row per match (or one row without a
    term), and its first row carries the message and hit counts.  The two
    exact distinct counts are planned by Spark as one expanded aggregate with
    partial aggregation on ``(day, channel, sender)`` and ``(day, channel, term)``.
    """
    h = ChatHistory(spark, data_dir)
    rows = (h.with_matches(h.messages("sender"))
            .select(W.utc_day(F.col("ts")).alias("day"), "channel", "sender",
                    F.posexplode_outer("matches").alias("pos", "term")))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return (rows.groupBy("day", "channel")
            .agg(F.count_if(first).alias("messages"),
                 F.count_if(first & F.col("term").isNotNull()).alias("hits"),
                 F.count_distinct("sender").alias("senders"),
                 F.count_distinct("term").alias("terms")))


def approx_distinct_senders(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per UTC day and channel (HyperLogLog++).

    Every row counts, including rows without a text.  The sketch per group
    has a fixed size, so memory does not grow with the number of senders.
    """
    chat = ChatHistory(spark, data_dir).chat()
    return (chat.groupBy(W.utc_day(F.col("ts")).alias("day"), "channel")
            .agg(F.approx_count_distinct("sender", rsd).cast("double").alias("senders")))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 20,
                     max_items_tracked: int = 10_000) -> DataFrame:
    """Estimated ``k`` most used terms over the whole history, in one pass.

    A frequent-items sketch tracks at most ``max_items_tracked`` terms per
    task, so memory stays bounded however long the history is.
    """
    h = ChatHistory(spark, data_dir)
    used = h.exploded_matches(h.messages()).select("term")
    top = used.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("hits")))


def approx_window_volume_quantiles(spark: SparkSession, data_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Per channel: sampled windows with a message, and estimated p50 and p99 of their counts."""
    from chatpulse.plans.windows import message_counts
    counts = message_counts(ChatHistory(spark, data_dir))
    q = F.percentile_approx("messages", [0.5, 0.99], accuracy)
    return (counts.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("windows"), q.alias("q"))
            .select("channel", "windows", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p99")))


def leader_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: windows led and the share of all windows that had a leader."""
    from chatpulse.plans.leaders import window_leaders
    lead = window_leaders(spark, data_dir)
    per_channel = lead.groupBy("channel").agg(F.count(F.lit(1)).alias("windows_led"))
    total = lead.select(F.count(F.lit(1))).scalar()
    return per_channel.withColumn("share", F.col("windows_led").cast("double") / total)


# ---------------------------------------------------------------- SQL statements for DuckDB
# DuckDB statements of the queries above (exact ones only), over views named
# after the stored tables; the shared CTEs tokenise with list functions.


LEXICON_TERMS_SQL = """
SELECT lower(value) AS term, min(line_no) AS first_line
FROM lexicon_lines WHERE value IS NOT NULL GROUP BY 1
"""

NORMALIZED_MESSAGES_SQL = """
SELECT msg_id, make_timestamp(epoch_us(ts)) AS ts, channel, lower(text) AS text
FROM chat_lines WHERE text IS NOT NULL
"""

MESSAGE_TOKENS_SQL = MATCHED_MESSAGES_SQL + "SELECT msg_id, tokens FROM annotated"

MESSAGE_MATCHES_SQL = MATCHED_MESSAGES_SQL + "SELECT msg_id, matches FROM annotated"

HIT_MESSAGES_SQL = MATCHED_MESSAGES_SQL + """
SELECT msg_id, make_timestamp(epoch_us(ts)) AS ts, channel, sender, login, hostname, text
FROM annotated WHERE is_hit
"""

CREDITED_TERMS_SQL = MATCHED_MESSAGES_SQL + """
SELECT msg_id, channel, make_timestamp(epoch_us(ts)) AS ts, term FROM annotated WHERE is_hit
"""

CHAT_ENVELOPES_SQL = """
SELECT substr(channel, 2) AS topic, channel AS key, text AS value,
       make_timestamp(epoch_us(ts)) AS timestamp
FROM chat_lines WHERE text IS NOT NULL
"""

SAMPLED_MESSAGES_SQL = """
SELECT msg_id, channel, make_timestamp(epoch_us(ts)) AS ts,
       make_timestamp((epoch_us(ts) // 600000000 + 1) * 600000000) AS window_end
FROM chat_lines WHERE epoch_us(ts) % 600000000 >= 570000000
"""

MESSAGE_DEDUP_SQL = """
SELECT DISTINCT ON (msg_id) msg_id, make_timestamp(epoch_us(ts)) AS ts, channel, sender, login, hostname, text
FROM chat_lines
"""

TERM_TOTALS_SQL = MATCHED_MESSAGES_SQL + """
, used AS (
  SELECT u.term, u.channel, u.term = matches[-1] AS credited
  FROM (SELECT channel, matches, unnest(matches) AS term FROM annotated) u)
SELECT t.term, count(u.term) AS hits, count(DISTINCT u.channel) AS channels,
       count(u.term) FILTER (WHERE u.credited) AS credited
FROM (SELECT DISTINCT lower(value) AS term FROM lexicon_lines WHERE value IS NOT NULL) t
LEFT JOIN used u ON u.term = t.term
GROUP BY t.term
"""

DAILY_CHANNEL_SUMMARY_SQL = MATCHED_MESSAGES_SQL + """
, days AS (SELECT strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d') AS day, * FROM annotated)
SELECT d.day, d.channel, count(*) AS messages, count(*) FILTER (WHERE is_hit) AS hits,
       count(DISTINCT sender) AS senders,
       coalesce(max(t.terms), 0) AS terms
FROM days d
LEFT JOIN (SELECT day, channel, count(DISTINCT term) AS terms
           FROM (SELECT day, channel, unnest(matches) AS term FROM days) GROUP BY ALL) t
  ON t.day = d.day AND t.channel = d.channel
GROUP BY d.day, d.channel
"""

LEADER_SHARE_SQL = MATCHED_MESSAGES_SQL + """
, lead AS (
  SELECT window_end, channel FROM (
    SELECT window_end, channel, count(*) AS hits FROM sampled WHERE is_hit GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, channel DESC) = 1)
SELECT channel, count(*) AS windows_led, count(*)::DOUBLE / (SELECT count(*) FROM lead) AS share
FROM lead GROUP BY channel
"""
