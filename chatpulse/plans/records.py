"""Result records: what the analytics publish for each sampling window.

Three record sets, all with a NULL key:

* the leader record, on the hosting topic, whose value is the leading channel;
* a hit record per channel with hits, ``TotalMemes,<hits>`` on ``<name>_results``;
* a message record per channel with messages, ``TotalMsg,<messages>`` on the same topic.

A channel without hits gets no hit record, and a window without hits no leader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions import records as rec
from chatpulse.operators import tallies as tl
from chatpulse.plans import windows as wq
from chatpulse.plans.context import ChatHistory
from chatpulse.plans.windows import MATCHED_MESSAGES_SQL
from chatpulse.session import fresh_dir, materialized
from chatpulse.sources import topics

# Default home channel of the promotion bot.
DEFAULT_HOME = "#home"

RECORD_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def leader_rows(leaders: DataFrame) -> DataFrame:
    """Leader records from ``window_end, channel`` rows."""
    return leaders.select("window_end", F.lit(rec.LEADER_TOPIC).alias("topic"),
                          rec.null_key().alias("key"), F.col("channel").alias("value"))


def hit_rows(hit_counts: DataFrame) -> DataFrame:
    """Hit records from ``window_end, channel, hits`` rows (hits > 0)."""
    return hit_counts.where(F.col("hits") > 0).select(
        "window_end", rec.results_topic(F.col("channel")).alias("topic"), rec.null_key().alias("key"),
        rec.count_value(rec.HITS_PREFIX, F.col("hits")).alias("value"))


def message_rows(message_counts: DataFrame) -> DataFrame:
    """Message records from ``window_end, channel, messages`` rows."""
    return message_counts.select(
        "window_end", rec.results_topic(F.col("channel")).alias("topic"), rec.null_key().alias("key"),
        rec.count_value(rec.MESSAGES_PREFIX, F.col("messages")).alias("value"))


def command_rows(leader_records: DataFrame, home: str = DEFAULT_HOME) -> DataFrame:
    """One host command per leader record, even when the leader did not change."""
    return leader_records.select("window_end", F.lit(home).alias("target"),
                                 rec.host_command(F.col("value")).alias("command"))


def summary_records(summary: DataFrame) -> DataFrame:
    """All three record sets from one per-window, per-channel summary.

    ``summary`` holds ``window_end, channel, messages, hits``; the summary is
    computed once and the three sets are projections of it.
    """
    lead = tl.leaders(summary.select("window_end", "channel", "hits"))
    return (leader_rows(lead)
            .unionByName(hit_rows(summary))
            .unionByName(message_rows(summary)))


def leader_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leader record of each sampling window with a hit."""
    return leader_rows(tl.leaders(wq.hit_counts(ChatHistory(spark, data_dir))))


def hit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and channel with hits, a ``TotalMemes`` record."""
    return hit_rows(wq.hit_counts(ChatHistory(spark, data_dir)))


def message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and channel with messages, a ``TotalMsg`` record."""
    return message_rows(wq.message_counts(ChatHistory(spark, data_dir)))


def window_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leader, hit and message records for every sampling window (not written)."""
    summary = tl.channel_summary(wq.tallies(ChatHistory(spark, data_dir)))
    return summary_records(materialized(summary.select("window_end", "channel", "messages", "hits")))


def window_result_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the analytics output over the stored history and publish it.

    Each record is written under the folder of its own topic in ``out_dir``
    (a new folder under the shared checkpoint folder by default); the result
    is what is read back from there.
    """
    out = out_dir or fresh_dir(spark, "window-result-records")
    topics.write_by_topic(window_records(spark, data_dir), out)
    return topics.read_topics(spark, out, RECORD_SCHEMA)


def host_commands(spark: SparkSession, data_dir: str, home: str = DEFAULT_HOME) -> DataFrame:
    """A host command to ``home`` for each window's leader over the stored history."""
    return command_rows(leader_records(spark, data_dir), home)


def preview_rows(hit_counts: DataFrame, leaders: DataFrame, top_terms: DataFrame,
                 limit: int = 10) -> DataFrame:
    """The first ``limit`` rows of each window's hits, leader and top terms.

    Rows are ordered by channel, then term, in binary order; the first rows
    of each window and result are picked in two steps (see ``first_k``).
    """
    null_term = F.lit(None).cast("string")
    parts = (hit_counts.select("window_end", F.lit("hits").alias("result"), "channel",
                               null_term.alias("term"), F.col("hits").alias("n"))
             .unionByName(leaders.select("window_end", F.lit("leader").alias("result"), "channel",
                                         null_term.alias("term"), F.col("hits").alias("n")))
             .unionByName(top_terms.select("window_end", F.lit("top_term").alias("result"),
                                           "channel", "term", "n")))
    ranked = tl.first_k(parts, ["window_end", "result"], [F.col("channel"), F.col("term")], limit)
    return ranked.select("window_end", "result", F.col("rank").cast("int"), "channel", "term", "n")


def result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console preview of each window: first 10 rows of hits, leader and top terms.

    All three results come from one materialized tally of the chat.  The
    preview is printed window by window, and returned.
    """
    tallies = materialized(wq.tallies(ChatHistory(spark, data_dir)))
    hits = (tl.channel_summary(tallies).where(F.col("hits") > 0)
            .select("window_end", "channel", "hits"))
    credited = tallies.where(F.col("term").isNotNull()).select("window_end", "channel", "term", "n")
    preview = materialized(preview_rows(hits, tl.leaders(hits), tl.top_terms(credited)))
    print_preview(preview)
    return preview


def print_preview(preview: DataFrame) -> None:
    """Print a preview window by window; the driver holds one partition of it at a time."""
    for r in preview.orderBy("window_end", "result", "rank").toLocalIterator():
        term = "" if r.term is None else f" {r.term!r}"
        print(f"{r.window_end} {r.result:<8} {r.rank:>2} {r.channel}{term} {r.n}")


# ---------------------------------------------------------------- SQL statements for DuckDB
# DuckDB statements of the record queries, over views named after the tables.


_PER_CHANNEL_CTE = """
, per_channel AS (
  SELECT window_end, channel, count(*) AS messages, count(*) FILTER (WHERE is_hit) AS hits
  FROM sampled GROUP BY ALL),
lead AS (
  SELECT window_end, channel FROM per_channel WHERE hits > 0
  QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, channel DESC) = 1)
"""

LEADER_RECORDS_SQL = MATCHED_MESSAGES_SQL + _PER_CHANNEL_CTE + """
SELECT window_end, 'hostNewChannel' AS topic, NULL::VARCHAR AS key, channel AS value FROM lead
"""

HIT_RECORDS_SQL = MATCHED_MESSAGES_SQL + _PER_CHANNEL_CTE + """
SELECT window_end, substr(channel, 2) || '_results' AS topic, NULL::VARCHAR AS key,
       'TotalMemes,' || hits AS value
FROM per_channel WHERE hits > 0
"""

MESSAGE_RECORDS_SQL = MATCHED_MESSAGES_SQL + _PER_CHANNEL_CTE + """
SELECT window_end, substr(channel, 2) || '_results' AS topic, NULL::VARCHAR AS key,
       'TotalMsg,' || messages AS value
FROM per_channel
"""

WINDOW_RESULT_RECORDS_SQL = MATCHED_MESSAGES_SQL + _PER_CHANNEL_CTE + """
SELECT window_end, 'hostNewChannel' AS topic, NULL::VARCHAR AS key, channel AS value FROM lead
UNION ALL
SELECT window_end, substr(channel, 2) || '_results', NULL, 'TotalMemes,' || hits
FROM per_channel WHERE hits > 0
UNION ALL
SELECT window_end, substr(channel, 2) || '_results', NULL, 'TotalMsg,' || messages FROM per_channel
"""

HOST_COMMANDS_SQL = MATCHED_MESSAGES_SQL + _PER_CHANNEL_CTE + """
SELECT window_end, '#home' AS target, '.host ' || substr(channel, 2) AS command FROM lead
"""

RESULT_PREVIEW_SQL = MATCHED_MESSAGES_SQL + _PER_CHANNEL_CTE + """
, top AS (
  SELECT window_end, channel, term, n FROM (
    SELECT window_end, channel, term, count(*) AS n FROM sampled WHERE is_hit GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY window_end, channel ORDER BY n DESC, term DESC) = 1),
parts AS (
  SELECT window_end, 'hits' AS result, channel, NULL::VARCHAR AS term, hits AS n
  FROM per_channel WHERE hits > 0
  UNION ALL
  SELECT l.window_end, 'leader', l.channel, NULL, p.hits
  FROM lead l JOIN per_channel p USING (window_end, channel)
  UNION ALL
  SELECT window_end, 'top_term', channel, term, n FROM top)
SELECT window_end, result, rank::INTEGER AS rank, channel, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end, result ORDER BY channel, term) AS rank
  FROM parts)
WHERE rank <= 10
"""
