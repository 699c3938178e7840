"""The words of the chat: terms typical of a channel, and slang that the lexicon lacks.

Rows without a text are left out and repeated deliveries count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions import text as tx
from chatpulse.plans.context import ChatHistory
from chatpulse.plans.windows import MATCHED_MESSAGES_SQL
from chatpulse.session import materialized


def channel_signature_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each channel uses a term than all chat does.

    Every message counts once for each of its terms and once, under a NULL term,
    for itself.  So one pass over the chat gives the uses of each term and the
    number of messages, and the totals over all channels come from these counts.
    """
    history = ChatHistory(spark, data_dir)
    counted = F.explode(F.concat(F.array(F.lit(None).cast("string")), "matches")).alias("term")
    used = materialized(history.with_matches(history.messages()).select("channel", counted)
                        .groupBy("channel", "term").agg(F.count(F.lit(1)).alias("messages")))
    everywhere = used.groupBy("term").agg(F.sum("messages").alias("term_messages"))
    everything = everywhere.where("term IS NULL").select("term_messages").scalar()
    channels = used.where("term IS NULL").select("channel", F.col("messages").alias("channel_messages"))
    here = F.col("messages") / F.col("channel_messages")
    return (used.join(everywhere, "term").join(channels, "channel")
            .select("channel", "term", "messages", (here / (F.col("term_messages") / everything)).alias("lift")))


def lexicon_candidates(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` words outside the lexicon that most people post as a whole message, alone or repeated.

    Shouts are counted per word, sender and channel before people and channels
    are told apart, so a word that everybody posts is spread over all tasks.
    """
    history = ChatHistory(spark, data_dir)
    words = F.array_distinct(F.filter(tx.tokens(F.col("text")), lambda t: t != ""))
    shouts = (history.messages("sender").select("sender", "channel", words.alias("words")).where(F.size("words") == 1)
              .select("sender", "channel", F.col("words")[0].alias("word"))
              .where(~F.col("word").isin(history.terms))
              .groupBy("word", "sender", "channel").agg(F.count(F.lit(1)).alias("n")))
    order = [F.col("senders").desc(), F.col("word").desc()]
    best = shouts.groupBy("word").agg(
        F.count_distinct("sender").alias("senders"), F.count_distinct("channel").alias("channels"),
        F.sum("n").alias("messages")).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "senders", "channels",
                       "messages")


# ---------------------------------------------------------------- SQL statements for DuckDB

CHANNEL_SIGNATURE_TERMS_SQL = MATCHED_MESSAGES_SQL + """
, used AS (
  SELECT channel, term, count(*) AS messages
  FROM (SELECT channel, unnest(matches) AS term FROM annotated) GROUP BY ALL)
SELECT channel, term, messages,
       (messages / (SELECT count(*) FROM annotated a WHERE a.channel = u.channel))
       / ((SELECT sum(messages) FROM used v WHERE v.term = u.term) / (SELECT count(*) FROM annotated)) AS lift
FROM used u
"""

LEXICON_CANDIDATES_SQL = MATCHED_MESSAGES_SQL + """
, shouts AS (
  SELECT sender, channel, words[1] AS word
  FROM (SELECT sender, channel, list_distinct(list_filter(tokens, lambda x: x <> '')) AS words FROM annotated)
  WHERE len(words) = 1)
SELECT row_number() OVER (ORDER BY senders DESC, word DESC)::INTEGER AS rank, word, senders, channels, messages
FROM (SELECT word, count(DISTINCT sender) AS senders, count(DISTINCT channel) AS channels, count(*) AS messages
      FROM shouts WHERE word NOT IN (SELECT unnest(terms) FROM lexicon) GROUP BY word)
ORDER BY senders DESC, word DESC LIMIT 100
"""
