"""The stored history report, built once and then kept current by merging.

The report has one row per sampling window and channel: messages, hits, top
term and whether the channel led the window.  Everything in it derives from
an additive table of *tallies* (messages per window, channel and credited
term, with a NULL term for non-hits), which is stored beside the report.
New chat therefore never needs the old chat: its tallies are stored under the
name of its arrival, all arrivals' tallies of the windows it touches are
summed, and only those windows' report rows are rewritten.  An arrival merged
again, say after a failure, replaces its own tallies and changes nothing.

The report is partitioned by the window's UTC day and by window, so a merge
overwrites exactly the windows it changed (dynamic partition overwrite) and
leaves every other file alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions import windows as W
from chatpulse.operators import messages as msg
from chatpulse.operators import tallies as tl
from chatpulse.plans.context import ChatHistory
from chatpulse.session import fresh_dir, materialized

REPORT_COLUMNS = ["window_end", "channel", "messages", "hits", "top_term", "is_leader"]
PARTITIONS = ["day", "window_id"]
TALLY_PARTITIONS = ["arrival", "day"]

TALLY_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("arrival", T.StringType()),
    T.StructField("day", T.StringType()),
])
REPORT_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("messages", T.LongType()),
    T.StructField("hits", T.LongType()),
    T.StructField("top_term", T.StringType()),
    T.StructField("is_leader", T.BooleanType()),
    T.StructField("day", T.StringType()),
    T.StructField("window_id", T.LongType()),
])


def with_partitions(df: DataFrame) -> DataFrame:
    """Add ``day`` (UTC day of the window's first instant) and ``window_id``."""
    start = F.timestamp_micros(F.unix_micros("window_end") - F.lit(W.SAMPLE_LENGTH_SECONDS * W.MICROS_PER_SECOND))
    return (df.withColumn("day", W.utc_day(start))
            .withColumn("window_id", (F.unix_micros("window_end") / F.lit(W.MICROS_PER_SECOND)).cast("long")))


def chat_tallies(chat: DataFrame, matcher: ChatHistory) -> DataFrame:
    """Tallies of a batch of chat rows (rows without a text are left out)."""
    sampled = msg.sampled(msg.usable(chat).select("ts", "channel", "text"))
    return tl.window_tallies(matcher.with_credited_term(sampled))


class HistoryReport:
    """A report table and its tallies under ``root``; ``matcher`` supplies the lexicon."""

    def __init__(self, spark: SparkSession, root: str, matcher: ChatHistory):
        self.spark = spark
        self.root = root.rstrip("/")
        self.matcher = matcher

    @property
    def tallies_path(self) -> str:
        return f"{self.root}/tallies"

    @property
    def report_path(self) -> str:
        return f"{self.root}/report"

    def _write(self, df: DataFrame, path: str, mode: str, partitions: list[str]) -> None:
        (df.hint("rebalance", *partitions).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(path))

    def _store(self, chat: DataFrame, arrival: str, mode: str) -> None:
        new = with_partitions(chat_tallies(chat, self.matcher)).drop("window_id").withColumn("arrival", F.lit(arrival))
        self._write(new, self.tallies_path, mode, TALLY_PARTITIONS)
        stored = self.spark.read.schema(TALLY_SCHEMA).parquet(self.tallies_path)
        touched = stored.where(F.col("arrival") == arrival).select("day", "window_end").distinct()
        summed = (stored.join(touched, ["day", "window_end"], "left_semi")
                  .groupBy("window_end", "channel", "term").agg(F.sum("n").alias("n")))
        self._write(with_partitions(tl.window_report(materialized(summed))), self.report_path, mode, PARTITIONS)

    def build(self, chat: DataFrame, arrival: str = "first") -> None:
        """Write the report of ``chat`` from scratch; fails if there is one already."""
        self._store(chat, arrival, "errorifexists")

    def merge(self, chat: DataFrame, arrival: str) -> None:
        """Add new chat under the name ``arrival``; rewrite only the windows it touches.

        A repeated merge must bring the same chat under the same name.  Only
        partitions of this report's own two tables are replaced.
        """
        self._store(chat, arrival, "overwrite")

    def read(self) -> DataFrame:
        """The stored report, with the report columns only."""
        return self.spark.read.schema(REPORT_SCHEMA).parquet(self.report_path).select(*REPORT_COLUMNS)


def history_window_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the stored report over the whole chat history and read it back."""
    history = ChatHistory(spark, data_dir)
    report = HistoryReport(spark, out_dir or fresh_dir(spark, "history-report"), history)
    report.build(history.chat())
    return report.read()
