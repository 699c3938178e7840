"""Shared inputs of the chat reports: messages, terms and sampled messages."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import text as tx
from chatpulse.operators import lexicon as lx
from chatpulse.operators import matching as mt
from chatpulse.operators import messages as msg
from chatpulse.sources import tables


class ChatHistory:
    """The stored chat history of one data folder, with its lexicon.

    ``keep_blank`` decides whether a blank lexicon line is the empty term.
    """

    def __init__(self, spark: SparkSession, data_dir: str, keep_blank: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.keep_blank = keep_blank

    def chat(self) -> DataFrame:
        return tables.chat_lines(self.spark, self.data_dir)

    def messages(self, *extra: str) -> DataFrame:
        """Rows with a text: ``msg_id, ts, channel, text`` plus ``extra`` columns."""
        cols = ["msg_id", "ts", "channel", "text", *extra]
        return msg.usable(self.chat()).select(*cols)

    def sampled(self, *extra: str) -> DataFrame:
        """Messages inside a sampling window, tagged with ``window_end``."""
        return msg.sampled(self.messages(*extra))

    def terms_df(self) -> DataFrame:
        return lx.lexicon_terms(tables.lexicon_lines(self.spark, self.data_dir), self.keep_blank)

    @cached_property
    def terms(self) -> list[str]:
        """The lexicon's terms, which every plan ships to its tasks."""
        return lx.term_list(self.terms_df())

    def with_matches(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``matches`` (distinct, first-occurrence order)."""
        return df.withColumn("matches", tx.matches(tx.tokens(F.col(text)), self.terms))

    def with_hit(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``is_hit``."""
        return mt.with_hit(df, self.terms, text)

    def with_credited_term(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``term``, the credited term (NULL for a non-hit)."""
        return mt.with_credited_term(df, self.terms, text)

    def exploded_matches(self, df: DataFrame, text: str = "text") -> DataFrame:
        """One row per message and each of its distinct matches."""
        return self.with_matches(df, text).withColumn("term", F.explode("matches")).drop("matches")
