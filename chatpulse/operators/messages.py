"""The chat history as the analytics see it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import windows as W


def usable(chat: DataFrame) -> DataFrame:
    """Messages the analytics can read: every row with a text.

    Repeated deliveries are kept: each counts again, like a repeated line
    arriving on a live connection.
    """
    return chat.where(F.col("text").isNotNull())


def sampled(messages: DataFrame, ts: str = "ts",
            length_s: int = W.SAMPLE_LENGTH_SECONDS,
            slide_s: int = W.SAMPLE_SLIDE_SECONDS) -> DataFrame:
    """Keep messages inside a sampling window and tag them with ``window_end``.

    The gate is applied as its own filter on ``ts`` so Catalyst places it
    right after the scan, before any tokenising.
    """
    return (messages.where(W.in_sampling_window(F.col(ts), length_s, slide_s))
            .withColumn("window_end", W.next_boundary(F.col(ts), slide_s)))
