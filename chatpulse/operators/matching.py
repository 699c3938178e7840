"""Attach tokens, matches, hits and credited terms to messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import text as tx


def with_hit(messages: DataFrame, terms: Sequence[str], text: str = "text") -> DataFrame:
    """Add ``is_hit``: does the message hold a term as a whole word?"""
    return messages.withColumn("is_hit", tx.is_hit(tx.tokens(F.col(text)), terms))


def with_credited_term(messages: DataFrame, terms: Sequence[str], text: str = "text") -> DataFrame:
    """Add only ``term``, the credited term (NULL for a non-hit)."""
    m = tx.matches(tx.tokens(F.col(text)), terms)
    return messages.withColumn("term", tx.credited_term(m))
