"""The lexicon: emote and catchphrase lines turned into match terms.

Terms are the distinct lower-cased lines, not trimmed, so ``'zap '`` and
``'zap'`` differ and a blank line yields the empty term.  The term list is a
small, fixed-size user input; matching ships it to every task as a hash set
inside the plan (an ``InSet``), which keeps the per-message work in the JVM
with no shuffle.  That is safe because people write the list by hand: it does
not grow with the chat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lexicon_terms(lines: DataFrame, keep_blank: bool = True) -> DataFrame:
    """One row per distinct lower-cased line: ``term`` and its ``first_line``.

    With ``keep_blank=False`` the empty term is dropped, so blank lines,
    empty texts and double spaces no longer make a hit.
    """
    terms = (lines.where(F.col("value").isNotNull())
             .groupBy(F.lower("value").alias("term"))
             .agg(F.min("line_no").alias("first_line")))
    if not keep_blank:
        terms = terms.where(F.col("term") != F.lit(""))
    return terms


def term_list(terms: DataFrame) -> list[str]:
    """The terms as a sorted Python list."""
    return sorted(r.term for r in terms.select("term").collect())
