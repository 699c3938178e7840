"""Tokenising and lexicon matching as JVM-side column expressions.

A message's *tokens* are its lower-cased text split at every single space
(U+0020) with the rules of Java's ``String.split(" ")``: trailing empty tokens
are dropped, a text of only spaces has no tokens and the empty text is one
empty token.  Tabs and punctuation never split, so ``zap!`` is not ``zap``.

A message's *matches* are its distinct tokens that are lexicon terms, in order
of first occurrence; a message with at least one match is a *hit*, and it is
*credited* to the last of its matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_strings() -> Column:
    """An empty ``ARRAY<STRING>``."""
    return F.array().cast("array<string>")


def lowered(text: Column) -> Column:
    """Unicode default lower case, without locale rules."""
    return F.lower(text)


def tokens(text: Column) -> Column:
    """Split lower-cased ``text`` at single spaces like Java's ``split(" ")``.

    Lower-casing never changes spaces, so the only case ``split`` gets wrong,
    a non-empty text of only spaces, is decided on the raw text and the text
    is lower-cased once.  The empty text splits into one empty token.
    """
    only_spaces = (text != F.lit("")) & (F.rtrim(text) == F.lit(""))
    return F.when(only_spaces, empty_strings()).otherwise(F.split(F.rtrim(F.lower(text)), " ", -1))


def _is_term(terms: Sequence[str]):
    # ``isin`` over a literal list becomes an InSet (a hash set) past ten items.
    return lambda t: t.isin(list(terms))


def matches(token_array: Column, terms: Sequence[str]) -> Column:
    """Distinct tokens that are terms, in order of first occurrence."""
    if not terms:
        return empty_strings()
    return F.array_distinct(F.filter(token_array, _is_term(terms)))


def is_hit(token_array: Column, terms: Sequence[str]) -> Column:
    """True when any token is a term (stops at the first match)."""
    if not terms:
        return F.lit(False)
    return F.exists(token_array, _is_term(terms))


def credited_term(match_array: Column) -> Column:
    """The last of the matches, or NULL for a message without matches."""
    return F.try_element_at(match_array, F.lit(-1))
