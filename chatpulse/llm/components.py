"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.tables import look_up
from chatpulse.session import materialized


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the component's least id) for every id in the links ``a``, ``b``.

    Each pass hangs the neighbours of every id on the least of them, first the
    larger neighbours and then the smaller ones.  The passes about halve the
    longest path, and no pass gathers an id's neighbours in one place.
    """
    links = materialized(_tidy(links))
    state = _fingerprint(links)
    while state[0]:
        links = materialized(_tidy(_hang(_hang(links, True, 2 * state[0]), False, 2 * state[0])))
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())


def _tidy(links: DataFrame) -> DataFrame:
    """Every link once, from the larger to the smaller id."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _hang(links: DataFrame, larger: bool, most: int) -> DataFrame:
    """Link each id's larger (or smaller) neighbours, and itself, to its least neighbour.

    ``most`` is no less than the number of neighbours of all ids together.
    """
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n"))
    moved, least = look_up(both, least, "a", "n", most), least.drop("n")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.where("a <> least"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a <> b")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
