"""Per-window counts and arg-max picks.

All counts are hash aggregates with a map-side partial step, so a channel that
carries a large share of the traffic adds at most one partial row per task and
key to the shuffle; raw messages are never repartitioned by channel.

Ties are broken deterministically: the greatest channel or term in binary
(UTF-8 byte) order wins, which is how Spark compares strings.  Arg-max is a
``max`` over a ``(count, name)`` struct, itself a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_tallies(credited: DataFrame, keys: tuple[str, ...] = ("window_end", "channel")) -> DataFrame:
    """Messages per window, channel and credited term (NULL term = non-hit).

    This is the one stateful aggregate the analytics need: message counts,
    hit counts, per-term counts, leaders and top terms all derive from it.
    Its size is bounded by windows x channels x (terms + 1), whatever the
    message rate.
    """
    return credited.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))


def channel_summary(tallies: DataFrame, keys: tuple[str, ...] = ("window_end", "channel")) -> DataFrame:
    """Per window and channel: messages, hits and the top credited term."""
    hit = F.col("term").isNotNull()
    return (tallies.groupBy(*keys)
            .agg(F.sum("n").alias("messages"),
                 F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("hits"),
                 F.max(F.when(hit, F.struct("n", "term"))).alias("top"))
            .select(*keys, "messages", "hits",
                    F.col("top.term").alias("top_term"), F.col("top.n").alias("top_n")))


def top_by(df: DataFrame, group: list[str] | tuple[str, ...], measure: str, name: str,
           measure_alias: str | None = None) -> DataFrame:
    """Per group, the row with the greatest ``measure``; ties go to the greatest ``name``."""
    best = F.max(F.struct(F.col(measure), F.col(name))).alias("best")
    return (df.groupBy(*group).agg(best)
            .select(*group, F.col(f"best.{name}").alias(name),
                    F.col(f"best.{measure}").alias(measure_alias or measure)))


def leaders(hit_counts: DataFrame) -> DataFrame:
    """Leading channel of each window with a hit: ``window_end, channel, hits``."""
    return top_by(hit_counts.where(F.col("hits") > 0), ["window_end"], "hits", "channel")


def top_terms(term_counts: DataFrame) -> DataFrame:
    """Leading term per window and channel: ``window_end, channel, term, n``."""
    return top_by(term_counts, ["window_end", "channel"], "n", "term")


def window_report(tallies: DataFrame) -> DataFrame:
    """Per window and channel: messages, hits, top term and whether it led the window."""
    summary = channel_summary(tallies)
    lead = (leaders(summary.select("window_end", "channel", "hits"))
            .select("window_end", F.col("channel").alias("leader")))
    return (summary.join(lead, "window_end", "left")
            .select("window_end", "channel", "messages", "hits", "top_term",
                    F.coalesce(F.col("channel") == F.col("leader"), F.lit(False)).alias("is_leader")))


def first_k(df: DataFrame, group: list[str], order: list, k: int, name: str = "rank",
            spread: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``name``.

    Two steps, so no task has to sort a whole group: rows are first ranked
    within ``spread`` hash slices of each group and cut to ``k`` per slice,
    then the at most ``spread * k`` survivors of a group are ranked together.
    """
    from pyspark.sql import Window
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    sliced = df.withColumn("_slice", salt)
    w1 = Window.partitionBy(*group, "_slice").orderBy(*order)
    partial = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_slice")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return partial.withColumn(name, F.row_number().over(w2)).where(F.col(name) <= k)
