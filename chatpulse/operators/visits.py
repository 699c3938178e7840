"""People's visits to channels, and how many intervals cover a point in time.

Both work on time slots, so that neither a busy person nor a busy channel is put
in order by one task: what a slot holds is counted first, and only slots are
compared with their neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import windows as W


def _slot(us: Column, width: int) -> Column:
    return F.floor(us / F.lit(width)).cast("long")


def visits(chat: DataFrame, gap_s: int) -> DataFrame:
    """``sender, channel, visit_start, visit_end, messages``: runs of messages less than ``gap_s`` apart.

    Messages in one slot of ``gap_s`` seconds always belong together, and those
    with an empty slot between them never do.  So messages are counted per slot,
    with a map-side step, and a visit is put together from neighbouring slots, of
    which a sender has few however much they write.
    """
    gap = gap_s * W.MICROS_PER_SECOND
    us = F.unix_micros("ts")
    slots = chat.groupBy("sender", "channel", _slot(us, gap).alias("slot")).agg(
        F.min(us).alias("first"), F.max(us).alias("last"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("sender", "channel").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) >= gap, F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(order))
    return numbered.groupBy("sender", "channel", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("visit_start"), F.timestamp_micros(F.max("last")).alias("visit_end"),
        F.sum("n").alias("messages")).drop("visit")


def add_covering(points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, amounts: Sequence[str],
                 slot_s: int = W.SAMPLE_SLIDE_SECONDS) -> DataFrame:
    """``points`` with the sum of each of ``amounts`` over the intervals that cover ``at``.

    ``intervals`` has ``keys``, ``after`` and ``until`` in microseconds, and the
    amounts; it covers the times later than ``after`` and up to ``until``.  An
    interval adds its amounts where it begins and takes them off where it ends,
    and a point gets the running sum, so no interval is joined with the points
    that it covers.  Sums run inside slots of ``slot_s`` seconds: an interval
    begins anew in every slot that it reaches, and slots without points are left
    out first.
    """
    width = slot_s * W.MICROS_PER_SECOND
    keys, us = list(keys), F.unix_micros(at)
    asked = points.withColumns({"_slot": _slot(us, width), "_at": us})
    parts = intervals.withColumns({"_last": _slot(F.col("until"), width), "_slot": F.explode(F.sequence(
        _slot(F.col("after"), width), _slot(F.col("until"), width)))}).join(
        asked.select(*keys, "_slot").distinct(), [*keys, "_slot"], "left_semi")
    begin = F.struct(F.greatest("after", F.col("_slot") * width - 1).alias("at"), F.lit(1).alias("sign"))
    end = F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))
    steps = parts.withColumn("step", F.explode(
        F.when(F.col("_slot") == F.col("_last"), F.array(begin, end)).otherwise(F.array(begin))))
    changes = steps.groupBy(*keys, "_slot", F.col("step.at").alias("_at")).agg(
        *[F.sum(F.col(a) * F.col("step.sign")).alias(a) for a in amounts])
    earlier = Window.partitionBy(*keys, "_slot").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    timeline = asked.withColumn("_asked", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    summed = timeline.withColumns({a: F.coalesce(F.sum(a).over(earlier), F.lit(0)) for a in amounts})
    return summed.where("_asked").drop("_asked", "_slot", "_at")
