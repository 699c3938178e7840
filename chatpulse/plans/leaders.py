"""How the leading channel moves from one sampling window to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.functions import windows as W
from chatpulse.operators import sequence as sq
from chatpulse.operators import tallies as tl
from chatpulse.plans import windows as wq
from chatpulse.plans.context import ChatHistory
from chatpulse.session import materialized
from chatpulse.plans.windows import MATCHED_MESSAGES_SQL


def window_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaders of every window with a hit, computed once (one row per window)."""
    return materialized(tl.leaders(wq.hit_counts(ChatHistory(spark, data_dir))))


def leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose leader differs from the previous window that had a leader.

    The previous leader is looked up per UTC day, with one carried row per
    day, so no task orders the whole history.
    """
    lead = window_leaders(spark, data_dir).select("window_end", "channel")
    prev = sq.with_previous(lead, [], ["window_end"], ["window_end", "channel"],
                            W.utc_day(F.col("window_end")))
    changed = prev.where(F.col("prev_channel").isNull() | (F.col("prev_channel") != F.col("channel")))
    return changed.select("window_end", "channel", F.col("prev_channel").alias("previous_channel"),
                          F.col("prev_window_end").alias("previous_window_end"))


def leader_streaks(spark: SparkSession, data_dir: str, slide_s: int = W.SAMPLE_SLIDE_SECONDS) -> DataFrame:
    """Maximal runs of consecutive windows led by the same channel.

    A window starts a streak when the window ``slide_s`` earlier was not led
    by the same channel, and ends one when the next was not: both are anti
    joins.  The i-th start and the i-th end of a channel belong together.
    """
    lead = window_leaders(spark, data_dir).select("channel", "window_end")
    step = F.expr(f"INTERVAL {int(slide_s)} SECONDS")
    before = lead.select("channel", (F.col("window_end") + step).alias("window_end"))
    after = lead.select("channel", (F.col("window_end") - step).alias("window_end"))
    starts = lead.join(before, ["channel", "window_end"], "left_anti")
    ends = lead.join(after, ["channel", "window_end"], "left_anti")
    by_channel = Window.partitionBy("channel").orderBy("window_end")
    s = starts.select("channel", F.col("window_end").alias("first_end"),
                      F.row_number().over(by_channel).alias("i"))
    e = ends.select("channel", F.col("window_end").alias("last_end"),
                    F.row_number().over(by_channel).alias("i"))
    return (s.join(e, ["channel", "i"])
            .select("channel", "first_end", "last_end",
                    ((F.unix_micros("last_end") - F.unix_micros("first_end"))
                     / F.lit(slide_s * W.MICROS_PER_SECOND) + 1).cast("long").alias("windows")))


# ---------------------------------------------------------------- SQL statements for DuckDB


_LEADERS_CTE = """
, lead AS (
  SELECT window_end, channel FROM (
    SELECT window_end, channel, count(*) AS hits FROM sampled WHERE is_hit GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, channel DESC) = 1)
"""

LEADER_CHANGES_SQL = MATCHED_MESSAGES_SQL + _LEADERS_CTE + """
SELECT window_end, channel, prev_channel AS previous_channel, prev_end AS previous_window_end
FROM (SELECT window_end, channel,
             lag(channel) OVER (ORDER BY window_end) AS prev_channel,
             lag(window_end) OVER (ORDER BY window_end) AS prev_end
      FROM lead)
WHERE prev_channel IS NULL OR prev_channel <> channel
"""

LEADER_STREAKS_SQL = MATCHED_MESSAGES_SQL + _LEADERS_CTE + """
, numbered AS (
  SELECT channel, window_end, epoch_us(window_end) // 600000000 AS k,
         epoch_us(window_end) // 600000000
           - row_number() OVER (PARTITION BY channel ORDER BY window_end) AS grp
  FROM lead)
SELECT channel, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS windows
FROM numbered GROUP BY channel, grp
"""
