"""Ordered look-backs without sending a whole ordering to one task.

A window function ordered over a whole table runs in a single task.  These
helpers split the ordering into buckets (a day, a block of offsets): each
bucket is ordered in its own task, and only what lies at the edges of buckets is
ordered as a whole, to carry the last value of each bucket over to the next
non-empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def with_previous(df: DataFrame, partition: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value in the previous row.

    Rows are ordered by ``order`` within ``partition``; ``bucket`` must be
    non-decreasing along that order (for example the day of a timestamp
    that is the first order column).  The first row of a partition gets NULLs.
    Rows inside a bucket stay where they were ordered.  Only the first and last
    rows of each bucket are shuffled once more, to find what precedes a first row.
    Rows of equal order share a rank, so each row is on one side of that divide.
    """
    in_bucket = Window.partitionBy(*partition, "_bucket").orderBy(*_cols(order))
    across = Window.partitionBy(*partition).orderBy("_bucket", *_cols(order))
    ranked = (df.withColumn("_bucket", bucket)
              .withColumn("_rank", F.rank().over(in_bucket))
              .withColumn("_is_last", F.lead(F.lit(1)).over(in_bucket).isNull()))
    inside = ranked.withColumns({prefix + c: F.lag(c).over(in_bucket) for c in carry}).where("_rank > 1")
    edges = ranked.where("_rank = 1 OR _is_last")
    first = edges.withColumns({prefix + c: F.lag(c).over(across) for c in carry}).where("_rank = 1")
    return inside.unionByName(first).drop("_bucket", "_rank", "_is_last")


def fill_forward(df: DataFrame, order: Sequence[str], value: str, bucket: Column,
                 out: str = "filled") -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` at or before each row, in ``order``.

    ``bucket`` must be non-decreasing along ``order``.  Each bucket's last
    value comes from the same ordered pass as the fill inside the bucket.
    """
    w_in = Window.partitionBy("_bucket").orderBy(*_cols(order))
    upto = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inner = (df.withColumn("_bucket", bucket)
             .withColumn("_within", F.last(value, ignorenulls=True).over(upto))
             .withColumn("_bucket_last", F.last(value, ignorenulls=True).over(whole)))
    w_b = Window.orderBy("_k_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (inner.select(F.col("_bucket").alias("_k_bucket"), "_bucket_last").distinct()
               .withColumn("_carry", F.last("_bucket_last", ignorenulls=True).over(w_b))
               .select("_k_bucket", "_carry"))
    return (inner.join(carried, F.col("_bucket").eqNullSafe(F.col("_k_bucket")), "left")
            .withColumn(out, F.coalesce("_within", "_carry"))
            .drop("_bucket", "_within", "_bucket_last", "_k_bucket", "_carry"))
