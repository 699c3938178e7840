"""Queries over the stored directory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import json_slots as js
from chatpulse.operators import directory as dr
from chatpulse.sources import tables


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.directory_snapshots(spark, data_dir)


def parsed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.parsed(_snapshots(spark, data_dir))


def parsed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.parsed_once(_snapshots(spark, data_dir))


def directory_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel names per snapshot in listing order, for the known response shape.

    Only ``streams[*].channel.name`` counts.  A name that is not a string keeps
    its JSON text as written; missing and null names take no position.
    """
    return dr.slots(dr.parsed(_snapshots(spark, data_dir), known_shape=True)).select(
        "snapshot_id", "pos", "name", "is_string")


def directory_channels_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel name slot per snapshot, at any depth, in document order."""
    return dr.slots(parsed_snapshots(spark, data_dir)).select("snapshot_id", "pos", "name", "is_string")


def directory_rejects(spark: SparkSession, data_dir: str, limit: int = dr.SUBSCRIPTION_SLOTS) -> DataFrame:
    """Unreadable snapshots, and non-string slots among the first ``limit``."""
    parsed = parsed_once(spark, data_dir)
    bad = parsed.where(F.col("status") != F.lit(js.OK)).select(
        "snapshot_id", F.lit(None).cast("long").alias("pos"), F.col("status").alias("reason"),
        F.lit(None).cast("string").alias("raw"))
    not_string = (dr.slots(parsed).where((F.col("pos") < limit) & ~F.col("is_string"))
                  .select("snapshot_id", "pos", F.lit("not_a_string").alias("reason"),
                          F.col("json").alias("raw")))
    return bad.unionByName(not_string)


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels to follow per snapshot: first 11 slots, strings only, no repeats."""
    return dr.subscriptions(dr.slots(parsed_snapshots(spark, data_dir)))


def channel_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 11 slots of each snapshot split into connections of 4, 4 and 3."""
    return dr.shards(dr.slots(parsed_snapshots(spark, data_dir)))


def directory_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel name: snapshots listing it, best position, first and last seen."""
    s = dr.slots(parsed_snapshots(spark, data_dir)).where("is_string")
    return (s.groupBy("name")
            .agg(F.count_distinct("snapshot_id").alias("snapshots"), F.min("pos").alias("best_pos"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))


def subscription_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics added to or removed from the followed set, snapshot after snapshot.

    Parsable snapshots are ordered by fetch time, then id; each is compared
    with the one before it.  The previous snapshot is found per ten-minute
    bucket of fetch time, with one carried row per bucket; the comparison
    itself is two anti joins.
    """
    from chatpulse.functions import windows as W
    from chatpulse.operators import sequence as sq
    parsed = parsed_once(spark, data_dir)
    ok = parsed.where(F.col("status") == F.lit(js.OK)).select("snapshot_id", "fetched_at")
    bucket = F.floor(F.unix_micros("fetched_at") / F.lit(W.SAMPLE_SLIDE_SECONDS * W.MICROS_PER_SECOND))
    pairs = (sq.with_previous(ok, [], ["fetched_at", "snapshot_id"], ["snapshot_id"], bucket)
             .where(F.col("prev_snapshot_id").isNotNull())
             .select("snapshot_id", "prev_snapshot_id"))
    subs = dr.subscriptions(dr.slots(parsed)).select("snapshot_id", "topic")
    now = pairs.join(subs, "snapshot_id")
    before = pairs.join(subs.withColumnRenamed("snapshot_id", "prev_snapshot_id"), "prev_snapshot_id")
    keys = ["snapshot_id", "prev_snapshot_id", "topic"]
    added = now.join(before, keys, "left_anti").withColumn("change", F.lit("added"))
    removed = before.join(now, keys, "left_anti").withColumn("change", F.lit("removed"))
    return added.select(*keys, "change").unionByName(removed.select(*keys, "change"))


# ---------------------------------------------------------------- SQL statements for DuckDB

DIRECTORY_CHANNELS_SQL = """
WITH listed AS (
  SELECT snapshot_id, i, json_extract(body, '$.streams[' || i || '].channel.name') AS v
  FROM (SELECT snapshot_id, body,
               unnest(range(coalesce(json_array_length(body, '$.streams'), 0)::BIGINT)) AS i
        FROM directory_snapshots WHERE body IS NOT NULL AND json_valid(body))
)
SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY i) - 1 AS pos,
       CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' ELSE v::VARCHAR END AS name,
       json_type(v) = 'VARCHAR' AS is_string
FROM listed WHERE v IS NOT NULL AND json_type(v) <> 'NULL'
"""
