"""Directory snapshots: name slots, subscriptions and connection shards.

The subscription of a snapshot is its first ``limit`` name slots (11 by
default), keeping JSON strings only and each name once.  The limit is applied
before dropping non-strings and repeats, so these use up slots.  The ingest
side splits the same slots into connections of 4, 4 and 3 channels.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions import json_slots as js
from chatpulse.functions.json_slots import directory_slots
from chatpulse.session import checkpoint_root

# The slot walk runs in Python workers.  Shipping its code with the task, by
# value, means executors need nothing installed beyond PySpark and pandas.
cloudpickle.register_pickle_by_value(js)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUBSCRIPTION_SLOTS = 11
SHARD_SIZE = 4

SLOT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("is_string", T.BooleanType()),
    T.StructField("json", T.StringType()),
])
STREAM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("game", T.StringType()),
    T.StructField("viewers", T.LongType()),
])
PARSED = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("slots", T.ArrayType(SLOT)),
])


def _parse_batch(bodies):
    return directory_slots(bodies)


def _list_batch(bodies):
    return directory_slots(bodies, js.listed_names)


def _stream_batch(bodies):
    return js.stream_lists(bodies)


# Marked non-deterministic so the optimizer never copies the call into both a
# filter and a projection: each body is parsed exactly once.
_parse_directory = F.pandas_udf(_parse_batch, PARSED).asNondeterministic()
_list_directory = F.pandas_udf(_list_batch, PARSED).asNondeterministic()
_list_streams = F.pandas_udf(_stream_batch, T.ArrayType(STREAM)).asNondeterministic()


def parsed(snapshots: DataFrame, known_shape: bool = False) -> DataFrame:
    """Snapshots with ``status`` (``ok``, ``missing_body``, ``malformed_body``) and ``slots``.

    With ``known_shape`` only the names under ``streams[*].channel.name`` are slots.
    """
    parse = _list_directory if known_shape else _parse_directory
    return (snapshots.withColumn("parsed", parse(F.col("body")))
            .select(*[c for c in snapshots.columns if c != "body"],
                    F.col("parsed.status").alias("status"), F.col("parsed.slots").alias("slots")))


def parsed_once(snapshots: DataFrame) -> DataFrame:
    """Parsed snapshots stored once in the shared checkpoint folder.

    For plans that read the parse result in several branches: without it,
    every branch would run the Python walk over every body again.
    """
    checkpoint_root(snapshots.sparkSession)
    return parsed(snapshots).checkpoint(eager=True)


def slots(parsed_snapshots: DataFrame) -> DataFrame:
    """One row per parsable snapshot and name slot: ``pos`` (from 0), ``name``, ``is_string``, ``json``."""
    keep = [c for c in parsed_snapshots.columns if c not in ("status", "slots")]
    # Unreadable bodies carry no slots, so exploding them yields no rows.
    return (parsed_snapshots
            .select(*keep, F.posexplode("slots").alias("pos", "slot"))
            .select(*keep, F.col("pos").cast("long").alias("pos"), "slot.name", "slot.is_string",
                    "slot.json"))


def subscriptions(slot_rows: DataFrame, limit: int = SUBSCRIPTION_SLOTS) -> DataFrame:
    """``snapshot_id, topic, pos``: distinct string names among the first ``limit`` slots."""
    return (slot_rows.where((F.col("pos") < limit) & F.col("is_string"))
            .groupBy("snapshot_id", F.col("name").alias("topic"))
            .agg(F.min("pos").alias("pos")))


def shards(slot_rows: DataFrame, limit: int = SUBSCRIPTION_SLOTS, size: int = SHARD_SIZE) -> DataFrame:
    """``snapshot_id, shard, channel``: each connection's distinct channels, with ``#``."""
    return (slot_rows.where((F.col("pos") < limit) & F.col("is_string"))
            .select("snapshot_id", F.floor(F.col("pos") / size).cast("int").alias("shard"),
                    F.concat(F.lit("#"), F.col("name")).alias("channel"))
            .distinct())


def first_snapshot_id(snapshots: DataFrame) -> Column:
    """A scalar subquery: the least snapshot id."""
    return snapshots.select(F.min("snapshot_id")).scalar()


def chosen(snapshots: DataFrame, snapshot_id: int | None) -> DataFrame:
    """The snapshot to follow: ``snapshot_id``, or the first one when it is None."""
    key = F.lit(snapshot_id) if snapshot_id is not None else first_snapshot_id(snapshots)
    return snapshots.where(F.col("snapshot_id") == key)


def listed_streams(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, fetched_at, channel, game, viewers``: each listed channel once, as first listed."""
    rows = snapshots.select("snapshot_id", "fetched_at", F.posexplode(_list_streams("body")).alias("pos", "stream"))
    first = F.min(F.struct("pos", "stream"))["stream"]
    return (rows.groupBy("snapshot_id", "fetched_at", F.concat(F.lit("#"), F.col("stream.name")).alias("channel"))
            .agg(first["game"].alias("game"), first["viewers"].alias("viewers")))


def followed_channels(snapshots: DataFrame, snapshot_id: int | None = None) -> dict[str, int]:
    """The channels to follow, with ``#``, and the connection shard of each; at most 11.

    Taken from the given snapshot, or from the first one that names a channel to follow.
    """
    if snapshot_id is not None:
        snapshots = snapshots.where(F.col("snapshot_id") == snapshot_id)
    channels = F.sort_array(F.collect_list(F.struct("pos", "topic"))).alias("channels")
    first = subscriptions(slots(parsed(snapshots))).groupBy("snapshot_id").agg(channels).orderBy("snapshot_id").first()
    return {f"#{c.topic}": c.pos // SHARD_SIZE for c in first.channels} if first else {}
