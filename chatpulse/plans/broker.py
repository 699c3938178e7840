"""Queries over the broker dump: decoding, quarantine and offset gaps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions import records as rec
from chatpulse.operators import broker as bk
from chatpulse.session import fresh_dir
from chatpulse.sources import tables

# Offsets per look-back bucket when searching for gaps.
OFFSET_BLOCK = 1 << 20

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broker dump as chat messages: usable records, each record id once.

    Records are filtered before the de-duplicating shuffle, so only usable
    rows cross the network.  The number of records left out is logged, per reason.
    """
    for row in decode_counts(spark, data_dir).collect():
        log.warning("left out %d broker records: %s", row.records, row.reason)
    return bk.distinct_records(bk.decode(tables.topic_log(spark, data_dir)))


def decode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct records were left out, per reason."""
    rejected = bk.rejected(tables.topic_log(spark, data_dir).select(*bk.RECORD_ID, "key", "value"))
    return rejected.dropDuplicates(bk.RECORD_ID).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat rows without text and unusable broker records, each once, with the reason."""
    chat = (tables.chat_lines(spark, data_dir).where(F.col("text").isNull())
            .select("msg_id", "channel").dropDuplicates(["msg_id"])
            .select(F.lit("chat_lines").alias("source"), rec.topic_of(F.col("channel")).alias("topic"),
                    F.lit(None).cast("int").alias("partition"), F.col("msg_id").alias("id"),
                    F.lit("null_text").alias("reason")))
    broker = (bk.rejected(tables.topic_log(spark, data_dir).select(*bk.RECORD_ID, "key", "value"))
              .dropDuplicates(bk.RECORD_ID)
              .select(F.lit("topic_log").alias("source"), "topic", "partition",
                      F.col("offset").alias("id"), "reason"))
    return chat.unionByName(broker)


def rejected_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table and return what it holds."""
    out = out_dir or fresh_dir(spark, "quarantine")
    rejected_rows(spark, data_dir).write.parquet(out)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)


def topic_offset_gaps(spark: SparkSession, data_dir: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Runs of offsets missing inside each topic partition's offset range.

    Each present offset is compared with the previous present one inside its
    block of offsets, so a busy partition is spread over many tasks.  Between
    blocks, a block's least offset is compared with the greatest before it.
    Repeated records cannot open a gap.
    """
    offsets = tables.topic_log(spark, data_dir).select(
        "topic", "partition", "offset", F.floor(F.col("offset") / block).alias("block"))
    inside = offsets.withColumn("prev_offset", F.lag("offset").over(
        Window.partitionBy("topic", "partition", "block").orderBy("offset")))
    between = offsets.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("offset"), F.max("offset").alias("last")).withColumn(
        "prev_offset", F.lag("last").over(Window.partitionBy("topic", "partition").orderBy("block"))).drop("last")
    gaps = inside.unionByName(between).where(F.col("prev_offset").isNotNull() & (F.col("offset") > F.col("prev_offset") + 1))
    return gaps.select("topic", "partition", (F.col("prev_offset") + 1).alias("gap_first"),
                       (F.col("offset") - 1).alias("gap_last"),
                       (F.col("offset") - F.col("prev_offset") - 1).alias("missing"))


def topic_disorder(spark: SparkSession, data_dir: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """How far the records of each topic partition lag behind newer ones with smaller offsets.

    The greatest lag is how long a stream must wait before it closes a window.
    Records are compared with the newest one before them inside their block of
    offsets, and with the newest one of all earlier blocks, so a busy partition
    is spread over many tasks.
    """
    place = ["topic", "partition", "block"]
    records = tables.topic_log(spark, data_dir).select(
        "topic", "partition", "offset", F.unix_micros("timestamp").alias("us"), F.floor(F.col("offset") / block).alias("block"))
    order = Window.partitionBy(*place).orderBy("offset")
    inside = records.withColumns({
        "newest": F.max("us").over(order.rangeBetween(Window.unboundedPreceding, -1)),
        "repeated": F.coalesce(F.lag("offset").over(order) == F.col("offset"), F.lit(False))})
    earlier = records.groupBy(*place).agg(F.max("us").alias("newest")).select(*place, F.max("newest").over(
        Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    lag = F.greatest("newest", "before") - F.col("us")
    return inside.where("NOT repeated").join(earlier, place).withColumn("lag", lag).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("lag") > 0).alias("late"),
        F.greatest(F.coalesce(F.max("lag"), F.lit(0)), F.lit(0)).alias("max_lag_us"))


# ---------------------------------------------------------------- SQL statements for DuckDB

DECODED_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset", try(decode(key)) AS channel, try(decode(value)) AS text,
       make_timestamp(epoch_us("timestamp")) AS ts
FROM topic_log
WHERE key IS NOT NULL AND value IS NOT NULL
  AND try(decode(key)) IS NOT NULL AND try(decode(value)) IS NOT NULL
"""

REJECTED_MESSAGES_SQL = """
SELECT DISTINCT 'chat_lines' AS source, substr(channel, 2) AS topic, NULL::INTEGER AS "partition",
       msg_id AS id, 'null_text' AS reason
FROM chat_lines WHERE text IS NULL
UNION ALL
SELECT DISTINCT 'topic_log', topic, "partition", "offset",
       CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value'
            WHEN try(decode(key)) IS NULL THEN 'invalid_key' ELSE 'invalid_value' END
FROM topic_log
WHERE key IS NULL OR value IS NULL OR try(decode(key)) IS NULL OR try(decode(value)) IS NULL
"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_first, "offset" - 1 AS gap_last, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_log))
WHERE "offset" > prev + 1
"""

TOPIC_DISORDER_SQL = """
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE lag > 0) AS late,
       greatest(coalesce(max(lag), 0), 0) AS max_lag_us
FROM (SELECT topic, "partition", max(us) OVER (
               PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - us AS lag
      FROM (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") AS us FROM topic_log))
GROUP BY topic, "partition"
"""
