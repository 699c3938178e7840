"""Declared schemas and readers of the stored text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.session import fresh_dir, table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a data folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, as a table in the shared checkpoint folder.

    Later reads touch only the columns they need, and survive lost executors.
    """
    path = fresh_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def beside(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``df``, broadcast to joins if it is counted to be small; otherwise joins shuffle it."""
    return F.broadcast(df) if df.count() <= most_rows else df


def look_up(rows: DataFrame, values: DataFrame, key: str, count: str, n_rows: int) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row for each ``key``; rows without one go.

    ``count`` tells at least how many rows have the key.  The values of frequent
    keys are broadcast, so their rows stay spread out; the others are shuffled.  Of
    ``n_rows`` rows or fewer, at most 500,000 keys can be frequent.
    """
    frequent = max(1000, n_rows // 500_000)
    common = values.where(F.col(count) > frequent).drop(count).withColumn("_common", F.lit(True))
    marked = rows.join(F.broadcast(common), key, "left")
    others = marked.where("_common IS NULL").select(*rows.columns).join(
        values.where(F.col(count) <= frequent).drop(count), key)
    return marked.where("_common").drop("_common").unionByName(others)
