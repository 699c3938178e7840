"""Plain-file inputs: a lexicon text file and a folder of stored directory responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def lexicon_from_text(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, value`` from a text file with one entry per line.

    Blank lines are kept (they make the empty term); a final line break does
    not add an empty line.  The file is read whole, which suits a lexicon: a
    small, fixed-size list.
    """
    text = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1)
    return (text.select(F.posexplode(lines).alias("i", "value"))
            .select((F.col("i") + 1).cast("int").alias("line_no"), "value"))


def directory_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored directory responses, one file each, in the snapshot table's shape.

    Files are named by fetch number (``0001.json``, ``snapshot-17.json``):
    ``snapshot_id`` is the first run of digits in the name, ``fetched_at`` the
    file's modification time and ``http_status`` 200 (a failed fetch leaves no
    file).  Each body is read whole.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"(\d+)", 1).cast("long").alias("snapshot_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"))
