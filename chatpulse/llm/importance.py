"""Drawing the documents that look most like a set of target texts.

Runs of words are hashed into buckets, and each bucket's gain is how much more
often the target texts use it than all documents do.  A document weighs as much
as its runs gain on average; a random draw, the same in every run, is added to
the weight, and the highest sums are drawn.  That samples documents without
replacement in proportion to their importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chatpulse.llm import tables
from chatpulse.llm import text as tx

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word is a run of digits, lower-case ASCII letters and characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def with_buckets(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text: str = "text", longest: int = 1,
                 buckets: int = 10_000) -> DataFrame:
    """``columns`` with ``n_words`` and ``buckets``, one entry for each run of 1 to ``longest`` words of the text.

    Only A to Z are lower-cased.  A run's bucket is the unsigned CRC-32 of its
    words, joined by one space, modulo ``buckets``.  A null or empty text has no
    words.  Columns of ``columns`` named like a result are replaced.
    """
    new = T.StructType.fromDDL("n_words long, buckets array<int>")
    kept = [c for c in columns if c not in new.fieldNames()]
    schema = T.StructType([*[docs.schema[c] for c in kept], *new.fields])
    arrow = to_arrow_schema(schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split
        splitter = Split(Regex(WORD), behavior="removed", invert=True)
        for part in (small for batch in batches for small in tx.slices(batch, "_words")):
            sizes, found = [], []
            for line in part["_words"].to_pylist():
                places = [place for _, place in splitter.pre_tokenize_str(line)]
                sizes.append(len(places))
                found.append([crc32(line[first:end].encode()) % buckets for n in range(longest)
                              for (first, _), (_, end) in zip(places, places[n:])])
            edges = np.cumsum([0, *map(len, found)])
            runs = pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                            pa.array([b for one in found for b in one], pa.int32()))
            yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], pa.array(sizes, pa.int64()),
                                              runs.cast(arrow.field("buckets").type)], schema=arrow)

    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return docs.select(*kept, F.regexp_replace(lowered, GAP, " ").alias("_words")).mapInArrow(split, schema)


def histogram(rows: DataFrame, buckets: int = 10_000) -> list[int]:
    """How many runs fall into each bucket; at most ``buckets`` numbers reach the calling process."""
    counts = [0] * buckets
    for row in rows.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[row["bucket"]] = row["count"]
    return counts


def gains(source: list[int], target: list[int]) -> list[int]:
    """Each bucket's gain in thousandths: the logarithm of its share of the target against that of the source."""
    s_all, t_all, n = sum(source), sum(target), len(source)
    return [math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
            for s, t in zip(source, target, strict=True)]


def weight(gain: list[int], buckets: str = "buckets") -> Column:
    """The mean gain of a row's buckets, rounded down; 0 without any."""
    # One string, so that the plan holds a single constant.
    table = F.split(F.lit(",".join(map(str, gain))), ",").cast("array<long>")
    total = F.aggregate(buckets, F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get(table, b))
    n = F.size(buckets)
    return F.when(n > 0, (total - F.pmod(total, n)) / n).otherwise(0).cast("long")


def luck(key: str, seed: int) -> Column:
    """A Gumbel-distributed number in thousandths, drawn from ``seed`` and the key alone."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(drawn, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32)))).cast("long")


def ranked(rows: DataFrame, eligible: Column, key: str, score: str, most: int) -> DataFrame:
    """``rows`` with ``rank``: 1 to ``most`` for the eligible rows with the highest whole-number ``score``, else null.

    Ties go to the smaller key.  Rows are counted by score first, so that each
    score's rows are put in order on their own, and only the counts as a whole.
    """
    counts = rows.where(eligible).groupBy(score).count()
    above = F.sum("count").over(Window.orderBy(F.desc(score))) - F.col("count")
    higher = counts.select(score, above.alias("_above")).where(F.col("_above") < most)
    least = higher.agg(F.min(score)).first()[0]
    none = F.lit(None).cast("long")
    if least is None:
        return rows.withColumn("rank", none)
    near = eligible & (F.col(score) >= least)
    place = F.col("_above") + F.row_number().over(Window.partitionBy(score).orderBy(F.asc_nulls_last(key)))
    top = rows.where(near).join(higher, score).withColumn("rank", F.when(place <= most, place)).drop("_above")
    return top.unionByName(rows.where(~near).withColumn("rank", none))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, columns: tuple[str, ...] = ("doc_id",),
             text: str = "text", key: str = "doc_id", longest: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """``columns`` with ``n_features, weight, score, rank``; the drawn rows are those with a rank.

    ``target`` holds the texts to look like, in a column named as in ``docs``.
    ``percent`` of the rows with at least ``least_words`` words are drawn.  A null
    or empty text has no features and the weight 0.  Repeated rows have equal
    scores and count each.  A null ``key`` draws like an empty one and comes last
    among ties.  Without target texts all gains come from the documents alone.
    Columns of ``columns`` that are named like a result are replaced.
    """
    result = ("n_features", "weight", "score", "rank")
    kept = tuple(dict.fromkeys([key, *[c for c in columns if c not in result]]))
    rows = tables.stored(with_buckets(docs, kept, text, longest, buckets))
    gain = gains(histogram(rows, buckets), histogram(with_buckets(target, (), text, longest, buckets), buckets))
    weighed = tables.stored(rows.select(
        *kept, "n_words", F.size("buckets").cast("long").alias("n_features"), weight(gain).alias("weight")).withColumn(
        "score", F.col("weight") + luck(key, seed)))
    eligible = F.col("n_words") >= least_words
    most = weighed.where(eligible).count() * percent // 100
    return ranked(weighed, eligible, key, "score", most).select(*[c for c in columns if c not in result], *result)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with the tenth of them that looks most like the benchmark texts ranked."""
    return resample(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
