"""From raw documents to packed training sequences.

``run`` applies the stages one after another.  Every stage reads what the one
before it kept, from a Parquet table in the shared checkpoint folder, so a lost
executor costs no more than part of one stage.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import tables
from chatpulse.llm.mixing import mix
from chatpulse.llm.ngram_join import link_components
from chatpulse.llm.packing import default_tokenizer, pack_sequences, token_pieces
from chatpulse.llm.quality import judge
from chatpulse.llm.repeats import remove_repeats

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MOST_ROWS = 500


def _small_batches(spark: SparkSession) -> None:
    """From now on, send at most ``MOST_ROWS`` texts at a time to Python.

    Texts can be long, and memory holds several batches at once.
    """
    if not 0 < int(spark.conf.get(ARROW_ROWS)) <= MOST_ROWS:
        spark.conf.set(ARROW_ROWS, MOST_ROWS)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; null and empty texts go, and repeated rows are judged alike."""
    _small_batches(spark)
    return judge(docs, COLUMNS).where("kept").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Repeated rows and rows without an id count as documents too; a document
    without words is a group of its own.  The groups are settled on hashes of the
    rows.  Texts are then only read again: those of rows that go, or that occur
    more than once, are told by their hash.
    """
    _small_batches(spark)
    keyed = docs.select(*COLUMNS, F.xxhash64(*COLUMNS).alias("row"))
    rows = tables.stored(link_components(keyed, "row").groupBy(F.col("doc_id").alias("row"), "component_id").count())
    gone = tables.beside(rows.where("row <> component_id").select("row"))
    repeated = tables.beside(rows.where("row = component_id AND count > 1").select("row"))
    kept = keyed.join(gone, "row", "left_anti")
    return kept.join(repeated, "row", "left_anti").union(
        kept.join(repeated, "row", "left_semi").dropDuplicates(["row"])).select(*COLUMNS)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; one that is left with nothing goes."""
    _small_batches(spark)
    left = remove_repeats(docs, COLUMNS, whole_characters=True).where("n_removed = 0 OR length(kept) > 0")
    text = F.col("kept").cast("string")
    return left.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    A document without words has no size to take.  Repeated rows count each.
    """
    return mix(docs, COLUMNS).where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens.

    A null or empty text has one token, its end; repeated rows are packed each.
    """
    _small_batches(spark)
    return pack_sequences(token_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", remove_shared_passages),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = tables.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir))
    return docs
