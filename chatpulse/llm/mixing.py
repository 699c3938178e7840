"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target size: its share of the total by weight, but never
more than ``MOST_COPIES`` times what it has.  Each of its documents is then taken
as many whole times as the target holds the source, and the rest of the target is
drawn with unequal odds.  A document's inclusion odds grow with the number of
binary digits of its size, as long texts carry more context for each copy, and are
scaled so that the expected size of the draw is the rest.  Documents whose odds
reach certainty are taken.  The others are ranked by random odds divided by
inclusion odds, and those with the least quotients are taken until the rest is
filled.  One that would overshoot is left out, and the draw goes on with those
after it that still fit.  The random numbers are hashes of the rows, so a second
run takes the same rows.

Everything is DataFrame arithmetic.  A source that holds a third of all rows is
ranked in many ranges of the quotient at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.llm import tables
from chatpulse.session import materialized

MOST_COPIES = 3
# Quotients are ranked as whole numbers of PLACE_BITS bits, in ranges that share their first RANGE_BITS.
PLACE_BITS, RANGE_BITS = 52, 12


def n_words(text: str) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, cycle: int = 3, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row of ``source_size`` for each source.

    Sources by code point, null last, weigh 1 to ``cycle`` in turn.  Where a
    share exceeds ``most_copies`` times the source's size, the excess goes to the
    other sources by weight.  The shares then are ``min(cap, level * weight)``
    for one common level, found by filling up sources in the order of
    ``cap / weight``.  The windows see one row for each source.
    """
    cap = F.col("source_size") * most_copies
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1).withColumn("cap", cap)
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("rest", F.col("total") - F.sum("cap").over(filled) + F.col("cap"))
            .withColumn("others", F.sum("weight").over(everything) - F.sum("weight").over(filled) + F.col("weight"))
            # The first source that its cap does not limit sets the level for itself and all after it.
            .withColumn("place", F.row_number().over(filled))
            .withColumn("level", F.min(F.when(F.col("rest") * F.col("weight") <= F.col("cap") * F.col("others"), F.struct(
                "place", F.col("rest") / F.col("others")))).over(everything)["col2"])
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).cast(
                "double").alias("target")))


def inclusion_odds(classes: DataFrame) -> DataFrame:
    """``chance`` of each class of documents, so that the expected size of the draw is ``open``.

    ``classes`` has the columns ``source``, ``digits``, ``words`` (the size of all its
    documents) and ``open``.  Chances are ``min(1, level * digits)``, with one level
    for a source, found by filling up its classes from the longest documents down.
    ``open`` becomes what is left beside the certain documents.
    """
    source = Window.partitionBy("source")
    down = source.orderBy(F.desc("digits"))
    weight = F.col("words") * F.col("digits")
    rest = F.col("open") - F.sum("words").over(down) + F.col("words")
    others = F.sum(weight).over(source) - F.sum(weight).over(down) + weight
    return (classes.withColumns({"rest": rest, "others": others})
            .withColumn("level", F.max(F.when(F.col("rest") * F.col("digits") <= F.col("others"), F.struct(
                "digits", F.col("rest") / F.col("others")))).over(source)["col2"])
            .withColumn("chance", F.least(F.lit(1.0), F.coalesce(F.col("level") * F.col("digits"), F.lit(1.0))))
            .withColumn("open", F.col("open") - F.sum(F.when(F.col("chance") >= 1, F.col("words")).otherwise(0)).over(source))
            .select("source", "digits", "chance", "open"))


def _place(chance: Column, row: Column) -> Column:
    """Random odds over inclusion odds, as a whole number in the same order."""
    u = (F.pmod(row, F.lit(1 << PLACE_BITS)) + 0.5) / float(1 << PLACE_BITS)
    return F.floor(u * (1 - chance) / (u * (1 - chance) + (1 - u) * chance) * float((1 << PLACE_BITS) - 1))


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def _filled(ranked: DataFrame, open_: DataFrame) -> DataFrame:
    """``source``, ``upto`` and ``gap``: the last place before a source's rows would exceed ``open``, and what stays open.

    ``ranked`` has ``source``, ``place`` and ``size``, ``open_`` one row for each source.
    """
    in_range = ranked.withColumn("range", F.shiftright("place", PLACE_BITS - RANGE_BITS))
    so_far = Window.partitionBy("source").orderBy("range")
    ranges = in_range.groupBy("source", "range").agg(F.sum("size").alias("size")).withColumn(
        "before", F.sum("size").over(so_far) - F.col("size"))
    # The range in which the target is exceeded, and then the place within it.
    over = tables.beside(materialized(ranges.alias("r").join(open_.alias("o"), _same("r", "o")).where(
        "before <= open AND before + size > open").select("r.source", "range", "before", "open")))
    inside = Window.partitionBy("source").orderBy("place")
    last = (in_range.alias("r").join(over.alias("o"), _same("r", "o") & (F.col("r.range") == F.col("o.range")))
            .groupBy("r.source", "place").agg(F.sum("size").alias("size"), F.first("before").alias("before"),
                                              F.first("open").alias("open"))
            .withColumn("sum", F.col("before") + F.sum("size").over(inside)).where("sum <= open")
            .groupBy("source").agg(F.max("place").alias("place"), F.max("sum").alias("sum")))
    # Without a fitting row in that range, all ranges before it are taken; a source that is never exceeded is taken whole.
    start = F.shiftleft("range", PLACE_BITS - RANGE_BITS) - 1
    found = over.alias("o").join(last.alias("l"), _same("o", "l"), "left").select(
        "o.source", F.coalesce("place", start).alias("upto"), (F.col("open") - F.coalesce("sum", "before")).alias("gap"))
    return tables.beside(materialized(open_.alias("a").join(found.alias("f"), _same("a", "f"), "left").select(
        "a.source", F.coalesce("upto", F.lit(1 << PLACE_BITS)).alias("upto"), F.coalesce("gap", F.lit(0.0)).alias("gap"))))


def mix(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), text: str = "text", source: str = "source",
        key: tuple[str, ...] = ("doc_id", "text"), most_copies: int = MOST_COPIES) -> DataFrame:
    """``columns`` with ``size``, ``source_size``, ``target`` and ``copies`` for each row of ``docs``.

    ``copies`` says how often the mix takes the row, 0 to ``most_copies`` times.
    Rows equal in ``key`` share their fate.  An empty or null text has size 0 and
    is taken as often as its source's whole copies say.  Null sources form one.
    A very long text is drawn only if it fits into what its source's target leaves open.
    """
    digits = F.length(F.bin("size"))
    rows = materialized(docs.select(F.col(source).alias("source"), n_words(text).alias("size"), F.xxhash64(*key).alias("row")))
    classes = materialized(rows.groupBy("source", digits.alias("digits")).agg(F.sum("size").alias("words")))
    aims = targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), most_copies=most_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    aims = tables.beside(materialized(aims.withColumn("whole", F.floor(ratio)).withColumn(
        "open", F.col("target") - F.col("whole") * F.col("source_size"))))
    odds = tables.beside(materialized(inclusion_odds(classes.where("words > 0").alias("c").join(
        aims.alias("a"), _same("c", "a")).select("c.source", "digits", "words", "open"))))

    ranked = rows.where("size > 0").alias("r").join(odds.alias("o"), _same("r", "o") & (digits == F.col("digits"))).where(
        "chance > 0 AND chance < 1").select("r.source", "size", _place(F.col("chance"), F.col("row")).alias("place"))
    first = _filled(ranked, odds.groupBy("source").agg(F.first("open").alias("open")))
    fitting = ranked.alias("r").join(first.alias("f"), _same("r", "f")).where("place > upto AND size <= gap").select(
        "r.source", "size", "place")
    second = _filled(fitting, first.select("source", F.col("gap").alias("open")))
    ends = first.alias("f").join(second.alias("s"), _same("f", "s")).select(
        "f.source", F.col("f.upto").alias("upto"), F.col("f.gap").alias("gap"), F.col("s.upto").alias("late"))
    plan = tables.beside(materialized(aims.alias("a").join(odds.alias("o"), _same("a", "o"), "left").join(
        ends.alias("e"), _same("a", "e"), "left").groupBy("a.source", "source_size", "target", "whole", "upto", "gap", "late").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("digits").isNotNull(), F.struct("digits", "chance")))).alias("chances"))))

    aim, size = F.col("_aim"), F.col("_size")
    chance = F.coalesce(F.try_element_at(aim.chances, F.length(F.bin(size))), F.lit(0.0))
    place = _place(chance, F.col("_row"))
    drawn = (size > 0) & (chance > 0) & ((chance >= 1) | (place <= aim.upto) | ((size <= aim.gap) & (place <= aim.late)))
    return (docs.select(*dict.fromkeys([*columns, text, source, *key])).select(
        *dict.fromkeys([*columns, source]), n_words(text).alias("_size"), F.xxhash64(*key).alias("_row")).join(
        plan.select(F.struct("*").alias("_aim")), F.col(source).eqNullSafe(aim.source)).select(
        *columns, size.alias("size"), aim.source_size.alias("source_size"), aim.target.alias("target"),
        (aim.whole + F.coalesce(drawn, F.lit(False)).cast("int")).cast("int").alias("copies")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's target."""
    return mix(tables.read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
