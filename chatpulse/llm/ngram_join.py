"""Exact Jaccard join of documents over their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  The join is a grouped prefix join:

1. Shingles are ordered by how many documents hold them, the rarest first.
   Linked documents then share a shingle within their first fifth, the prefix.
   A prefix shingle that no other document holds needs no further look.
2. Documents with the same set count as one, and sets with identical prefixes
   and size form one group.
3. Groups that share a prefix shingle are candidates, unless their sizes or the
   shingle's places in both prefixes rule a link out.
4. Candidate groups are expanded and their members' sets compared.

Only the components of the links are wanted.  So every group is compared with
the most typical group of each shared shingle first, which settles clusters of
near copies in linear time; then all pairs that are still apart are compared.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import exchange as ex
from chatpulse.llm import tables
from chatpulse.llm import text as tx
from chatpulse.llm.components import components
from chatpulse.session import materialized

WORDS, PERCENT = 5, 80
_SETS = pa.schema([("row", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("group", pa.binary()),
                   ("rare", pa.int32()), ("prefix", pa.list_(pa.int64())), ("shingles", pa.binary())])
_SETS_DDL = ("doc_id long, n_shingles long, set_id binary, group binary, rare int, prefix array<long>, "
             "shingles binary")


def shingle_sets(column: pa.ChunkedArray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and where each text's begin."""
    data, offsets = tx.flat(column)
    hashes, sizes = [np.zeros(0, np.uint64)], []
    for _, _, part, bounds in tx.pieces(data, offsets):
        part = tx.LOWER[part]
        starts, ends, firsts = tx.words(part, bounds)
        found, of = tx.shingles(tx.Rolling(part).ranges(starts, ends), firsts, words)
        if len(of) and (np.diff(of) < 0).any():
            order = np.argsort(of, kind="stable")
            found, of = found[order], of[order]
        edges = np.searchsorted(of, np.arange(len(bounds)))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            found[a:b].sort()
        if len(found):
            new = np.concatenate([[True], (found[1:] != found[:-1]) | (of[1:] != of[:-1])])
            found, of = found[new], of[new]
        hashes.append(found)
        sizes.append(np.bincount(of, minlength=len(bounds) - 1))
    return np.concatenate(hashes), np.concatenate([[0], *sizes]).cumsum()


def prefix_sets(docs: DataFrame, doc_id: str, text: str, block_bytes: int = ex.BLOCK_BYTES) -> DataFrame:
    """Per document its set's size, and for sets that may have a partner what the join needs.

    ``rare`` is how many of the set's shingles no other document holds,
    ``prefix`` the shingles that follow them within the prefix.
    """
    rows, n = ex.blocks(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", block_bytes)
    parts = ex.parts_for(n)
    by_block = rows.groupBy(ex.BLOCK)
    told = ex.answer(by_block.applyInArrow(
        ex.asking(lambda t: ex.distinct(shingle_sets(t["text"])[0]), parts, short=True), ex.ASKED))

    def sets(t: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, firsts = shingle_sets(t["text"]) if len(t) else (np.zeros(0, np.uint64), np.zeros(1, int))
        keys, place = np.unique(hashes, return_inverse=True)
        held = ex.read_answer(answers)[0][place] if len(keys) else np.zeros(0, int)
        out = {c: [None] * len(t) for c in ("set_id", "group", "rare", "prefix", "shingles")}
        sizes = np.diff(firsts)
        rare = np.diff(np.concatenate([[0], np.cumsum(held < 2)])[firsts])
        longest = sizes - (PERCENT * sizes + 99) // 100 + 1
        for i in np.flatnonzero((sizes > 0) & (rare < longest)):
            own, n_held = hashes[firsts[i]:firsts[i + 1]], held[firsts[i]:firsts[i + 1]]
            prefix = own[np.lexsort((own, n_held))][rare[i]:longest[i]]
            out["shingles"][i] = own.tobytes()
            out["set_id"][i] = blake2b(out["shingles"][i], digest_size=16).digest()
            # A shingle of its own sets a prefix apart from all others.
            out["group"][i] = out["set_id"][i] if rare[i] else blake2b(
                prefix.tobytes() + int(sizes[i]).to_bytes(8), digest_size=16).digest()
            out["rare"][i], out["prefix"][i] = int(rare[i]), prefix.view(np.int64)
        return tx.table(_SETS, row=t["doc_id"] if len(t) else [], n_shingles=sizes, **out).rename_columns(
            ["doc_id", *_SETS.names[1:]])

    return by_block.cogroup(told.groupBy(ex.BLOCK)).applyInArrow(sets, _SETS_DDL)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the distinct pairs of set ids ``a``, ``b``, those with similar sets.

    The pairs go to the sets, so that only sets with a partner are shuffled.
    """
    sets = sets.select("set_id", "shingles")
    pairs = materialized(pairs)
    wanted = tables.beside(pairs.select("b").distinct())
    both = sets.toDF("a", "a_set").join(tables.beside(pairs), "a").join(
        sets.toDF("b", "b_set").join(wanted, "b", "left_semi"), "b")

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["a_set"], batch["b_set"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                union = np.sort(np.concatenate([x, y]))
                shared = int((union[1:] == union[:-1]).sum())
                keep.append(100 * shared >= PERCENT * (len(union) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a binary, b binary")


def _possible(of: str, other: str) -> F.Column:
    """Whether sizes and the places of a shared shingle allow a link between two groups."""
    n, m = F.col(f"{of}.n"), F.col(f"{other}.n")
    left = 1 + F.least(n - F.col(f"{of}.place"), m - F.col(f"{other}.place"))
    return (F.greatest(n, m) * PERCENT <= F.least(n, m) * 100) & (left * (100 + PERCENT) >= (n + m) * PERCENT)


def link_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    block_bytes: int = ex.BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, one row for each row of ``docs``.

    The component is named by its smallest ``doc_id``; a component whose ids
    are all null, or a document without words, keeps its own id.  A text with
    fewer than five words has all its words as its only shingle.  Shingles are
    compared by 64-bit hashes.  Columns other than the two named are not read.
    """
    rows = tables.stored(prefix_sets(docs, doc_id, text, block_bytes))
    maybe = rows.where(F.col("set_id").isNotNull())
    sets = tables.stored(maybe.groupBy("set_id").agg(
        F.first("group").alias("group"), F.first("n_shingles").alias("n"), F.first("rare").alias("rare"),
        F.first("prefix").alias("prefix"), F.first("shingles").alias("shingles"),
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies")))
    groups = sets.groupBy("group").agg(F.first("n").alias("n"), F.first("rare").alias("rare"), F.first("prefix").alias(
        "prefix"), F.min_by("set_id", F.struct("rare", "set_id")).alias("typical"))
    posted = materialized(groups.select(
        "group", "typical", "n", "rare", F.posexplode("prefix").alias("at", "shingle")).select(
        "shingle", "group", "typical", "n", "rare", (F.col("at") + F.col("rare") + 1).alias("place")))

    # The most typical group of a shingle has the fewest shingles of its own.
    hubs = posted.groupBy("shingle").agg(F.count("*").alias("groups"), F.min(
        F.struct("rare", "typical", "n", "place")).alias("hub")).where("groups > 1")
    near = tables.look_up(posted.select("shingle", F.struct("typical", "n", "place").alias("p")), hubs, "shingle",
                          "groups", posted.count()).where(_possible("p", "hub")).select(
        F.col("p.typical").alias("a"), F.col("hub.typical").alias("b"))
    members = sets.join(groups.select("group", "typical"), "group").select(F.col("set_id").alias("a"), F.col(
        "typical").alias("b"))
    links = materialized(_similar(near.union(members).where("a <> b").distinct(), sets))
    roots = components(links)

    # Pairs that are still apart: all but the largest component of a shingle meet all groups.
    rooted = sets.select("set_id", "group", "n").join(roots, F.col("set_id") == F.col("id"), "left").select(
        "set_id", "group", F.coalesce("root", "set_id").alias("root"))
    placed = materialized(posted.select("shingle", "group", "n", "place").join(rooted, "group"))
    most = (placed.groupBy("shingle", "root").count().groupBy("shingle")
            .agg(F.count("*").alias("roots"), F.max_by("root", F.struct("count", "root")).alias("most"))
            .where("roots > 1").select("shingle", "most"))
    open_ = placed.join(most, "shingle")
    apart = open_.where("root <> most").alias("x").join(open_.alias("y"), "shingle").where(
        (F.col("x.root") != F.col("y.root")) & _possible("x", "y")).select(
        F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    more = materialized(_similar(apart, sets))
    if not more.isEmpty():
        roots = components(links.union(more))

    n_docs = rows.count()
    in_root = materialized(sets.select("set_id", "least_id", "copies").join(roots, F.col("set_id") == F.col("id"), "left")
                           .select("set_id", "least_id", "copies", F.coalesce("root", "set_id").alias("root")))
    of_root = in_root.groupBy("root").agg(F.min("least_id").alias("component_id"), F.count("*").alias("held"))
    of_set = tables.look_up(in_root, of_root, "root", "held", n_docs).select("set_id", "component_id", "copies")
    # Most documents can have no partner; they stay out of the join, where their null keys would meet in one task.
    alone = rows.where(F.col("set_id").isNull()).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    linked = tables.look_up(maybe.select("doc_id", "n_shingles", "set_id"), of_set, "set_id", "copies", n_docs)
    return alone.union(linked.select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return link_components(tables.read(spark, data_dir, "documents"))
