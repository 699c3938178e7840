"""The stages' decisions on stored documents and on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline as cp
from chatpulse.llm.tables import read

STAGES = dict(cp.STAGES)


def test_all_stages_work_on_odd_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = read(spark, path, "documents")
    counts = [docs.count()]
    for name, stage in cp.STAGES[:-1]:
        docs = cp.tables.stored(stage(spark, docs, path))
        assert tuple(docs.columns) == cp.COLUMNS, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    packed = cp.pack(spark, docs, path)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text + " x"), (None, text.upper()), (None, "other words"), (5, None), (5, None)]
    df = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows],
                               "doc_id long, text string, lang string, source string, n_chars long")
    left = cp.keep_one_of_each_group(spark, df, "").collect()
    assert len(left) == 3 and sum((r.text or "").lower().startswith("w0") for r in left) == 1


def test_run_ends_with_sequences(spark):
    found = cp.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert {"doc_id", "piece", "sequence_id", "offset"} <= set(found.columns) and found.count() > 0


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string, copies int, kept boolean"
    docs = spark.createDataFrame([], schema)
    for name, stage in cp.STAGES[:-1]:
        assert stage(spark, docs, "").count() == 0, name
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, "en", "s", 1, "x", 2, False), (2, text, "en", "s", 1, "x", 2, False)], schema)
    for name, stage in cp.STAGES[1:-1]:
        assert stage(spark, docs, "").columns == list(cp.COLUMNS), name
