"""Joins in which a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatpulse.llm.components import components
from chatpulse.llm.tables import look_up


def test_frequent_keys_get_the_same_values_and_stay_spread_out(spark):
    rows = spark.range(0, 30_000, 1, 8).select("id", F.when(F.col("id") % 3 > 0, F.lit(0)).otherwise(F.col("id")).alias("key"))
    values = rows.where("key % 2 = 0").groupBy("key").agg(F.count("*").alias("n"), (F.col("key") * 2).alias("value"))
    found = look_up(rows, values, "key", "n", 30_000)
    assert sorted(found.columns) == ["id", "key", "value"]
    assert found.where("value <> 2 * key").isEmpty()
    assert found.count() == rows.where("key % 2 = 0").count() == found.select("id").distinct().count()
    most = found.where("key = 0").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most < 3000  # of 20,000 rows with this key


def test_an_id_with_thousands_of_neighbours_and_a_chain_are_one_component(spark):
    star, chain = [(4000, i) for i in range(5, 4000)], [(i + 1, i) for i in range(4000, 4040)]
    found = components(spark.createDataFrame([*star, *chain, (1, 2), (2, 1), (3, 2)], "a long, b long"))
    assert {(r.root, r["count"]) for r in found.groupBy("root").count().collect()} == {(5, 4036), (1, 3)}
