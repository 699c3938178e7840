"""Pseudonyms against Python's HMAC, and the order of broker records against SQL."""

from __future__ import annotations

import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from chatpulse.plans import broker as bq
from chatpulse.plans import sharing as shq
from tests.conftest import assert_same_rows, data_dir, duck_connection, duck_rows, spark_rows


def alias(name: str, secret: str) -> str:
    return hmac.new(secret.encode(), name.lower().encode(), hashlib.sha256).hexdigest()


def hidden(text: str | None, secret: str) -> str | None:
    return text and re.sub(r"@(\w+)", lambda m: "@" + alias(m[1], secret), text)


@pytest.mark.parametrize("secret", ["", "key", "a secret of more than 64 bytes " * 3])
def test_mentions_are_replaced_and_all_else_stays(spark, secret):
    # Made-up chat lines.
    texts = ["@Ann hi", "hi @ann_1,@BOB@", "@@Élodie @ @-", "mail a@b.c", "", "no one", None, "@x", "@李雷! @x\n@x"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(shq.without_names(F.col("text"), secret)).collect()
    assert [r[0] for r in got] == [hidden(t, secret) for t in texts]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_has_one_copy_of_each_message_and_no_names(spark, folder):
    rows = duck_rows(duck_connection(data_dir(folder)), "SELECT DISTINCT msg_id, ts, channel, sender, text FROM chat_lines")
    want = [(i, ts, channel, alias(sender, "s"), hidden(text, "s")) for i, ts, channel, sender, text in rows]
    assert spark_rows(shq.pseudonymous_history(spark, data_dir(folder), "s")) == sorted(want, key=repr)


@pytest.mark.parametrize("block", [7, bq.OFFSET_BLOCK])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_disorder_matches_sql(spark, folder, block):
    path = data_dir(folder)
    assert_same_rows(bq.topic_disorder(spark, path, block), duck_connection(path), bq.TOPIC_DISORDER_SQL)
