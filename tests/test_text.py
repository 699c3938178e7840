"""Tokenising, matching and crediting on hand-worked messages."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatpulse.functions import text as tx
from chatpulse.functions import windows as W

TERMS = sorted({"zap", "wow", ":]", "(?", ""})


def java_split(text: str) -> list[str]:
    """Java's ``String.split(" ")``: trailing empty strings dropped, no match keeps the input."""
    low = text.lower()
    if " " not in low:
        return [low]
    parts = low.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def run(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    tokens = tx.tokens(F.col("text"))
    matches = tx.matches(tokens, TERMS)
    out = df.select("i", tokens.alias("tokens"), matches.alias("matches"),
                    tx.is_hit(tokens, TERMS).alias("hit"), tx.credited_term(matches).alias("term"))
    return {r.i: r for r in out.collect()}


def test_hand_worked_cases(spark):
    cases = {
        "zap": (["zap"], ["zap"], "zap"),
        "ZAP": (["zap"], ["zap"], "zap"),
        "zap zap wow": (["zap", "zap", "wow"], ["zap", "wow"], "wow"),
        "zap!": (["zap!"], [], None),
        "wow zap wow": (["wow", "zap", "wow"], ["wow", "zap"], "zap"),
        "hi  there": (["hi", "", "there"], [""], ""),
        "hi  ": (["hi"], [], None),
        "   ": ([], [], None),
        "zap\twow": (["zap\twow"], [], None),
        "": ([""], [""], ""),
        " :]": (["", ":]"], ["", ":]"], ":]"),
        "(?": (["(?"], ["(?"], "(?"),
    }
    texts = list(cases)
    got = run(spark, texts)
    for i, text in enumerate(texts):
        tokens, matches, term = cases[text]
        r = got[i]
        assert list(r.tokens) == tokens, text
        assert list(r.matches) == matches, text
        assert r.hit == bool(matches), text
        assert r.term == term, text


ALPHABET = st.sampled_from(list("zapwo :]( ?\tZAPÄß") + ["  ", "ǅ", "İ"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=25))
def test_tokens_follow_java_split(spark, texts):
    got = run(spark, texts)
    for i, text in enumerate(texts):
        assert list(got[i].tokens) == java_split(text), repr(text)
        seen = []
        for t in java_split(text):
            if t in TERMS and t not in seen:
                seen.append(t)
        assert list(got[i].matches) == seen, repr(text)
        assert got[i].term == (seen[-1] if seen else None)


def test_sampling_window_edges(spark):
    import datetime as dt
    utc = dt.timezone.utc
    rows = [
        (1, dt.datetime(2024, 1, 1, 0, 9, 29, 999999, tzinfo=utc), None),
        (2, dt.datetime(2024, 1, 1, 0, 9, 30, tzinfo=utc), dt.datetime(2024, 1, 1, 0, 10, tzinfo=utc)),
        (3, dt.datetime(2024, 1, 1, 0, 9, 59, 999999, tzinfo=utc), dt.datetime(2024, 1, 1, 0, 10, tzinfo=utc)),
        (4, dt.datetime(2024, 1, 1, 0, 10, tzinfo=utc), None),
        (5, dt.datetime(2024, 1, 1, 23, 59, 45, tzinfo=utc), dt.datetime(2024, 1, 2, 0, 0, tzinfo=utc)),
    ]
    df = spark.createDataFrame([(i, t) for i, t, _ in rows], "i int, ts timestamp")
    got = {r.i: r.e for r in df.select("i", F.unix_micros(W.sampling_window_end(F.col("ts"))).alias("e")).collect()}
    for i, _, end in rows:
        want = None if end is None else int(end.timestamp() * 1_000_000)
        assert got[i] == want, i
