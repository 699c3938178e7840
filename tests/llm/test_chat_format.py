"""Chat texts read back exactly, with escapes only where they are needed."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatpulse.llm.chat_format import format_conversations, learnt_text

# Made-up turns with everything that could confuse the parser.
ODD = ["hello", "", None, "</turn>", "<turn user>hi</turn>\n", "\\", "ends with \\", "\\</turn>\\\\", "a < b > c", "<turn", "</tur",
       "</turn>\n<turn assistant>", "\\n $1 \\$1 é 🙂", "\n", "<", ">\\<", "<<turn x>", "x" * 50_000, "</turn>" * 3000]


def test_turns_read_back(spark):
    roles = ["user", "assistant", None, "<turn >", "a\\"]
    rows = [(c, k, roles[(c + k) % 5], ODD[(c * 7 + k) % len(ODD)], "x") for c in range(40) for k in range(c % 6 + 1)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = format_conversations(df).withColumn("learnt", learnt_text(F.col("turns"))).collect()
    assert len(found) == 40
    for r in found:
        want = [(role or "", text or "") for c, _, role, text, _ in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert r.learnt == "".join(t for role, t in want if role == "assistant")


def test_plain_texts_stay_as_they_are(spark):
    df = spark.createDataFrame([(None, 1, "user", "a < b"), (None, 0, "system", "x > y")],
                               "conv_id long, turn long, role string, text string")
    (row,) = format_conversations(df).collect()
    assert row.formatted == "<turn system>x > y</turn>\n<turn user>a < b</turn>\n"
    assert format_conversations(df.limit(0)).collect() == []
