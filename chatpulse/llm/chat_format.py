"""Chat conversations as training text that reads back exactly.

A turn is written as ``<turn role>text</turn>`` and a line break.  The parser
cuts at every ``</turn>``, and a turn begins at the last ``<turn `` before the
cut.  A backslash and a letter stand for a backslash or an angle bracket.

Turns are first written as they are, and the result is parsed again.  Where the
parser does not recover the turn, its backslashes and angle brackets are
written as such pairs, which leaves no mark inside.

Everything is built from SQL functions, so rendering and parsing both stay in
the query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>"
# The backslash comes first when escaping and last when reading back.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    """Write backslashes and angle brackets as a backslash and a letter."""
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(">"), text, F.lit(CLOSE + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    def one(written: Column) -> Column:
        turn = F.substring_index(written, OPEN, -1)
        role = F.substring_index(turn, ">", 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substring(turn, F.length(role) + 2, F.length(
            turn))).alias("text"))
    pieces = F.split(formatted, CLOSE + "\n?", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), one)


def format_turns(turns: Column) -> Column:
    """An array of ``role`` and ``text`` as one text, with escapes only where it would read back differently."""
    def one(turn: Column) -> Column:
        plain = _render(turn.role, turn.text)
        same = parse(plain) == F.array(F.struct(turn.role.alias("role"), turn.text.alias("text")))
        return F.when(same, plain).otherwise(_render(escape(turn.role), escape(turn.text)))
    return F.array_join(F.transform(turns, one), "")


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """``conv_id``, ``formatted`` and ``turns`` as read back from it, one row for each conversation.

    Turns are ordered by number, role and text; repeated rows stay.  A null role
    or text counts as empty.  Rows without a conversation form one.  Other
    columns are not read.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(
        text, F.lit("")).alias("text"))
    return (rows.groupBy(F.col(conversation).alias("conv_id"))
            .agg(F.array_sort(F.collect_list(said)).alias("turns"))
            .select("conv_id", format_turns(F.col("turns")).alias("formatted"))
            .withColumn("turns", parse(F.col("formatted"))))


def learnt_text(turns: Column, role: str = "assistant") -> Column:
    """What the loss covers: the texts of one role, in order, without marks and escapes."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t.role == role), lambda t: t.text), "")
