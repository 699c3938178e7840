"""The chat history in a form that can leave the house: names replaced by pseudonyms."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.sources import tables

# '@' directly followed by letters, decimal digits and underscores.
MENTION = r"@([\p{L}\p{Nd}_]+)"


def pseudonym(name: Column, secret: str) -> Column:
    """The name's HMAC-SHA256 under ``secret``, as hexadecimal digits; upper and lower case make no difference.

    Built from Spark's own hash function, so no row passes through Python.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.lower(name).cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def without_names(text: Column, secret: str) -> Column:
    """The text with the name in every mention replaced by its pseudonym."""
    names = F.transform(F.regexp_extract_all(text, F.lit(MENTION), F.lit(1)),
                        lambda name: F.concat(F.lit("@"), pseudonym(name, secret)))
    # One piece more than there are mentions: each piece but the last precedes one.
    pieces = F.split(text, MENTION, -1)
    joined = F.array_join(F.zip_with(pieces, names, lambda piece, name: F.concat(piece, F.coalesce(name, F.lit("")))), "")
    return F.when(text.contains("@"), joined).otherwise(text)


def pseudonymous_history(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """One copy of each message, with a lasting pseudonym for its chatter and for everyone it mentions.

    Exports under the same ``secret`` fit together.  Without one, a random secret
    is drawn and forgotten, and this export fits together with no other.
    """
    secret = secrets.token_hex(32) if secret is None else secret
    chat = tables.chat_lines(spark, data_dir).select("msg_id", "ts", "channel", "sender", "text").dropDuplicates(["msg_id"])
    return chat.select("msg_id", "ts", "channel", pseudonym(F.col("sender"), secret).alias("chatter"),
                       without_names(F.col("text"), secret).alias("text"))
