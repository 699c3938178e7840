"""Topic record formats.

A channel name carries a leading ``#``.  Topic names drop the first character
of the channel, whatever it is; record keys and leader values keep it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic that carries each window's leading channel.
LEADER_TOPIC = "hostNewChannel"
# Suffix of the per-channel result topics.
RESULTS_SUFFIX = "_results"
# Value prefixes of the per-channel result records.
HITS_PREFIX = "TotalMemes,"
MESSAGES_PREFIX = "TotalMsg,"
# Chat command that promotes a channel.
HOST_COMMAND = ".host "


def drop_first_char(col: Column) -> Column:
    """The string without its first character (SQL ``substring(c, 2)``)."""
    return F.substring(col, 2, 2 ** 31 - 1)


def topic_of(channel: Column) -> Column:
    """The channel's topic: the channel name without its prefix."""
    return drop_first_char(channel)


def results_topic(channel: Column) -> Column:
    """The per-channel topic that carries hit and message counts."""
    return F.concat(topic_of(channel), F.lit(RESULTS_SUFFIX))


def count_value(prefix: str, n: Column) -> Column:
    """``<prefix><n>`` with ``n`` in decimal."""
    return F.concat(F.lit(prefix), n.cast("string"))


def host_command(channel: Column) -> Column:
    """The chat command that hosts ``channel``."""
    return F.concat(F.lit(HOST_COMMAND), drop_first_char(channel))


def null_key() -> Column:
    """Result records carry no key."""
    return F.lit(None).cast("string")
