"""Event-time windows as column expressions over UTC epoch microseconds.

The *sampling window* keeps only the last ``length`` of every ``slide``: with
the defaults, the last 30 seconds of every 10 minutes.  A message at ``ts``
belongs to the window whose end is the next multiple of ``slide`` since the
UTC epoch when ``ts`` lies in ``[end - length, end)``; otherwise it belongs to
no window.  Spark's ``window()`` rejects a slide longer than the length, so
the gate is plain arithmetic, which Catalyst keeps inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# The analytics job's window: 30 seconds long, one every 10 minutes.
SAMPLE_LENGTH_SECONDS = 30
SAMPLE_SLIDE_SECONDS = 600


def _micros(seconds: int) -> int:
    return int(seconds) * MICROS_PER_SECOND


def in_sampling_window(ts: Column, length_s: int = SAMPLE_LENGTH_SECONDS,
                       slide_s: int = SAMPLE_SLIDE_SECONDS) -> Column:
    """True when ``ts`` falls in the last ``length_s`` seconds of its slide."""
    slide, length = _micros(slide_s), _micros(length_s)
    return F.pmod(F.unix_micros(ts), F.lit(slide)) >= F.lit(slide - length)


def next_boundary(ts: Column, slide_s: int = SAMPLE_SLIDE_SECONDS) -> Column:
    """The first multiple of ``slide_s`` since the epoch strictly after ``ts``."""
    slide = _micros(slide_s)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(slide)) + F.lit(slide))


def sampling_window_end(ts: Column, length_s: int = SAMPLE_LENGTH_SECONDS,
                        slide_s: int = SAMPLE_SLIDE_SECONDS) -> Column:
    """End of the sampling window holding ``ts``, NULL when it is in none."""
    return F.when(in_sampling_window(ts, length_s, slide_s), next_boundary(ts, slide_s))


def tumbling_window_start(ts: Column, size_s: int) -> Column:
    """Start of the epoch-aligned window of ``size_s`` seconds holding ``ts``."""
    size = _micros(size_s)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of ``ts`` as ``YYYY-MM-DD``, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")
