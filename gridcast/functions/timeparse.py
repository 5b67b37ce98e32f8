"""Parsing of gateway reading times.

Gateways send the measurement time as text in several layouts: a date, a
space or ``T``, a time with an optional fraction of any length, then an offset
``+hh:mm``/``-hh:mm``, ``Z`` or nothing (meaning UTC). One regular expression
checks the layout; Spark's own string-to-timestamp cast then parses it,
truncating the fraction to microseconds and rejecting impossible dates such
as February 30 or hour 25 (null instead of rolling over). Text without an
offset gets ``Z`` first, so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: date, separator, time, optional fraction, optional offset.
READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def parse_reading_time(text: Column) -> Column:
    """UTC timestamp of a reading-time text, or null when it cannot be parsed."""
    t = F.trim(text)
    has_offset = t.endswith("Z") | (F.substring(t, -6, 1).isin("+", "-") & (F.substring(t, -3, 1) == ":"))
    utc_text = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(READING_TIME_PATTERN), utc_text.try_cast("timestamp"))


def bucket_start(ts: Column, minutes: int = 15) -> Column:
    """Start of the left-closed UTC bucket of ``minutes`` holding ``ts``."""
    micros = F.unix_micros(ts)
    width = F.lit(minutes * 60 * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))
