"""Event time of a message, taken from its payload.

The ``timestamp`` key wins whenever it is present, whatever its value; otherwise
``block_timestamp`` is used. The chosen value is read as epoch seconds: numbers
and numeric text are read (fractions truncated toward zero), and a null or
non-numeric value reads as 0, with no fallback to the other key. A payload with
neither key has no event time. Seconds outside 0..253402300799 give no event
time and make the message malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txwatch.schemas import MAX_EPOCH_SECONDS


#: Names such as ``NaN`` and suffixes such as ``12d`` are text here, though Java reads them as numbers.
NUMERAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def time_key(parsed: Column) -> Column:
    """The VARIANT of the deciding time key; SQL null only when neither key is present."""
    return F.coalesce(parsed.getField("timestamp"), parsed.getField("block_timestamp"))


def raw_seconds(parsed: Column) -> Column:
    """Seconds as DOUBLE, before the range check; null when neither key is present.

    Numbers and numeric text are read; null, booleans, other text, objects and
    arrays read as 0.
    """
    key = time_key(parsed)
    is_number = F.try_variant_get(key, "$", "string").rlike(NUMERAL)
    as_number = F.when(is_number, F.coalesce(F.try_variant_get(key, "$", "double"), F.lit(0.0))).otherwise(F.lit(0.0))
    return F.when(key.isNotNull(), as_number)


def seconds_in_range(seconds: Column) -> Column:
    # Truncation toward zero happens after the test, so (-1, MAX + 1) is the open range.
    return (seconds > F.lit(-1.0)) & (seconds < F.lit(float(MAX_EPOCH_SECONDS + 1)))


def event_time(parsed: Column) -> Column:
    """Event TIMESTAMP of a parsed payload; null when absent or out of range."""
    secs = raw_seconds(parsed)
    return F.when(seconds_in_range(secs), F.timestamp_seconds(secs.cast(T.LongType())))


def is_stale(event: Column, publish_time: Column, skew: str = "12 hours") -> Column:
    """Event time more than ``skew`` before publish time. Exactly ``skew`` passes; no publish time passes."""
    return publish_time.isNotNull() & (event < publish_time - F.expr(f"INTERVAL {skew}"))
