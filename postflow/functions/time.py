"""Time buckets.

Hours are computed from the instant itself (microseconds since the Unix
epoch), so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def hour_of(ts: Column) -> Column:
    """Floor a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC (the segmenter's time axis)."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("long")


def from_hour_index(idx: Column) -> Column:
    """Inverse of :func:`hour_index`."""
    return F.timestamp_micros(idx.cast("long") * F.lit(MICROS_PER_HOUR))


def epoch() -> Column:
    """1970-01-01 00:00 UTC, the start of any series never segmented."""
    return F.timestamp_micros(F.lit(0))
