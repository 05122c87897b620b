"""Timestamps and epoch-nanosecond stamps.

Snapshot stamps are stored as epoch nanoseconds that are whole microseconds;
Spark timestamps hold microseconds, so the round trip is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ns_to_timestamp(ns: Column | str) -> Column:
    """Epoch nanoseconds to a timestamp, truncated to microseconds."""
    ns = _col(ns)
    # exact integer division (a double would lose the last digits); floor keeps
    # pre-1970 stamps truncated toward the past
    return F.timestamp_micros(F.floor(ns.cast("decimal(20,0)") / F.lit(1000)).cast("long"))


def timestamp_to_ns(ts: Column | str) -> Column:
    """A timestamp (or timestamp without zone, read as UTC) to epoch nanoseconds."""
    return F.unix_micros(_col(ts).cast("timestamp")) * F.lit(1000)
