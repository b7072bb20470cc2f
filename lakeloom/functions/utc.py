"""Timestamp arithmetic that is independent of the session time zone.

The library represents all timestamps as ``timestamp_ntz`` in UTC, so tables and watermarks read the
same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def instant_to_utc(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def epoch_seconds(utc_timestamp: Column) -> Column:
    """Return the seconds since the Unix epoch as an exact decimal."""
    return (utc_timestamp - F.expr(_EPOCH)).cast("decimal(19,6)")


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(19,6)") * 1000).cast("bigint")
