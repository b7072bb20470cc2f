"""Schema registry wire format: a zero magic byte, a four-byte big-endian schema id, then the Avro body."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def has_valid_header(value: Column) -> Column:
    return (F.length(value) >= HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(MAGIC_BYTE)
    )


def schema_id(value: Column) -> Column:
    """Extract the schema id as an unsigned integer, or null if the header is invalid."""
    return F.when(
        has_valid_header(value),
        F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"),
    )


def body(value: Column) -> Column:
    """Extract the bytes after the header, or null if the header is invalid."""
    return F.when(has_valid_header(value), F.substr(value, F.lit(HEADER_BYTES + 1)))


def get_header_error(value: Column, known_ids: Collection[int]) -> Column:
    """Return an error code if the header does not resolve to a known schema, otherwise null."""
    return (
        F.when(value.isNull(), "tombstone")
        .when(F.length(value) < HEADER_BYTES, "too_short")
        .when(~has_valid_header(value), "bad_magic")
        .when(~schema_id(value).isin(list(known_ids)), "unknown_schema")
    )
