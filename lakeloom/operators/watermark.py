"""Expressions for filtering on high-water marks and serializing them.

Bounds are constants, so they are pushed down to the Parquet scan when the column needs no cast. For time columns that
do need one, the bound is also applied to the raw source column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakeloom.functions.conversion import convert
from lakeloom.plans.settings import Interval


@dataclass(frozen=True, eq=False)
class SourceTimeColumn:
    """A source column that sorts like the time it is cast to: a plain ISO string, epoch seconds or a timestamp.

    Its predicates are conservative: they match every row within the bound, and may match a few just outside it.
    """

    column: Column
    type: DataType

    @classmethod
    def of(
        cls,
        column: Column,
        source_type: DataType,
        target_type: DataType,
        plain_text: bool,
    ) -> SourceTimeColumn | None:
        if source_type == StringType():
            return (
                cls(column, source_type)
                if plain_text and target_type in (DateType(), TimestampNTZType())
                else None
            )
        if (
            source_type in (IntegerType(), LongType(), TimestampType())
            and target_type == TimestampNTZType()
        ):
            return cls(
                column, LongType() if source_type == IntegerType() else source_type
            )
        return None

    def at_least(self, bound: Column) -> Column:
        if self.type == StringType():
            return (self.column >= _to_date_string(bound)) | self.column.startswith(" ")
        return self.column >= convert(bound, TimestampNTZType(), self.type)

    def at_most(self, bound: Column) -> Column:
        if self.type == StringType():
            return (self.column < F.concat(_to_date_string(bound), F.lit("~"))) | (
                F.year(bound) > 9999
            )
        return self.column <= convert(bound, TimestampNTZType(), self.type)


def after_watermark(
    watermark_column: Column,
    last_watermark: Column,
    lookback: Interval | None = None,
    stored: SourceTimeColumn | None = None,
) -> Column:
    """Return a predicate for values strictly greater than ``last_watermark`` minus ``lookback``."""
    bound = last_watermark - F.lit(lookback) if lookback else last_watermark
    return (
        stored.at_least(bound) & (watermark_column > bound)
        if stored
        else watermark_column > bound
    )


def within_period(
    watermark_column: Column,
    start: Column,
    end: Column,
    stored: SourceTimeColumn | None = None,
) -> Column:
    """Return a predicate for values from ``start`` (inclusive) to ``end`` (exclusive)."""
    in_range = (watermark_column >= start) & (watermark_column < end)
    return (
        stored.at_least(start) & stored.at_most(end) & in_range if stored else in_range
    )


def serialize_watermark(value: Column, value_type: DataType) -> Column:
    """Serialize a watermark to a string that casts back to the same value in any session time zone."""
    if isinstance(value_type, TimestampType):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    return value.cast("string")


def _to_date_string(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("string")
