"""Type conversion helpers that return null for values that cannot be cast."""

from __future__ import annotations

import functools
import math

from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakeloom.functions.utc import epoch_seconds, instant_to_utc

# Type names allowed in a data contract.
CONTRACT_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "boolean": BooleanType(),
    "byte": ByteType(),
    "short": ShortType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "binary": BinaryType(),
}

# Strict string formats for each type. Spark's casts also accept values such as "NaN", "12d", or "2025" for a date.
INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
BOOLEAN_PATTERN = r"(?i:true|t|yes|y|1|false|f|no|n|0)"
DATE_PATTERN = r"\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
TIMESTAMP_PATTERN = DATE_PATTERN + r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"

_STRICT_PATTERNS = (
    (IntegralType, INTEGER_PATTERN),
    (FractionalType, DECIMAL_PATTERN),
    (BooleanType, BOOLEAN_PATTERN),
    (DateType, DATE_PATTERN),
    (TimestampNTZType, TIMESTAMP_PATTERN),
)
_TIME_WITH_ZONE_PATTERN = r":\d+(?:\.\d*)?\s*[A-Za-z+-]"


@functools.cache
def type_named(name: str, spark_types: bool = False) -> DataType | None:
    """Resolve a contract type name, or return None. ``spark_types`` also allows DDL such as ``decimal(18,2)``."""
    if name in CONTRACT_TYPES or not spark_types:
        return CONTRACT_TYPES.get(name)
    try:
        return DataType.fromDDL(name)
    except PySparkException:
        return None


def convert(
    value: Column, source: DataType, target: DataType, plain_text: bool = False
) -> Column:
    """Cast ``value`` from the ``source`` type to the ``target`` type, returning null on failure.

    Follows Spark's cast rules, with timestamps in UTC and numbers interpreted as epoch seconds. With ``plain_text``,
    strings must match the strict format of the target type, ignoring leading and trailing spaces.
    """
    if source == target:
        return value
    if isinstance(source, TimestampType):
        return convert(instant_to_utc(value), TimestampNTZType(), target)
    if isinstance(target, TimestampType):
        return F.timestamp_seconds(
            epoch_seconds(convert(value, source, TimestampNTZType(), plain_text))
        )
    if isinstance(source, StringType):
        return (
            parse_strict(value, target) if plain_text else _parse_lenient(value, target)
        )
    if isinstance(source, NumericType) and isinstance(target, TimestampNTZType):
        return instant_to_utc(value.try_cast("decimal(18,6)").try_cast("timestamp_ltz"))
    if isinstance(source, TimestampNTZType) and isinstance(target, NumericType):
        seconds = epoch_seconds(value)
        return (
            F.floor(seconds) if isinstance(target, IntegralType) else seconds
        ).try_cast(target)
    if isinstance(source, BinaryType) or isinstance(target, BinaryType):
        return convert(value.cast("string"), StringType(), target, plain_text)
    return value.try_cast(target)


def is_safe_cast(source: DataType, target: DataType) -> bool:
    """Return True if the cast can never fail, so row validation and the scan it requires can be skipped."""
    safe_source_types = {
        LongType(): (ByteType(), ShortType(), IntegerType()),
        TimestampNTZType(): (DateType(), TimestampType()),
        DateType(): (TimestampNTZType(), TimestampType()),
    }
    return source == target or source in safe_source_types.get(target, ())


def parse_strict(
    text: Column, target: DataType, known_to_match: Column | None = None
) -> Column:
    """Parse strings in the strict ``target`` format, ignoring outer spaces. Mismatches and overflows become null."""
    strict_pattern = next(
        (
            pattern
            for type_class, pattern in _STRICT_PATTERNS
            if isinstance(target, type_class)
        ),
        None,
    )
    return (
        cast_if_matches(text, f" *{strict_pattern} *", target, known_to_match)
        if strict_pattern
        else text.try_cast(target)
    )


def cast_if_matches(
    text: Column, pattern: str, target: DataType, known_to_match: Column | None = None
) -> Column:
    """Cast strings that fully match ``pattern``. Rows where ``known_to_match`` is true skip the regex check."""
    # A failed cast throws internally, which is expensive, so null out non-matching values first.
    matches = text.rlike(rf"\A{pattern}\z")
    value = F.when(
        matches if known_to_match is None else known_to_match | matches, text
    ).try_cast(target)
    return (
        _null_if_infinite(value, target)
        if isinstance(target, (FloatType, DoubleType))
        else value
    )


def _null_if_infinite(value: Column, data_type: DataType) -> Column:
    """Replace infinity from an overflow with null. A comparison would reference the value, and so parse it, twice."""
    return F.nanvl(value % F.lit(math.inf), F.lit(None)).cast(data_type)


def _parse_lenient(text: Column, target: DataType) -> Column:
    if not isinstance(target, TimestampNTZType):
        return text.try_cast(target)
    utc_timestamp = instant_to_utc(text.try_cast("timestamp_ltz"))
    return F.when(text.rlike(_TIME_WITH_ZONE_PATTERN), utc_timestamp).otherwise(
        text.try_cast(target)
    )


def is_blank(text: Column) -> Column:
    """Return true where the string is empty or contains only whitespace."""
    return ~text.rlike(r"\S")
