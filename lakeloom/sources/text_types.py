"""Type inference and casting for records whose values are all strings, such as those from delimited and XML files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from lakeloom.functions.columns import any_of
from lakeloom.functions.conversion import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    cast_if_matches,
    parse_strict,
)
from lakeloom.functions.evolution import deduplicate_field_names, map_leaves, widen
from lakeloom.sources.feed import RESPELLED

# Candidate types for inference, narrowest first, each with the pattern its values must match.
INFERRED_TYPES = (
    (IntegerType(), INTEGER_PATTERN),
    (LongType(), INTEGER_PATTERN),
    (DoubleType(), DECIMAL_PATTERN),
    (BooleanType(), "(?i:true|false)"),
    (DateType(), DATE_PATTERN),
    (TimestampNTZType(), TIMESTAMP_PATTERN),
)

# Patterns that guarantee a lossless cast to each type. Less common values, such as leap days, get full validation.
_VALID_DATE_PATTERN = r"\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
SAFE_CAST_PATTERNS = {
    IntegerType(): r"-?+[1-9]\d{0,8}+|0",
    LongType(): r"-?+[1-9]\d{0,17}+|0",
    DoubleType(): r"-?+(?![\d.]{16})(?:[1-9]\d*+|0)(?:\.\d++)?+",
    BooleanType(): "true|false",
    DateType(): _VALID_DATE_PATTERN,
    TimestampNTZType(): _VALID_DATE_PATTERN
    + r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6}+)?+",
}


def infer_leaf_types(records: DataFrame, schema: StructType) -> StructType:
    """Infer the type of each leaf field in ``schema`` from all its non-empty values in the ``texts`` column.

    A single mismatched value widens the type. String fields cannot widen further and are skipped.
    """
    leaves = [
        extractor(F.col("texts"))
        for extractor in _leaf_extractors(deduplicate_field_names(schema))
    ]
    if not leaves:
        return schema
    exploded_df = records.select(F.posexplode(F.array(*leaves)).alias("leaf", "values"))
    types_by_leaf = infer_narrowest_types(
        exploded_df.select("leaf", F.explode("values").alias("text"))
    )
    leaf_types = (types_by_leaf.get(index, NullType()) for index in range(len(leaves)))
    return map_leaves(
        schema, lambda leaf: leaf if leaf == StringType() else next(leaf_types)
    )


def infer_narrowest_types(df: DataFrame) -> dict[int, DataType]:
    """Return the narrowest type that fits all non-empty ``text`` values of each ``leaf`` in ``df``.

    Each value sets the bit for its narrowest type, so only one bitmask per leaf and task is shuffled.
    """
    masks_df = (
        _with_type_bit(df).groupBy("leaf").agg(F.expr("bit_or(IF(text != '', bit, 0))"))
    )
    return {leaf: _widest_type(mask) for leaf, mask in masks_df.collect()}


def with_typed_payload(
    records: DataFrame, schema: StructType, is_safe_cast: Column | None = None
) -> DataFrame:
    """Cast the ``texts`` column to a typed ``payload``. Failed casts become null and are flagged in ``problem``.

    Values that do not round-trip, such as ``007``, are also flagged so that they can be rescued. ``is_safe_cast``
    marks rows whose values are all known to match ``SAFE_CAST_PATTERNS``.
    """
    texts, payload = F.col("texts"), F.col("payload")
    cast_error = F.when(
        _any_leaf(_is_cast_failure, texts, payload, schema), "wrong_type"
    )
    cast_error = cast_error.when(
        _any_leaf(_is_lossy_cast, texts, payload, schema), RESPELLED
    )
    problem = F.coalesce(
        "problem",
        cast_error if is_safe_cast is None else F.when(~is_safe_cast, cast_error),
    )
    typed_df = records.withColumn("payload", _parse_leaves(texts, schema, is_safe_cast))
    return typed_df.select("origin", "raw", "payload", problem.alias("problem"))


def cast_to_inferred_type(value: Column, target: DataType) -> Column:
    """Cast a column to ``target`` using the type inference patterns. Values that do not match become null."""
    return cast_if_matches(value.cast("string"), dict(INFERRED_TYPES)[target], target)


def to_string_schema(schema: StructType) -> StructType:
    return map_leaves(schema, lambda leaf: StringType())


def _with_type_bit(df: DataFrame) -> DataFrame:
    """Add a ``bit`` column for the narrowest type that fits ``text``. A cheap pre-check selects the patterns to try."""
    category_expr = F.expr(
        """CASE WHEN text < '+' OR text >= ':' THEN IF(octet_length(text) <= 5, 'word', 'other')
                WHEN substr(text, 5, 1) = '-' AND substr(text, 8, 1) = '-' THEN 'time'
                ELSE 'number' END"""
    )

    def try_parse(data_type: DataType, category: str) -> Column:
        text = F.expr(f"IF(look = '{category}', text, NULL)")
        return cast_if_matches(text, dict(INFERRED_TYPES)[data_type], data_type)

    type_checks = {
        IntegerType(): F.col("whole").between(-(2**31), 2**31 - 1),
        LongType(): F.col("whole").isNotNull(),
        DoubleType(): try_parse(DoubleType(), "number").isNotNull(),
        BooleanType(): try_parse(BooleanType(), "word").isNotNull(),
        DateType(): try_parse(DateType(), "time").isNotNull(),
        TimestampNTZType(): try_parse(TimestampNTZType(), "time").isNotNull(),
    }
    bits = [
        F.when(type_checks[data_type], 1 << bit)
        for bit, (data_type, _) in enumerate(INFERRED_TYPES)
    ]
    categorized_df = df.withColumn("look", category_expr).withColumn(
        "whole", try_parse(LongType(), "number")
    )
    return categorized_df.withColumn("bit", F.coalesce(*bits, F.lit(1 << len(bits))))


def _widest_type(mask: int) -> DataType:
    widest = NullType()
    for bit, data_type in enumerate(
        [*(data_type for data_type, _ in INFERRED_TYPES), StringType()]
    ):
        if mask >> bit & 1:
            widest = widen(widest, data_type)
    return widest


def _leaf_extractors(data_type: DataType) -> list[Callable[[Column], Column]]:
    """Return one function per non-string leaf, depth first, that extracts its raw values from a record as an array."""

    def wrap_struct_field(
        name: str, extractor: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda struct: extractor(struct[name])

    def wrap_array(extractor: Callable[[Column], Column]) -> Callable[[Column], Column]:
        return lambda items: F.flatten(F.array_compact(F.transform(items, extractor)))

    if isinstance(data_type, StructType):
        return [
            wrap_struct_field(field.name, func)
            for field in data_type
            for func in _leaf_extractors(field.dataType)
        ]
    if isinstance(data_type, ArrayType):
        return [wrap_array(func) for func in _leaf_extractors(data_type.elementType)]
    return [] if data_type == StringType() else [lambda text: F.array(text)]


def _parse_leaves(
    texts: Column, target: DataType, is_safe_cast: Column | None
) -> Column:
    if isinstance(target, StructType):
        fields = [
            _parse_leaves(texts[field.name], field.dataType, is_safe_cast).alias(
                field.name
            )
            for field in target
        ]
        return F.when(texts.isNotNull(), F.struct(*fields))
    if isinstance(target, ArrayType):
        return F.transform(
            texts, lambda item: _parse_leaves(item, target.elementType, is_safe_cast)
        )
    return F.when(texts != "", parse_strict(texts, target, is_safe_cast))


def _any_leaf(
    predicate: Callable[..., Column], texts: Column, typed: Column, target: DataType
) -> Column:
    if isinstance(target, StructType):
        fields = [field for field in target if field.dataType != StringType()]
        return any_of(
            _any_leaf(predicate, texts[field.name], typed[field.name], field.dataType)
            for field in fields
        )
    if isinstance(target, ArrayType):
        matches = F.zip_with(
            texts,
            typed,
            lambda text, item: _any_leaf(predicate, text, item, target.elementType),
        )
        return F.array_contains(matches, True)
    return predicate(texts, typed, target)


def _is_cast_failure(text: Column, typed: Column, target: DataType) -> Column:
    return (text != "") & typed.isNull()


def _is_lossy_cast(text: Column, typed: Column, target: DataType) -> Column:
    """Check whether the cast drops leading zeros, a plus sign, or digits beyond the type's precision."""
    if isinstance(target, TimestampNTZType):
        return text.rlike(r"\.\d{6}0*[1-9]")
    if not isinstance(target, NumericType):
        return F.lit(False)
    has_redundant_prefix = text.rlike(r"\A *(?:\+|-?0\d)")
    if not isinstance(target, DoubleType):
        return has_redundant_prefix
    preserves_precision = text.try_cast("decimal(38, 18)") == typed.try_cast(
        "decimal(38, 18)"
    )
    return has_redundant_prefix | (
        text.rlike(r"[\d.]{16}") & ~preserves_precision.eqNullSafe(True)
    )
