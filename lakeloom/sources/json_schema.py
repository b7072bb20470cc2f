"""JSON schema inference over all records, without sampling."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakeloom.functions.columns import any_of
from lakeloom.functions.evolution import TEXT_FIELD, map_leaves, widen
from lakeloom.session import session_settings
from lakeloom.sources.saved_schema import infer_schema_incrementally

# Spark infers VARIANT for mixed-type fields, and DECIMAL for fractional numbers and integers too large for a long.
_COLUMN_TYPES = {"OBJECT": "STRUCT", "DECIMAL": "DOUBLE"}
_NAME_OR_TYPE = re.compile(r"(?:`[^`]*`)+:|\w+:|(OBJECT|DECIMAL)(?:\(\d+,\d+\))?")
_DUPLICATE_KEY_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# For each type, a regex matching values that do not require widening it.
_VALUE_PATTERNS = {
    NullType(): "null",
    LongType(): r"-?\d{1,18}+",
    DoubleType(): r"[-+.eE\d]++",
    BooleanType(): "true|false",
    StringType(): r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[-+.\w]++',
}

# A path to nested values in a record: field names, with None for array elements.
Path = tuple[str | None, ...]


def infer_json_schema(
    records_df: DataFrame, known_schema: StructType, mixed_as_text: bool = False
) -> StructType:
    """Widen ``known_schema`` to cover all complete JSON objects in column ``raw``, sorting fields by name.

    A field that contains objects or arrays in some records keeps that nested type, and its other values are type
    mismatches. With ``mixed_as_text`` it becomes a string instead, like a field that mixes numbers and strings.
    """

    def infer_and_widen(df: DataFrame, current_schema: StructType) -> StructType:
        (inferred_schema,) = _infer_common_types(df, [lambda objects: objects])
        inferred_schema = (
            inferred_schema if isinstance(inferred_schema, StructType) else StructType()
        )
        inferred_schema = (
            inferred_schema
            if mixed_as_text
            else _resolve_mixed_fields(df, inferred_schema)
        )
        resolved_schema = map_leaves(
            inferred_schema,
            lambda leaf: StringType() if leaf == VariantType() else leaf,
        )
        return widen(
            current_schema,
            resolved_schema,
            None if mixed_as_text else _prefer_nested_type,
        )

    def matches_schema(schema: StructType) -> Column:
        return F.col("raw").rlike(rf"\A\s*+{_pattern_for_type(schema)}")

    return _sort_fields_by_name(
        infer_schema_incrementally(
            records_df, known_schema, infer_and_widen, matches_schema
        )
    )


def keep_nesting(old: DataType, new: DataType) -> DataType:
    """Merge a stored column's type with a conflicting one, keeping stored values readable in the struct or array."""
    if isinstance(new, StructType) and not isinstance(old, StructType):
        return widen(new, StructType().add(TEXT_FIELD, old))
    if isinstance(new, ArrayType) and not isinstance(old, StructType):
        return ArrayType(widen(old, new.elementType, keep_nesting))
    return _prefer_nested_type(old, new)


def starts_with_object(text: Column) -> Column:
    return text.startswith("{") | text.rlike(r"\A\s*\{")


def wrap_in_json_array(text: Column) -> Column:
    """Build ``[text,null]``, which has length 2 for a single value. Spark's parsers otherwise ignore trailing text."""
    return F.concat(F.lit("["), text, F.lit(",null]"))


def _infer_common_types(
    records_df: DataFrame, selectors: Sequence[Callable[[Column], Column]]
) -> list[DataType]:
    """Infer the common type of each selector's values. Selectors receive each record as a single-element array."""
    raw = F.col("raw")
    is_single_object = "is_variant_null(try_variant_get(list, '$[1]')) AND try_variant_get(list, '$[2]') IS NULL"
    # The setting is read at planning time, so the caller's session config can be restored before the query runs.
    with session_settings(records_df.sparkSession, _DUPLICATE_KEY_SETTINGS):
        parsed_df = records_df.select(
            F.when(
                starts_with_object(raw), F.try_parse_json(wrap_in_json_array(raw))
            ).alias("list")
        )
        objects = F.expr(
            f"CASE WHEN {is_single_object} THEN array(variant_get(list, '$[0]')) END"
        )
        schemas_df = parsed_df.agg(
            *(
                F.schema_of_variant_agg(selector(objects).cast("variant"))
                for selector in selectors
            )
        )
        schemas_df._jdf.queryExecution().executedPlan()
    variant_schemas = schemas_df.collect()[0]
    ddls = (
        _NAME_OR_TYPE.sub(
            lambda match: _COLUMN_TYPES.get(match[1], match[0]), variant_schema
        )
        for variant_schema in variant_schemas
    )
    return [
        DataType.fromDDL(ddl).elementType if ddl.startswith("ARRAY") else NullType()
        for ddl in ddls
    ]


def _resolve_mixed_fields(records_df: DataFrame, schema: StructType) -> StructType:
    """Re-infer mixed-type fields using only their object and array values."""
    while mixed_paths := list(_mixed_paths(schema, ())):
        field_names = {
            [name for name in path if name is not None][-1] for path in mixed_paths
        }
        may_be_nested = any_of(
            F.col("raw").rlike(rf'(?:{_key_pattern(name)}|\\[^"\\]*+")\s*:\s*[\[{{]')
            for name in field_names
        )
        selectors = [
            _make_value_selector(path, type_prefix)
            for path in mixed_paths
            for type_prefix in ("OBJECT", "ARRAY")
        ]
        inferred_types = _infer_common_types(
            records_df.filter(may_be_nested), selectors
        )
        resolved_types = iter(
            map(_prefer_nested_type, inferred_types[::2], inferred_types[1::2])
        )
        schema = map_leaves(
            schema, lambda leaf: next(resolved_types) if leaf == VariantType() else leaf
        )
    return schema


def _mixed_paths(data_type: DataType, path: Path) -> Iterator[Path]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _mixed_paths(field.dataType, (*path, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _mixed_paths(data_type.elementType, (*path, None))
    elif data_type == VariantType():
        yield path


def _make_value_selector(path: Path, type_prefix: str) -> Callable[[Column], Column]:
    def get_child_values(values: Column, name: str | None) -> Column:
        if name is None:
            return F.flatten(
                F.array_compact(
                    F.transform(values, lambda value: value.try_cast("array<variant>"))
                )
            )
        return F.transform(
            values, lambda value: value.try_cast("map<string, variant>")[name]
        )

    def select_values(values: Column) -> Column:
        for name in path:
            values = get_child_values(values, name)
        return F.filter(
            values, lambda value: F.schema_of_variant(value).startswith(type_prefix)
        )

    return select_values


def _prefer_nested_type(*kinds: DataType) -> DataType:
    nested_types = [
        data_type
        for type_class in (StructType, ArrayType)
        for data_type in kinds
        if isinstance(data_type, type_class)
    ]
    return nested_types[0] if nested_types else StringType()


def _key_pattern(name: str) -> str:
    return re.escape(json.dumps(name, ensure_ascii=False))


def _pattern_for_type(data_type: DataType) -> str:
    """Build a regex for JSON that does not widen this type. It may match malformed JSON, which inference ignores."""
    if isinstance(data_type, StructType):
        members = "|".join(
            rf"{_key_pattern(field.name)}: ?+(?:{_pattern_for_type(field.dataType)}|null)"
            for field in data_type
        )
        return rf"\{{\s*+(?:(?:{members})(?:,\s*+|\s*+(?=\}})))*+\}}"
    if isinstance(data_type, ArrayType):
        return rf"\[\s*+(?:(?:{_pattern_for_type(data_type.elementType)}|null)(?:,\s*+|\s*+(?=\])))*+\]"
    return _VALUE_PATTERNS[data_type]


def _sort_fields_by_name(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        sorted_fields = sorted(data_type, key=lambda field: field.name)
        return StructType(
            [
                StructField(field.name, _sort_fields_by_name(field.dataType))
                for field in sorted_fields
            ]
        )
    return (
        ArrayType(_sort_fields_by_name(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else data_type
    )
