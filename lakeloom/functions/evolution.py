"""Schema evolution: widen types to accept new data, and conform existing data to the widened types.

``NullType`` represents a field that has only ever contained nulls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# Field metadata keys: the JSON default for data that predates the field, and the field's previous names.
DEFAULT_KEY = "default_json"
ALIASES_KEY = "aliases"

# The field that holds an XML element's text content when the element also has attributes or children.
TEXT_FIELD = "_VALUE"

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]

TypeMerger = Callable[[DataType, DataType], DataType]


def is_same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types are equal, ignoring nullability and metadata."""
    return left.simpleString() == right.simpleString()


def widen(
    old: DataType, new: DataType, reconcile: TypeMerger | None = None
) -> DataType:
    """Return the narrowest common type. Incompatible types use ``reconcile`` if given, or fall back to string."""
    if is_same_type(old, new) or isinstance(new, NullType):
        return old
    if isinstance(old, NullType):
        return new
    if isinstance(old, StructType) and isinstance(new, StructType):
        return merge_fields(old, new, lambda left, right: widen(left, right, reconcile))
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(widen(old.elementType, new.elementType, reconcile))
    if (
        isinstance(old, MapType)
        and isinstance(new, MapType)
        and is_same_type(old.keyType, new.keyType)
    ):
        return MapType(old.keyType, widen(old.valueType, new.valueType, reconcile))
    if old in _INTEGER_TYPES and new in _INTEGER_TYPES:
        return max(old, new, key=_INTEGER_TYPES.index)
    if isinstance(old, NumericType) and isinstance(new, NumericType):
        return DoubleType()
    return reconcile(old, new) if reconcile else StringType()


def extend(old: DataType, new: DataType) -> DataType:
    """Recursively add the fields found only in ``new`` to ``old``, without changing existing field types."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        return merge_fields(old, new, extend)
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(extend(old.elementType, new.elementType))
    return old


def is_additive_change(old: DataType, new: DataType) -> bool:
    """Return whether data of type ``old`` can be read as ``new`` just by filling missing fields with null."""
    if isinstance(old, StructType) and isinstance(new, StructType):
        old_types = {field.name: field.dataType for field in old}
        added_as_null = all(
            f.metadata.keys().isdisjoint((DEFAULT_KEY, ALIASES_KEY))
            for f in new
            if f.name not in old_types
        )
        return added_as_null and all(
            is_additive_change(old_types[f.name], f.dataType)
            for f in new
            if f.name in old_types
        )
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return is_additive_change(old.elementType, new.elementType)
    return is_same_type(old, new)


def apply_hints(inferred: DataType, hints: DataType) -> DataType:
    """Override inferred types with schema hints, adding any hinted fields missing from the data.

    A field that differs from a hinted one only by case moves to the end, so that deduplication keeps the hinted name.
    """
    if not (isinstance(inferred, StructType) and isinstance(hints, StructType)):
        return hints
    hinted_names = {name.lower(): name for name in hints.names}
    fields = merge_fields(inferred, hints, apply_hints)
    return StructType(
        sorted(
            fields,
            key=lambda field: hinted_names.get(field.name.lower(), field.name)
            != field.name,
        )
    )


def merge_fields(
    old: StructType, new: StructType, merge_types: TypeMerger
) -> StructType:
    """Merge two structs, keeping the order of ``old`` and appending new fields. Shared fields use ``merge_types``."""
    new_fields = {field.name: field for field in new}
    existing_fields = [
        (
            _with_data_type(
                field, merge_types(field.dataType, new_fields.pop(field.name).dataType)
            )
            if field.name in new_fields
            else field
        )
        for field in old
    ]
    return StructType([*existing_fields, *new_fields.values()])


def map_leaves(
    data_type: DataType, transform: Callable[[DataType], DataType]
) -> DataType:
    """Apply ``transform`` to every leaf type, traversing structs and arrays depth first."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                _with_data_type(field, map_leaves(field.dataType, transform))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(map_leaves(data_type.elementType, transform))
    return transform(data_type)


def normalize_inferred_type(data_type: DataType) -> DataType:
    """Make an inferred type storable by converting ``NullType`` to string and dropping empty struct fields."""
    if isinstance(data_type, StructType):
        fields = [
            _with_data_type(field, normalize_inferred_type(field.dataType))
            for field in data_type
        ]
        return StructType([field for field in fields if field.dataType != StructType()])
    if isinstance(data_type, ArrayType):
        element_type = normalize_inferred_type(data_type.elementType)
        return ArrayType(StringType() if element_type == StructType() else element_type)
    return StringType() if isinstance(data_type, NullType) else data_type


def deduplicate_field_names(data_type: DataType) -> DataType:
    """Rename fields that differ from an earlier one only by case, since table columns are case-insensitive."""
    if isinstance(data_type, ArrayType):
        return ArrayType(deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    named_fields = zip(suffix_duplicate_names(data_type.names), data_type)
    return StructType(
        [
            StructField(
                name, deduplicate_field_names(field.dataType), True, field.metadata
            )
            for name, field in named_fields
        ]
    )


def suffix_duplicate_names(names: list[str]) -> list[str]:
    """Add a numeric suffix to case-insensitive duplicates: ``id, ID`` becomes ``id, ID_2``."""
    used_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names[candidate.lower()] = candidate
    return list(used_names.values())


def conform(value: Column, old: DataType, new: DataType) -> Column:
    """Convert a column from type ``old`` to type ``new``, matching struct fields by name.

    A scalar is wrapped in a single-element array or a struct's ``TEXT_FIELD``; the reverse conversion unwraps it.
    """
    if is_same_type(old, new):
        return value
    if isinstance(new, ArrayType):
        if isinstance(old, ArrayType):
            return F.transform(
                value, lambda item: conform(item, old.elementType, new.elementType)
            )
        return F.when(value.isNotNull(), F.array(conform(value, old, new.elementType)))
    text_field_type = (
        new[TEXT_FIELD].dataType
        if isinstance(new, StructType) and TEXT_FIELD in new.names
        else None
    )
    if isinstance(old, ArrayType) and not isinstance(text_field_type, ArrayType):
        return conform(F.get(value, 0), old.elementType, new)
    if isinstance(new, StructType):
        if isinstance(old, StructType):
            fields = conform_fields(value.getField, old, new)
        else:
            fields = conform_fields(
                lambda name: value, StructType().add(TEXT_FIELD, old), new
            )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(new, MapType) and isinstance(old, MapType):
        return F.transform_values(
            value, lambda key, item: conform(item, old.valueType, new.valueType)
        )
    if isinstance(old, StructType) and TEXT_FIELD in old.names:
        return conform(value[TEXT_FIELD], old[TEXT_FIELD].dataType, new)
    if isinstance(old, (StructType, MapType)):
        value = F.to_json(value)
    return (
        F.from_json(value.cast("string"), new)
        if isinstance(new, MapType)
        else value.try_cast(new)
    )


def conform_fields(
    get_column: Callable[[str], Column], old: StructType, new: StructType
) -> list[Column]:
    """Return one aliased column per field of ``new``. Fields missing from ``old`` get their default, or null."""
    old_types = {field.name: field.dataType for field in old}
    columns = []
    for field in new:
        names = [
            name
            for name in (field.name, *field.metadata.get(ALIASES_KEY, ()))
            if name in old_types
        ]
        value = (
            conform(get_column(names[0]), old_types[names[0]], field.dataType)
            if names
            else _default_value(field)
        )
        columns.append(value.alias(field.name))
    return columns


def _default_value(field: StructField) -> Column:
    if DEFAULT_KEY not in field.metadata:
        return F.lit(None).cast(field.dataType)
    return F.from_json(
        F.lit(f"[{field.metadata[DEFAULT_KEY]}]"), ArrayType(field.dataType)
    )[0]


def _with_data_type(field: StructField, data_type: DataType) -> StructField:
    return StructField(field.name, data_type, True, field.metadata)
