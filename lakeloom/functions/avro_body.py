"""Avro binary decoder for clusters without the external spark-avro module.

Decoding is vectorized: each field is read for all messages in an Arrow batch with a few NumPy operations, so
Python loops over schema fields rather than rows.
"""

from __future__ import annotations

import decimal
import json
import sys
from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SchemaNode = dict[str, Any]

_FLOAT_DTYPES = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
MICROS_PER_UNIT = {
    "timestamp-millis": 1000,
    "timestamp-micros": 1,
    "local-timestamp-millis": 1000,
    "local-timestamp-micros": 1,
}


def decode_by_id(schema_id: Column, body: Column, schemas: Mapping[int, str]) -> Column:
    """Decode ``body`` into a struct with one field per schema, named by schema id, using a single Python UDF.

    The field matching the row's ``schema_id`` is set if ``body`` is exactly one valid record. All others are null.
    """
    parsed_schemas = {
        str(id_key): parse_schema(schema_json)
        for id_key, schema_json in schemas.items()
    }

    def decode_avro_records(ids: pa.Array, bodies: pa.Array) -> pa.Array:
        schema_ids = ids.fill_null(-1).to_numpy()
        decoded = []
        for id_key, schema in parsed_schemas.items():
            matches = schema_ids == int(id_key)
            decoded.append(
                decode(bodies.filter(matches), schema).take(
                    pa.array(np.cumsum(matches) - 1, mask=~matches)
                )
            )
        return pa.StructArray.from_arrays(decoded, list(parsed_schemas))

    return_type = StructType(
        [
            StructField(id_key, to_spark_type(schema))
            for id_key, schema in parsed_schemas.items()
        ]
    )
    return F.arrow_udf(decode_avro_records, return_type)(schema_id, body)


def parse_schema(schema_json: str) -> SchemaNode:
    """Parse an Avro schema into a tree where every node has a ``type`` name and named types are inlined."""
    return _resolve_schema(json.loads(schema_json), {})


def to_spark_type(schema: SchemaNode) -> StructType:
    return from_arrow_type(
        decode(pa.array([], pa.binary()), schema).type, prefer_timestamp_ntz=True
    )


def decode(bodies: pa.Array, schema: SchemaNode) -> pa.Array:
    cursors = _Cursors(bodies)
    rows = np.arange(len(bodies))
    records = _read(cursors, schema, rows)
    return records.take(
        pa.array(rows, mask=~cursors.sound | (cursors.at != cursors.end))
    )


def _resolve_schema(schema: Any, named_types: dict[str, SchemaNode]) -> SchemaNode:
    if isinstance(schema, list):
        return {
            "type": "union",
            "branches": [_resolve_schema(branch, named_types) for branch in schema],
        }
    node = {"type": schema} if isinstance(schema, str) else dict(schema)
    if not isinstance(node["type"], str):
        return _resolve_schema(node["type"], named_types)
    if "fields" in node:
        node["fields"] = [
            {**field, "type": _resolve_schema(field["type"], named_types)}
            for field in node["fields"]
        ]
    node.update(
        {
            child: _resolve_schema(node[child], named_types)
            for child in ("items", "values")
            if child in node
        }
    )
    if "name" in node:
        named_types[node["name"].rsplit(".")[-1]] = named_types[
            f"{node.get('namespace')}.{node['name']}"
        ] = node
        return node
    return named_types.get(node["type"]) or named_types.get(
        node["type"].rsplit(".")[-1], node
    )


class _Cursors:
    """Per-message read offsets. A malformed message has its ``sound`` flag cleared and yields placeholder values."""

    def __init__(self, bodies: pa.Array):
        self.sound = bodies.is_valid().to_numpy(zero_copy_only=False)
        bodies = pa.concat_arrays(
            [bodies.cast(pa.large_binary()), pa.array([b"\0"], pa.large_binary())]
        )
        offsets = np.frombuffer(bodies.buffers()[1], np.int64, len(bodies))
        self.data = np.frombuffer(bodies.buffers()[2], np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]

    def require(
        self, rows: np.ndarray, values: np.ndarray, low: int, high: np.ndarray | int
    ) -> np.ndarray:
        """Invalidate messages whose value is outside ``[low, high]``. Return the values, with 0 for invalid ones."""
        self.sound[rows] &= (values >= low) & (values <= high)
        return np.where(self.sound[rows], values, 0)

    def remaining(self, rows: np.ndarray) -> np.ndarray:
        return self.end[rows] - self.at[rows]

    def fixed(self, rows: np.ndarray, size: int) -> np.ndarray:
        self.sound[rows] &= self.remaining(rows) >= size
        block = self.data.take(self.at[rows, None] + np.arange(size), mode="clip")
        self.at[rows] += size
        return block

    def sized(
        self, rows: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Read the next ``sizes`` bytes from each message and return the concatenated bytes and their offsets."""
        sizes = self.require(rows, sizes, 0, self.remaining(rows))
        offsets = _sizes_to_offsets(sizes)
        data = self.data[
            np.repeat(self.at[rows] - offsets[:-1], sizes) + np.arange(offsets[-1])
        ]
        self.at[rows] += sizes
        return data, offsets

    def long(self, rows: np.ndarray) -> np.ndarray:
        """Read a zigzag-encoded varint (up to ten bytes, seven data bits per byte) from each message."""
        value = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, 70, 7):
            if not len(pending):
                break
            byte = self.fixed(rows[pending], 1)[:, 0]
            value[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            pending = pending[byte >= 0x80]
        self.sound[rows[pending]] = False
        return (value >> np.uint64(1)).astype(np.int64) ^ -(
            value & np.uint64(1)
        ).astype(np.int64)


def _read(cursors: _Cursors, node: SchemaNode, rows: np.ndarray) -> pa.Array:
    """Read one value of type ``node`` from each message indexed by ``rows``."""
    match node["type"]:
        case "null":
            return pa.nulls(len(rows), pa.string())
        case "boolean":
            return pa.array(
                cursors.require(rows, cursors.fixed(rows, 1)[:, 0], 0, 1) == 1
            )
        case "int":
            values = pa.array(
                cursors.require(rows, cursors.long(rows), -(2**31), 2**31 - 1),
                pa.int32(),
            )
            return (
                values.cast(pa.date32())
                if node.get("logicalType") == "date"
                else values
            )
        case "long":
            if micros_per_unit := MICROS_PER_UNIT.get(node.get("logicalType")):
                return pa.array(cursors.long(rows) * micros_per_unit).cast(
                    pa.timestamp("us")
                )
            return pa.array(cursors.long(rows))
        case "float" | "double" as kind:
            return pa.array(
                cursors.fixed(rows, _FLOAT_DTYPES[kind].itemsize)
                .ravel()
                .view(_FLOAT_DTYPES[kind])
            )
        case "bytes" | "fixed" | "string":
            return _read_bytes(cursors, node, rows)
        case "enum":
            symbols = pa.array(node["symbols"], pa.string())
            return symbols.take(
                cursors.require(rows, cursors.long(rows), 0, len(symbols) - 1)
            )
        case "record":
            fields = {
                field["name"]: _read(cursors, field["type"], rows)
                for field in node["fields"]
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))
        case "array":
            return pa.ListArray.from_arrays(*_read_blocks(cursors, node["items"], rows))
        case "map":
            entry_fields = [
                {"name": "key", "type": {"type": "string"}},
                {"name": "value", "type": node["values"]},
            ]
            offsets, entries = _read_blocks(
                cursors, {"type": "record", "fields": entry_fields}, rows
            )
            return pa.MapArray.from_arrays(offsets, *entries.flatten())
        case "union":
            return _read_union(cursors, node["branches"], rows)
    raise ValueError(f"Avro type '{node['type']}' is unknown or contains itself")


def _read_bytes(cursors: _Cursors, node: SchemaNode, rows: np.ndarray) -> pa.Array:
    data, offsets = cursors.sized(
        rows, np.full(len(rows), node["size"]) if "size" in node else cursors.long(rows)
    )
    values = pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    if node.get("logicalType") == "decimal":
        target = pa.decimal128(node["precision"], node.get("scale", 0))
        apply_scale = f"{{}}e-{target.scale}".format
        return _convert_elementwise(
            cursors,
            rows,
            values,
            target,
            lambda b: decimal.Decimal(apply_scale(int.from_bytes(b, signed=True))),
        )
    try:
        return values.cast(pa.string()) if node["type"] == "string" else values
    except pa.ArrowInvalid:
        return _convert_elementwise(cursors, rows, values, pa.string(), bytes.decode)


def _convert_elementwise(
    cursors: _Cursors,
    rows: np.ndarray,
    values: pa.Array,
    target: pa.DataType,
    parse: Callable,
) -> pa.Array:
    """Convert values one at a time, as a fallback for the rare cases NumPy cannot vectorize."""
    parsed = []
    for row, value in zip(rows, values.to_pylist()):
        try:
            parsed.append(pa.scalar(parse(value), target))
        except ValueError:
            cursors.sound[row] = False
            parsed.append(None)
    return pa.array(parsed, target)


def _read_union(
    cursors: _Cursors, branches: list[SchemaNode], rows: np.ndarray
) -> pa.Array:
    """Read a union as a nullable value, or as a struct with one member per non-null branch if there are several."""
    branch_indices = cursors.require(rows, cursors.long(rows), 0, len(branches) - 1)
    non_null_indices = [
        index for index, branch in enumerate(branches) if branch["type"] != "null"
    ] or [0]
    members = []
    for index in non_null_indices:
        mask = branch_indices == index
        members.append(
            _read(cursors, branches[index], rows[mask]).take(
                pa.array(np.cumsum(mask) - 1, mask=~mask)
            )
        )
    if len(members) == 1:
        return members[0]
    names = [f"member{i}" for i in range(len(members))]
    return pa.StructArray.from_arrays(
        members, names, mask=pa.array(~np.isin(branch_indices, non_null_indices))
    )


def _read_blocks(
    cursors: _Cursors, item_schema: SchemaNode, rows: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Read count-prefixed array or map blocks up to the terminating empty block, and return the offsets and items."""
    items_left = np.zeros(len(rows), np.int64)
    pending = np.arange(len(rows))
    parent_chunks = [pending[:0]]
    item_chunks = [_read(cursors, item_schema, rows[:0])]
    while len(pending):
        at_header = pending[items_left[pending] == 0]
        counts = cursors.long(rows[at_header])
        cursors.long(
            rows[at_header[counts < 0]]
        )  # A negative count is followed by the block's size in bytes.
        items_left[at_header] = cursors.require(
            rows[at_header], np.abs(counts), 0, cursors.remaining(rows[at_header])
        )
        pending = pending[(items_left[pending] > 0) & cursors.sound[rows[pending]]]
        if item_schema["type"] in _FLOAT_DTYPES:
            dtype = _FLOAT_DTYPES[item_schema["type"]]
            data, offsets = cursors.sized(
                rows[pending], items_left[pending] * dtype.itemsize
            )
            values = pa.array(data.view(dtype))
            items_read = np.diff(offsets) // dtype.itemsize
        else:
            values = _read(cursors, item_schema, rows[pending])
            items_read = 1
        item_chunks.append(values)
        parent_chunks.append(np.repeat(pending, items_read))
        items_left[pending] -= items_read
    parent_indices = np.concatenate(parent_chunks)
    sorted_items = pa.concat_arrays(item_chunks).take(
        np.argsort(parent_indices, kind="stable")
    )
    return (
        _sizes_to_offsets(np.bincount(parent_indices, minlength=len(rows))),
        sorted_items,
    )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
