"""A row-based reference Avro encoder and decoder, written from the specification to test the columnar decoder."""

import io
import struct
from datetime import datetime, timedelta

FLOAT_FORMATS = {"float": "<f", "double": "<d"}


def frame(schema_id, body):
    return b"\x00" + schema_id.to_bytes(4) + body


def encode_long(number):
    zigzag = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode(schema, value):
    """Encode a value as Avro. In a union, None uses the null branch and other values use the first non-null branch."""
    if isinstance(schema, list):
        index = [(branch == "null") == (value is None) for branch in schema].index(True)
        return encode_long(index) + encode(schema[index], value)
    match schema if isinstance(schema, str) else schema["type"]:
        case "null":
            return b""
        case "boolean":
            return bytes([value])
        case "int" | "long":
            return encode_long(value)
        case "float" | "double" as avro_type:
            return struct.pack(FLOAT_FORMATS[avro_type], value)
        case "string":
            return encode("bytes", value.encode())
        case "bytes":
            return encode_long(len(value)) + value
        case "fixed":
            return value
        case "enum":
            return encode_long(schema["symbols"].index(value))
        case "record":
            return b"".join(
                encode(field["type"], value[field["name"]])
                for field in schema["fields"]
            )
        case "array":
            items = [encode(schema["items"], item) for item in value]
        case "map":
            items = [
                encode("string", key) + encode(schema["values"], item)
                for key, item in value.items()
            ]
    return (encode_long(len(items)) if items else b"") + b"".join(items) + b"\x00"


def decode(schema, body):
    """Decode a single value, or return None if the body is malformed or has trailing bytes."""
    stream = io.BytesIO(body)
    try:
        value = _read(schema, stream)
    except ValueError:
        return None
    return None if stream.read(1) else value


def _read_bytes(stream, size):
    if not 0 <= size <= len(stream.getvalue()) - stream.tell():
        raise ValueError("cut off")
    return stream.read(size)


def _read_choice(choices, stream):
    index = _read("long", stream)
    if not 0 <= index < len(choices):
        raise ValueError("no such choice")
    return choices[index]


def _read(schema, stream):
    if isinstance(schema, list):
        return _read(_read_choice(schema, stream), stream)
    if isinstance(schema, dict) and schema.get("logicalType") == "timestamp-micros":
        return datetime(1970, 1, 1) + timedelta(microseconds=_read("long", stream))
    match schema if isinstance(schema, str) else schema["type"]:
        case "null":
            return None
        case "int" | "long":
            varint_bytes = list(_read_bytes(stream, 1))
            while varint_bytes[-1] > 0x7F:
                varint_bytes += _read_bytes(stream, 1)
            zigzag = sum(
                (byte & 0x7F) << 7 * index for index, byte in enumerate(varint_bytes)
            )
            return (zigzag >> 1) ^ -(zigzag & 1)
        case "double":
            return struct.unpack("<d", _read_bytes(stream, 8))[0]
        case "string":
            return _read_bytes(stream, _read("long", stream)).decode()
        case "enum":
            return _read_choice(schema["symbols"], stream)
        case "record":
            return {
                field["name"]: _read(field["type"], stream)
                for field in schema["fields"]
            }
        case "array":
            items = []
            while count := _read("long", stream):
                if count < 0:
                    _read("long", stream)
                items += [_read(schema["items"], stream) for _ in range(abs(count))]
            return items
    raise NotImplementedError(schema)
