"""Test the columnar Avro decoder against the reference codec. All corrupt payloads are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeloom.functions import avro_frame
from lakeloom.functions.avro_body import decode, decode_by_id, parse_schema
from lakeloom.functions.avro_decoders import (
    NATIVE_CLASS,
    choose_decoder,
    decode_natively,
)
from tests import avro_codec


def record(name="Record", **fields):
    return {
        "type": "record",
        "name": name,
        "fields": [{"name": key, "type": dtype} for key, dtype in fields.items()],
    }


def decoded(schema, *bodies):
    return decode(
        pa.array(bodies, pa.binary()), parse_schema(json.dumps(schema))
    ).to_pylist()


NESTED_SCHEMA = record(
    number="long",
    text=["null", "string"],
    kind={"type": "enum", "name": "Kind", "symbols": ["A", "B"]},
    series={"type": "array", "items": "double"},
    parts={
        "type": "array",
        "items": record("Part", size="int", tags={"type": "array", "items": "string"}),
    },
)
PART_VALUES = st.fixed_dictionaries(
    {"size": st.integers(-(2**31), 2**31 - 1), "tags": st.lists(st.text())}
)
NESTED_VALUES = st.fixed_dictionaries(
    {
        "number": st.integers(-(2**63), 2**63 - 1),
        "text": st.none() | st.text(),
        "kind": st.sampled_from("AB"),
        "series": st.lists(st.floats(allow_nan=False)),
        "parts": st.lists(PART_VALUES),
    }
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(NESTED_VALUES, max_size=6))
def test_round_trip_preserves_records(values):
    assert (
        decoded(
            NESTED_SCHEMA,
            *(avro_codec.encode(NESTED_SCHEMA, value) for value in values),
        )
        == values
    )


@deterministic_settings
@given(NESTED_VALUES)
def test_truncated_or_padded_body_decodes_to_null_without_affecting_other_rows(value):
    body = avro_codec.encode(NESTED_SCHEMA, value)
    corrupt_bodies = [
        None,
        body + b"\x00",
        *(body[:length] for length in range(len(body))),
    ]
    assert decoded(NESTED_SCHEMA, body, *corrupt_bodies, body) == [
        value,
        *[None] * len(corrupt_bodies),
        value,
    ]


@deterministic_settings
@given(st.lists(st.binary(max_size=8), max_size=20))
def test_matches_reference_decoder_on_arbitrary_bytes(bodies):
    schema = record(text=["null", "string"], numbers={"type": "array", "items": "long"})
    assert decoded(schema, *bodies) == [
        avro_codec.decode(schema, body) for body in bodies
    ]


def test_decodes_multi_block_arrays_with_block_sizes():
    blocks = [2, 1, 2, -1, 1, 3, 0]
    schema = record(numbers={"type": "array", "items": "int"})
    assert decoded(schema, b"".join(map(avro_codec.encode_long, blocks))) == [
        {"numbers": [1, 2, 3]}
    ]


def test_union_decodes_to_struct_with_one_member_per_type():
    bodies = b"\x00", b"\x02\x06", b"\x04\x02a", b"\x06"
    expected = [
        None,
        {"member0": 3, "member1": None},
        {"member0": None, "member1": "a"},
    ]
    assert decoded(record(v=["null", "int", "string"]), *bodies) == [
        *({"v": value} for value in expected),
        None,
    ]


def test_decodes_remaining_avro_types_in_spark(frame):
    schema = record(
        flag="boolean",
        single="float",
        pair={"type": "fixed", "name": "Pair", "size": 2},
        counts={"type": "map", "values": "int"},
        day={"type": "int", "logicalType": "date"},
        time={"type": "long", "logicalType": "timestamp-millis"},
        price={"type": "bytes", "logicalType": "decimal", "precision": 5, "scale": 2},
    )
    plain = {"flag": True, "single": 1.5, "pair": b"ab", "counts": {"a": 1}}
    body = avro_codec.encode(
        schema,
        {**plain, "day": 1, "time": -1, "price": (-125).to_bytes(1, signed=True)},
    )
    logical = {
        "day": date(1970, 1, 2),
        "time": datetime(1969, 12, 31, 23, 59, 59, 999_000),
        "price": Decimal("-1.25"),
    }
    decoded = decode_by_id(F.lit(7), F.col("body"), {7: json.dumps(schema)})
    (row,) = frame("body binary", [body]).select(decoded["7"]).first()
    assert row.asDict() == plain | logical


def test_single_udf_call_decodes_each_body_by_schema_id(frame):
    field_types = enumerate(["long", "string"])
    schemas = {
        n: {"type": "record", "name": "R", "fields": [{"name": "v", "type": dtype}]}
        for n, dtype in field_types
    }
    bodies = [
        (n, avro_codec.encode(schemas[n], {"v": value}))
        for n, value in ((1, "a"), (0, 5), (1, "b"))
    ]
    decoded = decode_by_id(
        F.col("id"),
        F.col("body"),
        {n: json.dumps(schema) for n, schema in schemas.items()},
    )
    df = frame("id long, body binary", *bodies, (9, b"\0"), (None, None)).select(
        decoded["0"]["v"], decoded["1"]["v"]
    )
    assert df.collect() == [
        (None, "a"),
        (5, None),
        (None, "b"),
        (None, None),
        (None, None),
    ]


def test_selects_native_decoder_only_when_available(spark, frame):
    schema = json.dumps(
        {"type": "record", "name": "R", "fields": [{"name": "v", "type": "long"}]}
    )
    try:
        frame("body binary", [b"\2"]).select(
            decode_natively(F.lit(1), F.col("body"), {1: schema})
        ).collect()
    except (AnalysisException, TypeError):
        assert choose_decoder(spark) is decode_by_id
    else:
        assert choose_decoder(spark) is decode_natively
    spark_with_avro = Mock()
    spark_with_avro._jsparkSession.sharedState().jarClassLoader().getResource = {
        NATIVE_CLASS: "found"
    }.get
    assert choose_decoder(spark_with_avro) is decode_natively


def test_parses_and_validates_headers(frame):
    values = [
        None,
        b"",
        b"\x01\x00\x00\x00\x2a",
        b"\x00\xff\xff\xff\xff",
        b"\x00\x00\x00\x00\x2a\x04a",
    ]
    value_col = F.col("value")
    cols = (
        avro_frame.get_header_error(value_col, [42]),
        avro_frame.schema_id(value_col),
        avro_frame.body(value_col),
    )
    assert [
        tuple(row)
        for row in frame("value binary", *zip(values)).select(*cols).collect()
    ] == [
        ("tombstone", None, None),
        ("too_short", None, None),
        ("bad_magic", None, None),
        ("unknown_schema", 2**32 - 1, b""),
        (None, 42, b"\x04a"),
    ]
