from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.functions.columns import find_field
from lakeloom.functions.conversion import CONTRACT_TYPES, convert, type_named
from lakeloom.functions.geo import great_circle_km
from lakeloom.functions.utc import milliseconds_between

# Input strings and their expected values for each contract type, when parsed with plain_text=True.
PARSE_CASES = {
    "string": {" a ": " a ", "": ""},
    "boolean": {"yes": True, " F ": False, "1": True, "maybe": None},
    "byte": {"127": 127, "-128": -128, "300": None},
    "short": {"32767": 32767, "32768": None},
    "int": {" +7 ": 7, "1.5": None, "2147483648": None, "": None, "\t7": None},
    "bigint": {
        "9007199254740993": 9007199254740993,
        "99999999999999999999": None,
        "1e3": None,
    },
    "float": {"1.5": 1.5, "1e39": None},
    "double": {"-1.5e2": -150.0, "12,5": None, "NaN": None, "12d": None, "1e999": None},
    "date": {"2024-02-29": date(2024, 2, 29), "2024-13-01": None, "2024": None},
    "timestamp": {
        "2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
        "2025-03-09": None,
    },
    "binary": {"é": "é".encode()},
}


@pytest.fixture
def converted(frame):
    def convert_values(values, source_type, target_type, plain_text=False):
        df = frame(f"value {source_type}", *([value] for value in values))
        converted_col = convert(
            F.col("value"),
            df.schema["value"].dataType,
            type_named(target_type, True),
            plain_text,
        )
        return df.select(converted_col).toArrow().column(0).to_pylist()

    return convert_values


@pytest.mark.parametrize("target", CONTRACT_TYPES)
def test_plain_text_mode_parses_valid_strings_and_nulls_invalid_ones(converted, target):
    cases = {None: None, **PARSE_CASES[target]}
    assert converted(cases, "string", target, plain_text=True) == list(cases.values())


def test_uses_spark_casts_without_plain_text_mode(converted):
    assert converted(["2024", "2024-1-2", "x"], "string", "date") == [
        date(2024, 1, 1),
        date(2024, 1, 2),
        None,
    ]


def test_normalizes_timestamp_strings_to_utc(converted):
    timestamps = [
        "2025-03-09T04:30:00+02:00",
        "2025-03-09T02:30:00Z",
        "2025-03-09 02:30:00",
    ]
    assert (
        converted(timestamps, "string", "timestamp")
        == [datetime(2025, 3, 9, 2, 30)] * 3
    )


def test_converts_between_epoch_seconds_and_utc_timestamps(converted):
    assert converted([1741487400, 2**62], "bigint", "timestamp") == [
        datetime(2025, 3, 9, 2, 30),
        None,
    ]
    assert converted(
        [datetime(1969, 12, 31, 23, 59, 59, 500_000)], "timestamp_ntz", "bigint"
    ) == [-1]


def test_double_to_int_truncates_toward_zero(converted):
    assert converted([2.7, -2.7, 3e9, float("nan"), float("inf")], "double", "int") == [
        2,
        -2,
        None,
        None,
        None,
    ]


def test_spark_types_require_opt_in(converted):
    assert type_named("decimal(5,2)") is None
    assert type_named("decimel", spark_types=True) is None
    assert converted(["1.25", "1000"], "string", "decimal(5,2)") == [
        Decimal("1.25"),
        None,
    ]


def test_milliseconds_between_floors_positive_and_negative_durations(frame):
    start = datetime(2025, 1, 1, 0, 0, 0, 1500)
    df = frame(
        "start timestamp_ntz, end timestamp_ntz",
        (start, datetime(2025, 1, 1)),
        (datetime(2025, 1, 1), start),
    )
    assert [
        row[0]
        for row in df.select(
            milliseconds_between(F.col("start"), F.col("end"))
        ).collect()
    ] == [-2, 1]


def test_great_circle_distance_handles_antimeridian_and_antipodes(frame):
    df = frame(
        "a double, b double, c double, d double",
        (0, 179.5, 0, -179.5),
        (10, 20, -10, -160),
        (0, 0, None, 0),
    )
    distances = [
        row[0] for row in df.select(great_circle_km(*map(F.col, "abcd"))).collect()
    ]
    assert distances == [
        pytest.approx(111.195, abs=1e-3),
        pytest.approx(20015.087, abs=1e-3),
        None,
    ]


def test_dotted_column_name_takes_precedence_over_nested_field(spark):
    schema = StructType.fromDDL("a struct<b: int, c: int>, `a.b` string")
    assert find_field(schema, "a.b").names == ("a.b",)
    assert find_field(schema, "a.c").names == ("a", "c")
    assert find_field(schema, "A.c") is None
