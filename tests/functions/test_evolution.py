import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakeloom.functions.evolution import (
    apply_hints,
    conform,
    suffix_duplicate_names,
    normalize_inferred_type,
    widen,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("old", "new", "wider"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "double", "double"),
        ("void", "date", "date"),
        ("boolean", "int", "string"),
        ("struct<a:int>", "string", "string"),
        ("array<int>", "array<double>", "array<double>"),
        (
            "struct<a:int,b:void>",
            "struct<c:date,b:int,a:bigint>",
            "struct<a:bigint,b:int,c:date>",
        ),
    ],
)
def test_widen_returns_common_supertype(old, new, wider):
    assert widen(DataType.fromDDL(old), DataType.fromDDL(new)).simpleString() == wider


def test_schema_hints_override_inferred_types_and_add_missing_fields():
    schema = apply_hints(
        DataType.fromDDL("a string, b struct<c: int>"),
        DataType.fromDDL("b struct<d: date>, a int"),
    )
    assert schema.simpleString() == "struct<a:int,b:struct<c:int,d:date>>"


def test_normalizes_void_to_string_and_drops_empty_structs():
    inferred_schema = DataType.fromDDL("a void, b struct<>, c array<void>")
    assert (
        normalize_inferred_type(inferred_schema).simpleString()
        == "struct<a:string,c:array<string>>"
    )


def test_suffixes_case_insensitive_duplicate_names():
    assert suffix_duplicate_names(["id", "ID", "id_2", "Id"]) == [
        "id",
        "ID_2",
        "id_2_2",
        "Id_3",
    ]


def test_conforms_existing_values_to_widened_schema(frame):
    df = frame(
        "v struct<n: int, o: struct<x: int>, l: array<int>>",
        [{"n": 1, "o": {"x": 2}, "l": [3]}],
        [None],
    )
    widened_schema = DataType.fromDDL("added date, l array<double>, o string, n bigint")
    actual = (
        df.select(conform(F.col("v"), df.schema["v"].dataType, widened_schema))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert actual == [{"added": None, "l": [3.0], "o": '{"x":2}', "n": 1}, None]
