"""Unit tests for contract steps: column mapping, null rules, procedures, and drafting a contract from data."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeloom import register_procedure, text_procedure
from lakeloom.errors import DeclarationError, InvalidContract
from lakeloom.frames import materialize
from lakeloom.operators.drafting import draft_contract
from lakeloom.operators.projection import project, find_cast_failures
from lakeloom.operators.quality import apply_procedures, drop_missing_required
from lakeloom.plans.contract import ColumnMapping
from tests.declarations import contract
from tests.helpers import collect_sorted_rows


def test_mapping_extracts_renames_casts_and_drops_unmapped_columns(frame):
    df = frame(
        "unmapped int, place struct<north: string>, `a.b` int",
        (0, {"north": "1.5"}, 7),
        (0, None, None),
    )
    mapped_df = project(df, contract("a.b flat string", "place.north north double"))
    assert mapped_df.schema.simpleString() == "struct<flat:string,north:double>"
    assert collect_sorted_rows(mapped_df) == [(None, None), ("7", 1.5)]


@pytest.mark.parametrize("spelling", ["cast", "force_cast"])
def test_cast_can_be_disabled_per_column(frame, spelling):
    mapping_json = {
        "source_column": "n",
        "destination_column": "n",
        "type": "string",
        spelling: False,
    }
    no_cast_contract = contract().with_columns(
        ColumnMapping.from_json(mapping_json, "the test")
    )
    assert collect_sorted_rows(project(frame("n int", [7]), no_cast_contract)) == [(7,)]


def test_cast_failures_raise_become_null_or_are_quarantined(frame):
    df = frame("a string, b string", ("1", None), ("x", "2"), ("1.5", ""))
    strict_contract = contract("a int", "b int")
    with pytest.raises(PySparkException, match="column a cannot hold the value"):
        project(df, strict_contract).collect()
    assert collect_sorted_rows(
        project(df, strict_contract.with_options(on_cast_error="null"))
    ) == [(None, None), (None, 2), (1, None)]
    assert collect_sorted_rows(
        project(df, strict_contract.with_options(on_cast_error="quarantine"))
    ) == [(1, None)]
    assert collect_sorted_rows(find_cast_failures(df, strict_contract)) == [
        ("1.5", "", "a,b"),
        ("x", "2", "a"),
    ]


def test_invalid_contract_reports_all_validation_errors(frame):
    procedures = {"shout": "a", "strip_str_columns": "b"}
    invalid_contract = contract(
        "a decimel", "gone b int", "a b int", keys="c", procedures=procedures
    )
    with pytest.raises(InvalidContract) as exc_info:
        project(frame("a int"), invalid_contract)
    assert exc_info.value.findings == [
        *(
            ("unknown_type", "decimel"),
            ("unknown_source_column", "gone"),
            ("repeated_destination", "b"),
        ),
        *(
            ("unmapped_column", "c"),
            ("unknown_procedure", "shout"),
            ("not_string", "b"),
        ),
    ]


@pytest.mark.parametrize(
    ("columns", "null_rule", "kept"),
    [
        (("a double!", "b int!"), "all", 3),
        (("a double!", "b int!"), "any", 1),
        (("a double", "b int"), "all", 4),
    ],
)
def test_null_rules(frame, columns, null_rule, kept):
    df = frame(
        "a double, b int", (None, None), (1.0, None), (None, 1), (float("nan"), 1)
    )
    assert (
        drop_missing_required(df, contract(*columns, null_rule=null_rule)).count()
        == kept
    )


def test_procedures_run_in_order_and_strip_spaces_only(frame):
    df = frame(
        "a string, untouched string, b string",
        ("  Straße\t", " X ", " Y "),
        (None, None, None),
    )
    procedures = {
        "lower_case_columns": "a, b",
        "upper_case_columns": " a",
        "strip_str_columns": "a,b",
    }
    cleaned_df = apply_procedures(df, contract(procedures=procedures))
    assert collect_sorted_rows(cleaned_df) == [
        (None, None, None),
        ("STRASSE\t", " X ", "y"),
    ]


def test_consecutive_case_conversions_are_both_applied(frame):
    case_contract = contract(
        procedures={"upper_case_columns": "a", "lower_case_columns": "a"}
    )
    assert collect_sorted_rows(
        apply_procedures(materialize(frame("a string", ["Straße"])), case_contract)
    ) == [("strasse",)]


@pytest.mark.parametrize(
    "procedures", [{"shout": "n"}, {"lower_case_columns": "missing"}]
)
def test_only_lenient_contracts_allow_unknown_procedures_and_columns(frame, procedures):
    df = frame("n int", [7])
    with pytest.raises(DeclarationError):
        apply_procedures(df, contract(procedures=procedures))
    lenient_contract = contract(
        procedures={**procedures, "strip_str_columns": "n"}, lenient=True
    )
    assert collect_sorted_rows(apply_procedures(df, lenient_contract)) == [("7",)]


def test_registered_procedure_is_called_by_name(frame):
    register_procedure("reverse_columns", text_procedure(F.reverse))
    reverse_contract = contract(procedures={"reverse_columns": "a"})
    assert collect_sorted_rows(
        apply_procedures(frame("a string", ["ab"]), reverse_contract)
    ) == [("ba",)]
    with pytest.raises(DeclarationError):
        register_procedure("lower_case_columns", text_procedure(F.reverse))


def test_draft_infers_composite_key_watermark_and_column_types(frame):
    def make_row(n):
        level = f"{n}.5" if n else "n/a"
        state = " OK" if n % 4 else "ok "
        return (
            n // 10,
            f"s{n % 10}",
            level,
            state,
            datetime(2025, 1, 1),
            f"2025-01-02T00:00:{n % 60:02}",
        )

    schema = "craft int, sensor string, level string, state string, sent timestamp_ntz, arrived string"
    draft = draft_contract(frame(schema, *map(make_row, range(100))), "c").contract
    assert (
        " ".join(mapping.type for mapping in draft.columns)
        == "int string double string timestamp timestamp"
    )
    assert (draft.keys, draft.watermark_column) == (("craft", "sensor"), "arrived")
    assert draft.procedures == (
        ("upper_case_columns", ("state",)),
        ("strip_str_columns", ("state",)),
    )
    assert draft.options.on_cast_error == "quarantine"
