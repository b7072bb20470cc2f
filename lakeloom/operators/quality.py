"""Null checks for required columns, and the string-cleaning procedures that contracts reference by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.errors import DeclarationError
from lakeloom.functions.columns import all_of, any_of, column
from lakeloom.plans.contract import Contract

Procedure = Callable[[DataFrame, Sequence[str]], DataFrame]


def text_procedure(transform: Callable[[Column], Column]) -> Procedure:
    """Build a procedure that casts each listed column to string and replaces it with the result of ``transform``."""

    def procedure(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
        return df.withColumns(
            {name: transform(column(name).cast("string")) for name in column_names}
        )

    return procedure


def _make_case_procedure(transform: Callable[[Column], Column]) -> Procedure:
    """Build a case-conversion procedure.

    The ``concat`` stops Spark from simplifying ``lower(upper(x))`` to ``lower(x)``, which gives a different result
    for the German sharp s (U+00DF).
    """
    return text_procedure(lambda text: transform(F.concat(text)))


# Procedures available to every contract. Stripping removes only spaces, not other whitespace.
BUILT_IN_PROCEDURES: Mapping[str, Procedure] = MappingProxyType(
    {
        "lower_case_columns": _make_case_procedure(F.lower),
        "upper_case_columns": _make_case_procedure(F.upper),
        "strip_str_columns": text_procedure(F.trim),
    }
)

_registered_procedures: dict[str, Procedure] = {}


def register_procedure(name: str, procedure: Procedure) -> None:
    """Register ``procedure(df, column_names)`` so contracts can call it by name. Built-in names are reserved."""
    if name in BUILT_IN_PROCEDURES:
        raise DeclarationError(f"'{name}' is a built-in procedure")
    _registered_procedures[name] = procedure


def known_procedures() -> dict[str, Procedure]:
    return {**BUILT_IN_PROCEDURES, **_registered_procedures}


def apply_procedures(df: DataFrame, contract: Contract) -> DataFrame:
    """Apply the contract's procedures in order. Unknown procedures or columns raise unless ``lenient`` is set."""
    procedures = known_procedures()
    for name, column_names in contract.procedures:
        existing_columns = [
            column_name
            for column_name in dict.fromkeys(column_names)
            if column_name in df.columns
        ]
        unknown = (
            sorted(set(column_names) - set(existing_columns))
            if name in procedures
            else [name]
        )
        if unknown and not contract.options.lenient:
            raise DeclarationError(
                f"contract '{contract.contract_id}' has procedures with unknown names: {unknown}"
            )
        if name in procedures and existing_columns:
            df = procedures[name](df, existing_columns)
    return df


def drop_missing_required(df: DataFrame, contract: Contract) -> DataFrame:
    """Drop rows where all or any required columns are null, per ``null_rule``. No-op if no column is required."""
    not_null_checks = [column(name).isNotNull() for name in contract.required_columns]
    if not not_null_checks:
        return df
    return df.filter(
        any_of(not_null_checks)
        if contract.options.null_rule == "all"
        else all_of(not_null_checks)
    )
