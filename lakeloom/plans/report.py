"""Gold report definitions: grouping columns, measures and subtotals over a table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from lakeloom.plans.settings import (
    flag,
    parse_choice,
    reject_unknown_settings,
    required,
)

AGGREGATE_FUNCTIONS = (
    "count",
    "sum",
    "min",
    "max",
    "avg",
    "count_distinct",
    "approx_distinct",
    "approx_quantile",
)
SUBTOTAL_MODES = ("none", "rollup", "cube")


@dataclass(frozen=True)
class Measure:
    """An aggregate function over the SQL expression ``of``, applied to the rows matching ``where``."""

    name: str
    function: str
    of: str
    where: str | None = None
    quantile: float | None = None

    @classmethod
    def from_json(cls, name: str, entry: Mapping[str, Any]) -> Measure:
        owner = f"measure '{name}'"
        reject_unknown_settings(entry, ("function", "of", "where", "quantile"), owner)
        function = parse_choice(
            required(entry, "function", owner), AGGREGATE_FUNCTIONS, "function"
        )
        return cls(
            name=name,
            function=function,
            of=(
                entry.get("of", "1")
                if function == "count"
                else required(entry, "of", owner)
            ),
            where=entry.get("where"),
            quantile=(
                float(required(entry, "quantile", owner))
                if function == "approx_quantile"
                else None
            ),
        )

    @property
    def input_sql(self) -> str:
        return f"CASE WHEN {self.where} THEN {self.of} END" if self.where else self.of


@dataclass(frozen=True)
class Report:
    """``groups`` and ``derived`` map column names to SQL evaluated before and after aggregation, respectively.

    ``partition_by`` is a SQL expression over the grouping columns; a refresh overwrites only partitions with changed
    groups. With ``total_if_empty``, a report with subtotals includes a grand total even if no rows match.
    """

    name: str
    measures: tuple[Measure, ...]
    groups: Mapping[str, str] = field(default_factory=dict)
    where: str | None = None
    subtotals: str = "none"
    derived: Mapping[str, str] = field(default_factory=dict)
    source: str | None = None
    destination: str | None = None
    description: str | None = None
    partition_by: str | None = None
    total_if_empty: bool = False

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> Report:
        name = required(document, "name", "a report")
        reject_unknown_settings(document, cls.__dataclass_fields__, f"report '{name}'")
        measures = required(document, "measures", f"report '{name}'")
        parsed_fields = {
            "measures": tuple(
                Measure.from_json(column, entry) for column, entry in measures.items()
            ),
            "subtotals": parse_choice(
                document.get("subtotals", "none"), SUBTOTAL_MODES, "subtotals"
            ),
            "total_if_empty": flag(
                document.get("total_if_empty", False), "total_if_empty"
            ),
        }
        return cls(**{**document, **parsed_fields})

    @property
    def table(self) -> str:
        return self.destination or f"gold.reports.{self.name}"
