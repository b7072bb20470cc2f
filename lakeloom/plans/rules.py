"""Data quality rule definitions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from lakeloom.plans.settings import reject_unknown_settings, required


@dataclass(frozen=True)
class CheckRule:
    """A row passes if the SQL condition is true. False and null both count as violations."""

    name: str
    condition: str


@dataclass(frozen=True)
class LookupRule:
    """A referential integrity check: the value of ``column`` must exist in column ``key`` of the lookup table."""

    name: str
    column: str
    table: str
    key: str


Rule = CheckRule | LookupRule


def rule_from_json(entry: Mapping[str, Any]) -> Rule:
    name = required(entry, "name", "a rule")
    owner = f"rule '{name}'"
    reject_unknown_settings(
        entry, ("name", "check", "column", "found_in", "key"), owner
    )
    if "found_in" in entry:
        column = required(entry, "column", owner)
        return LookupRule(name, column, entry["found_in"], entry.get("key", column))
    return CheckRule(name, required(entry, "check", owner))
