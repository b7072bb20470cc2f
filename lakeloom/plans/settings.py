"""Helpers for parsing and validating individual settings in a JSON declaration."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta
from typing import Any

from lakeloom.errors import DeclarationError, MissingSetting

Interval = timedelta | int | float

_DURATION_PATTERN = re.compile(r"\s*(\d+)\s*(second|minute|hour|day|week)s?\s*")


def required(settings: Mapping[str, Any], key: str, owner: str) -> Any:
    value = settings.get(key)
    if value is None or value == "":
        raise MissingSetting(owner, key)
    return value


def parse_name_list(names: str | Sequence[str] | None) -> tuple[str, ...]:
    """Parse names from a JSON array or comma-separated string, stripping surrounding whitespace."""
    raw_names = names.split(",") if isinstance(names, str) else names or ()
    return tuple(name.strip() for name in raw_names if name.strip())


def flag(value: Any, setting: str) -> bool:
    """Parse a flag from a JSON boolean or its string representation."""
    return parse_choice(value, ("true", "false"), setting) == "true"


def parse_choice(value: Any, choices: Collection[str], setting: str) -> str:
    normalized = str(value).strip().lower()
    if normalized not in choices:
        raise DeclarationError(
            f"'{setting}' must be one of {', '.join(choices)}, not '{value}'"
        )
    return normalized


def parse_interval(value: str | Interval, setting: str) -> Interval:
    """Parse a watermark interval: a duration such as ``"48 hours"``, or a number for a numeric column."""
    if not isinstance(value, str):
        return value
    if value.strip().isdigit():
        return int(value)
    if not (match := _DURATION_PATTERN.fullmatch(value)):
        raise DeclarationError(
            f"'{setting}' must be a number or a duration such as '48 hours', not '{value}'"
        )
    return timedelta(**{match[2] + "s": int(match[1])})


def reject_unknown_settings(
    settings: Mapping[str, Any], allowed_keys: Collection[str], owner: str
) -> None:
    """Raise on unknown settings so that typos are not silently ignored."""
    if unknown := sorted(set(settings) - set(allowed_keys)):
        raise DeclarationError(f"{owner} has unknown settings: {', '.join(unknown)}")
