"""Access grants, each defining a consumer's row- and column-level access to a gold table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from lakeloom.errors import DeclarationError
from lakeloom.plans.settings import parse_name_list, reject_unknown_settings, required


@dataclass(frozen=True)
class Grant:
    """A column allowlist (``columns``), a SQL row filter (``rows``) and SQL masking expressions (``masks``)."""

    consumer: str
    table: str
    columns: tuple[str, ...]
    rows: str = "true"
    masks: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> Grant:
        context = f"the grant to '{required(entry, 'consumer', 'a grant')}'"
        reject_unknown_settings(entry, cls.__dataclass_fields__, context)
        required(entry, "table", context)
        grant = cls(
            **{**entry, "columns": parse_name_list(required(entry, "columns", context))}
        )
        if unlisted_columns := sorted(set(grant.masks) - set(grant.columns)):
            raise DeclarationError(
                f"{context} masks columns that it does not list: {', '.join(unlisted_columns)}"
            )
        return grant
