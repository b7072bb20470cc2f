"""Helpers for referencing columns whose names come from data or config and may contain dots, spaces or backticks."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def quoted(*names: str) -> str:
    """Return the backtick-quoted SQL identifier for a column, or for a nested field if given multiple names."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def column(*names: str) -> Column:
    """Like ``F.col``, but treats each name as a literal identifier."""
    return F.expr(quoted(*names))


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return functools.reduce(operator.and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return functools.reduce(operator.or_, conditions) if conditions else F.lit(False)


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null. Unlike ``dropna``, NaN is not treated as missing."""
    return all_of(column(name).isNotNull() for name in names)


class Field(NamedTuple):
    """A column or nested field resolved against a schema."""

    names: tuple[str, ...]
    type: DataType

    @property
    def path(self) -> str:
        return ".".join(self.names)

    @property
    def column(self) -> Column:
        return column(*self.names)


def find_field(schema: StructType, path: str) -> Field | None:
    """Resolve a case-sensitive dotted path. A column named ``a.b`` takes priority over field ``b`` of struct ``a``."""
    if path in schema.names:
        return Field((path,), schema[path].dataType)
    for parent in schema:
        if isinstance(parent.dataType, StructType) and path.startswith(
            parent.name + "."
        ):
            if nested := find_field(
                parent.dataType, path.removeprefix(parent.name + ".")
            ):
                return Field((parent.name, *nested.names), nested.type)
    return None


def leaf_fields(schema: StructType, parents: tuple[str, ...] = ()) -> Iterator[Field]:
    """Yield all non-struct fields in depth-first order."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaf_fields(field.dataType, (*parents, field.name))
        else:
            yield Field((*parents, field.name), field.dataType)
