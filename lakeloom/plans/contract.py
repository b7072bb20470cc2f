"""Data contracts, which define how bronze rows are typed, deduplicated and loaded into a silver table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import timedelta
from typing import Any

from pyspark.sql.types import DataType

from lakeloom.functions.conversion import type_named
from lakeloom.plans.settings import (
    Interval,
    flag,
    parse_name_list,
    parse_choice,
    reject_unknown_settings,
    required,
    parse_interval,
)

OPTION_CHOICES = {
    "on_cast_error": ("fail", "null", "quarantine"),
    "null_rule": ("all", "any"),
    "null_keys": ("insert", "drop", "quarantine"),
    "replace": ("always", "if_newer", "unless_older", "if_ranked_higher"),
    "store": ("lakehouse", "catalog"),
}


@dataclass(frozen=True)
class LoadOptions:
    """The settings under a contract's ``options``. The defaults give the standard silver job behaviour.

    Attributes:
        on_cast_error: Whether a cast failure fails the batch, produces null, or quarantines the row.
        plain_text: Parse strings only in their canonical format, instead of using Spark's more permissive casts.
        null_rule: Whether to drop a row when all or when any of its required columns are null.
        null_keys: Whether to insert, drop or quarantine rows with a null key column. Such rows never match.
        replace: When an incoming row replaces the existing one. ``if_newer`` and ``unless_older`` compare the ordering
            column; ``if_ranked_higher`` also compares the tie breakers.
        tie_breakers: Columns that break ties on the ordering column. Remaining ties are broken by the watermark
            column, then by all other columns in mapping order.
        lookback: How far before the watermark each run re-reads, to pick up late-arriving rows.
        clean_first: Run the quality procedures before deduplicating. Required for procedures on key columns.
        lenient: Ignore unknown procedures and columns in ``quality_procedures``, and cast non-string columns to string.
        spark_types: Allow any Spark type, such as ``decimal(18,2)``, in addition to the contract type names.
        versions_column: Name of an extra column that holds the number of batch rows for each key.
        partition_by: SQL expression over the key columns, such as ``id DIV 1000000``. An upsert reads and rewrites
            only the partitions that its batch touches.
        store: Whether the destination is a lakehouse table or a table in one of the session's catalogs.
        format: The format used to create a catalog table. All except Parquet and ORC must support ``MERGE INTO``.
    """

    on_cast_error: str = "fail"
    plain_text: bool = False
    null_rule: str = "all"
    null_keys: str = "insert"
    replace: str = "always"
    tie_breakers: tuple[str, ...] = ()
    lookback: Interval | None = None
    clean_first: bool = False
    lenient: bool = False
    spark_types: bool = False
    versions_column: str | None = None
    partition_by: str | None = None
    store: str = "lakehouse"
    format: str = "parquet"

    def updated(self, settings: Mapping[str, Any]) -> LoadOptions:
        reject_unknown_settings(settings, vars(self), "a contract's options")
        return replace(
            self,
            **{name: self._checked(name, value) for name, value in settings.items()},
        )

    def to_json(self) -> dict[str, Any]:
        overrides = {
            f.name: getattr(self, f.name)
            for f in fields(self)
            if getattr(self, f.name) != f.default
        }
        if isinstance(self.lookback, timedelta):
            overrides["lookback"] = f"{self.lookback.total_seconds():.0f} seconds"
        return overrides

    def _checked(self, name: str, value: Any) -> Any:
        if name in OPTION_CHOICES:
            return parse_choice(value, OPTION_CHOICES[name], name)
        if isinstance(getattr(self, name), bool):
            return flag(value, name)
        if name == "tie_breakers":
            return parse_name_list(value)
        return parse_interval(value, name) if name == "lookback" else value


@dataclass(frozen=True)
class ColumnMapping:
    source: str
    destination: str
    type: str
    nullable: bool = True
    cast: bool = True

    @classmethod
    def from_json(cls, entry: Mapping[str, Any], context: str) -> ColumnMapping:
        return cls(
            source=required(entry, "source_column", context),
            destination=required(entry, "destination_column", context),
            type=required(entry, "type", context),
            nullable=flag(entry.get("nullable", True), "nullable"),
            cast=flag(entry.get("cast", entry.get("force_cast", True)), "cast"),
        )

    def to_json(self) -> dict[str, Any]:
        entry = {"source_column": self.source, "destination_column": self.destination}
        return (
            entry
            | {"nullable": self.nullable, "type": self.type}
            | ({} if self.cast else {"cast": False})
        )


# Lineage columns that trace a silver row to its source file, for bronze tables ingested with ``keep_origin``.
ORIGIN_COLUMNS = (
    ColumnMapping("_origin.file_path", "source_file", "string"),
    ColumnMapping("_origin.landed_at", "landed_at", "timestamp"),
    ColumnMapping("_origin.file_bytes", "file_bytes", "bigint"),
)


@dataclass(frozen=True)
class Consumer:
    consumer: str
    purpose: str | None = None
    priority: str | None = None


@dataclass(frozen=True)
class Contract:
    """A parsed data contract. If parsing failed, only ``contract_id`` and the error message in ``fault`` are set."""

    contract_id: str
    columns: tuple[ColumnMapping, ...]
    keys: tuple[str, ...] = ()
    ordering_column: str | None = None
    watermark_column: str | None = None
    procedures: tuple[tuple[str, tuple[str, ...]], ...] = ()
    source_table: str | None = None
    destination_table: str | None = None
    options: LoadOptions = field(default_factory=LoadOptions)
    producer: str | None = None
    consumers: tuple[Consumer, ...] = ()
    fault: str | None = None

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> Contract:
        contract_id = str(required(document, "contract_id", "a contract"))
        context = f"contract '{contract_id}'"
        parameters = required(document, "parameters", context)
        procedures = parameters.get("quality_procedures") or {}
        return cls(
            contract_id=contract_id,
            columns=tuple(
                ColumnMapping.from_json(entry, context)
                for entry in parameters.get("column_mapping") or ()
            ),
            keys=parse_name_list(parameters.get("pk_columns")),
            ordering_column=parameters.get("ordering_column") or None,
            watermark_column=parameters.get("watermark_column") or None,
            procedures=tuple(
                (name, parse_name_list(columns)) for name, columns in procedures.items()
            ),
            source_table=_parse_table_name(parameters.get("source")),
            destination_table=_parse_table_name(parameters.get("destination")),
            options=LoadOptions().updated(parameters.get("options") or {}),
            producer=document.get("data_producer"),
            consumers=tuple(
                Consumer(
                    required(entry, "consumer", context),
                    entry.get("purpose"),
                    entry.get("priority"),
                )
                for entry in document.get("data_consumers") or ()
            ),
        )

    def to_json(self) -> dict[str, Any]:
        return {
            "contract_id": self.contract_id,
            "data_producer": self.producer,
            "data_consumers": [vars(consumer) for consumer in self.consumers],
            "parameters": {
                "source": self.source_table,
                "destination": self.destination_table,
                "pk_columns": ",".join(self.keys),
                "watermark_column": self.watermark_column,
                "ordering_column": self.ordering_column,
                "column_mapping": [mapping.to_json() for mapping in self.columns],
                "quality_procedures": {
                    name: ",".join(columns) for name, columns in self.procedures
                },
                "options": self.options.to_json(),
            },
        }

    def with_options(self, **settings: Any) -> Contract:
        return replace(self, options=self.options.updated(settings))

    def with_columns(self, *mappings: ColumnMapping) -> Contract:
        """Return a copy with these mappings added, replacing any that have the same destination."""
        return replace(
            self,
            columns=tuple(
                {m.destination: m for m in (*self.columns, *mappings)}.values()
            ),
        )

    def declared_type(self, mapping: ColumnMapping) -> DataType | None:
        return type_named(mapping.type, self.options.spark_types)

    @property
    def column_names(self) -> list[str]:
        return [mapping.destination for mapping in self.columns]

    @property
    def required_columns(self) -> list[str]:
        return [mapping.destination for mapping in self.columns if not mapping.nullable]

    @property
    def ranking(self) -> list[str]:
        """The sort columns that determine the latest row per key. Ties go to the row that arrived last."""
        names = self.ordering_column, *self.options.tie_breakers, self.watermark_column
        return [name for name in dict.fromkeys(names) if name]

    @property
    def contest(self) -> tuple[list[str], bool]:
        """The columns used to compare an incoming row with the existing row, and whether to replace it on a tie."""
        compare_columns = {"always": [], "if_ranked_higher": self.ranking}.get(
            self.options.replace, self.ranking[:1]
        )
        return compare_columns, self.options.replace in ("always", "unless_older")


def _parse_table_name(table: str | Mapping[str, str] | None) -> str | None:
    """Return the qualified table name, given either a string or an object with catalog, schema and table."""
    if isinstance(table, Mapping):
        return ".".join(
            table[part] for part in ("catalog", "schema", "table") if table.get(part)
        )
    return table
