"""File feed schemas: inferred from the data, persisted alongside the table, and widened as new data requires."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.functions.evolution import (
    TypeMerger,
    apply_hints,
    conform,
    deduplicate_field_names,
    extend,
    is_same_type,
    normalize_inferred_type,
    widen,
)
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.feed import UNKNOWN_FIELD
from lakeloom.storage.journal import Journal
from lakeloom.storage.table import Table

INITIAL_SAMPLE_SIZE = 200


class SavedSchema:
    """A feed's persisted, versioned schema. The spec's ``schema_hints`` take precedence over inferred types.

    With ``schema_evolution: none`` the table keeps its initial schema. New fields are still detected and read, so
    that records containing them can be rescued.
    """

    def __init__(self, spec: IngestSpec, table: Table):
        self.journal = Journal(table.state / "schema")
        self.hints = spec.struct("schema_hints")
        self.evolves = (
            spec.choice("schema_evolution", "add_columns", "none") == "add_columns"
        )

    def inferred(self) -> StructType:
        """Return the schema inferred so far, which is empty before the first record."""
        return self._saved(self.journal.version())

    def current(self) -> StructType:
        """Return the schema used to read records."""
        latest_schema = normalize_inferred_type(
            apply_hints(self.inferred(), self.hints)
        )
        return latest_schema if self.evolves else extend(self.first(), latest_schema)

    def learn(
        self,
        infer_schema: Callable[[StructType], StructType],
        type_merger: TypeMerger | None = None,
    ) -> StructType:
        """Widen the schema with the result of ``infer_schema(known_schema)``, saving any change as a new version."""
        known_schema = self.inferred()
        widened_schema = widen(known_schema, infer_schema(known_schema), type_merger)
        if widened_schema != known_schema:
            self.journal.append({"schema": widened_schema.jsonValue()})
        return self.current()

    def as_stored(self, decoded_df: DataFrame) -> DataFrame:
        """If evolution is off, conform ``payload`` to the fixed schema and set ``problem`` where a value is lost."""
        read_schema = (
            decoded_df.schema["payload"].dataType if not self.evolves else None
        )
        if self.evolves or is_same_type(
            read_schema, fixed_schema := deduplicate_field_names(self.first())
        ):
            return decoded_df
        conformed_payload = conform(F.col("payload"), read_schema, fixed_schema)
        original_json, conformed_json = (
            F.to_json(value, {"ignoreNullFields": "true"})
            for value in (F.col("payload"), conformed_payload)
        )
        problem = F.coalesce(
            "problem", F.when(original_json != conformed_json, UNKNOWN_FIELD)
        )
        return decoded_df.withColumns(
            {"payload": conformed_payload, "problem": problem}
        )

    def first(self) -> StructType:
        """Return the initial schema, used to read the first records."""
        return normalize_inferred_type(
            apply_hints(self._saved(min(1, self.journal.version())), self.hints)
        )

    def _saved(self, version: int) -> StructType:
        return (
            StructType.fromJson(self.journal.at(version)["schema"])
            if version
            else StructType()
        )


def infer_schema_incrementally(
    records_df: DataFrame,
    known_schema: StructType,
    infer_and_widen: Callable[[DataFrame, StructType], StructType],
    matches_schema: Callable[[StructType], Column],
) -> StructType:
    """Compute ``infer_and_widen(records_df, known_schema)``, parsing only the records that may widen the schema.

    Every record is checked against the current schema by ``matches_schema``, which must be cheap and never true for
    a record that would widen it. If no schema is known yet, an initial one is inferred from the first few records.
    """
    current_schema = (
        known_schema
        if known_schema.fields
        else infer_and_widen(records_df.limit(INITIAL_SAMPLE_SIZE), known_schema)
    )
    return infer_and_widen(
        records_df.filter(~matches_schema(current_schema)), current_schema
    )
