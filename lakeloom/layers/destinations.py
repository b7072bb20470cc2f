"""Write destinations for a silver job's staged batch: a lakehouse table or a Spark catalog table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from lakeloom.errors import DeclarationError
from lakeloom.frames import materialize, create_small_df
from lakeloom.functions.columns import all_of, column, quoted
from lakeloom.functions.conversion import convert
from lakeloom.functions.evolution import conform_fields
from lakeloom.functions.utc import instant_to_utc
from lakeloom.operators.merge import filter_new_or_newer, upsert
from lakeloom.plans.contract import Contract
from lakeloom.storage.catalog import CatalogTable, sql_literal
from lakeloom.storage.location import Location
from lakeloom.storage.table import Snapshot, StagedWrite, Table
from lakeloom.storage.upsert import (
    UpsertResult,
    stage_rebalanced,
    find_candidate_parts,
    upsert_staged,
)

FORMATS_WITHOUT_MERGE = ("parquet", "orc")


class MergeResult(NamedTuple):
    rows_written: int
    updated: int
    table_rows: int
    change: UpsertResult | None = None


class Destination(Protocol):
    def row_count(self) -> int:
        """Return the target table's row count, or 0 before the first load."""

    def stored(self, batch_schema: StructType) -> DataFrame:
        """Return the existing rows, with nulls for columns the batch would add. Raise on a column type change."""

    def merge(self, staged: StagedWrite, properties: Mapping[str, Any]) -> MergeResult:
        """Upsert the staged rows allowed by the replace policy. If none qualify, no rows are changed."""


class LakehouseDestination:
    """Commits the staged files and ``properties`` to a lakehouse table as a single version."""

    def __init__(self, table: Table, contract: Contract):
        self.table = table
        self.contract = contract

    def row_count(self) -> int:
        return self.table.snapshot().rows

    def stored(self, batch_schema: StructType) -> DataFrame:
        snapshot = self.table.snapshot()
        return self.table.scan(
            snapshot.parts, self.table.schema_with(snapshot, batch_schema)
        )

    def merge(self, staged: StagedWrite, properties: Mapping[str, Any]) -> MergeResult:
        snapshot = self.table.snapshot()
        candidate_parts = find_candidate_parts(snapshot, staged)
        if (
            self.contract.options.replace != "always"
            and candidate_parts
            and staged.rows
        ):
            target_df = self.table.scan(
                candidate_parts, self.table.schema_with(snapshot, staged.schema)
            )
            upsert_df = _get_rows_to_upsert(
                self.table.read_staged(staged), target_df, self.contract
            )
            unfiltered_staged = staged
            staged = stage_rebalanced(self.table, upsert_df, staged.partition_by)
            unfiltered_staged.discard()
        if not staged.rows:
            staged.discard()
            return MergeResult(0, 0, snapshot.rows)
        change = upsert_staged(
            self.table, snapshot, staged, self.contract.keys, properties=properties
        )
        return MergeResult(staged.rows, change.replaced_rows, change.after.rows, change)


class CatalogDestination:
    """Writes to a Spark catalog table, using the lakehouse only for staging.

    Formats that support ``MERGE INTO`` upsert natively. A Parquet or ORC table is rewritten to a new lakehouse
    directory and its location is then switched atomically. The old files are left in place.

    A catalog table cannot commit ``properties`` atomically with its data, so a run interrupted before saving its
    watermark merges the batch again on retry. This is idempotent, except that rows with a null key are duplicated.
    """

    def __init__(self, staging: Table, contract: Contract, name: str):
        self.spark = staging.spark
        self.staging = staging
        self.contract = contract
        self.table = CatalogTable(self.spark, name)

    def row_count(self) -> int:
        return self.table.read().count() if self.table.exists() else 0

    def stored(self, batch_schema: StructType) -> DataFrame:
        if not self.table.exists():
            return create_small_df(self.spark, [], batch_schema)
        df = self.table.read().withColumns(
            {name: instant_to_utc(column(name)) for name in self._instant_columns()}
        )
        merged_schema = self.staging.schema_with(
            Snapshot(schema=df.schema), batch_schema
        )
        return df.select(*conform_fields(column, df.schema, merged_schema))

    def merge(self, staged: StagedWrite, properties: Mapping[str, Any]) -> MergeResult:
        try:
            batch_df, rows_written, count_before = (
                self.staging.read_staged(staged),
                staged.rows,
                self.row_count(),
            )
            target_df = self.stored(batch_df.schema)
            if (
                self.contract.options.replace != "always"
                and count_before
                and rows_written
            ):
                batch_df = materialize(
                    _get_rows_to_upsert(batch_df, target_df, self.contract)
                )
                rows_written = batch_df.count()
            if not rows_written and self.table.exists():
                return MergeResult(0, 0, count_before)
            write = self._upsert if self.table.exists() else self._create
            write(
                batch_df.select(
                    *conform_fields(column, batch_df.schema, target_df.schema)
                )
            )
        finally:
            staged.discard()
        count_after = self.row_count()
        return MergeResult(
            rows_written, count_before + rows_written - count_after, count_after
        )

    def _create(self, batch_df: DataFrame) -> None:
        table_format = self.contract.options.format.lower()
        if table_format in FORMATS_WITHOUT_MERGE:
            self.table.create(
                batch_df.schema, table_format, self._new_folder(batch_df, table_format)
            )
        else:
            self.table.create_schema()
            batch_df.write.saveAsTable(self.table.name, format=table_format)

    def _upsert(self, batch_df: DataFrame) -> None:
        casts = {
            name: convert(column(name), TimestampNTZType(), TimestampType())
            for name in self._instant_columns()
        }
        batch_df = batch_df.withColumns(casts)
        target_df = self.table.read()
        details = self.table.details()
        new_cols = batch_df.schema.toNullable()[len(target_df.columns) :]
        provider = details.get("Provider", "").lower()
        if provider not in FORMATS_WITHOUT_MERGE:
            keys = map(quoted, self.contract.keys)
            merge_condition = all_of(
                F.expr(f"{self.table.name}.{key} = _batch.{key}") for key in keys
            )
            merge = batch_df.alias("_batch").mergeInto(self.table.name, merge_condition)
            merge = merge.withSchemaEvolution() if new_cols.fields else merge
            merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()
            return
        if "# Partition Information" in details or "Num Buckets" in details:
            raise DeclarationError(
                f"{self.table.name} is partitioned or bucketed, so its format needs MERGE INTO"
            )
        location = self._new_folder(
            upsert(target_df, batch_df, self.contract.keys), provider
        )
        if new_cols.fields:
            self.table.alter(f"ADD COLUMNS ({new_cols.toDDL()})")
        self.table.alter(f"SET LOCATION {sql_literal(location)}")

    def _new_folder(self, df: DataFrame, table_format: str) -> Location:
        location = (self.staging.location / "data").new_folder().location
        df.write.save(str(location), format=table_format)
        return location

    def _instant_columns(self) -> list[str]:
        """Return the table's timezone-aware timestamp columns, which represent the contract's timestamps in UTC."""
        return [
            field.name
            for field in self.table.read().schema
            if field.dataType == TimestampType()
        ]


def _get_rows_to_upsert(
    batch_df: DataFrame, target_df: DataFrame, contract: Contract
) -> DataFrame:
    return filter_new_or_newer(batch_df, target_df, contract.keys, *contract.contest)
