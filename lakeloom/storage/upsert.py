"""Upsert into a table by key, rewriting only the partitions affected by the batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.errors import DeclarationError
from lakeloom.functions.columns import quoted
from lakeloom.operators.merge import semi_join, anti_join
from lakeloom.storage.table import Part, Snapshot, StagedWrite, Table

PARTITIONED_BY = "partitioned_by"


@dataclass(frozen=True)
class UpsertResult:
    """A committed upsert. ``after`` is the resulting snapshot, and ``rewritten`` lists the parts it replaced."""

    table: Table
    keys: Sequence[str]
    batch: Sequence[Part]
    rewritten: Sequence[Part]
    after: Snapshot
    replaced_rows: int

    def touched_rows(self) -> DataFrame:
        """Return the batch's rows plus the previously stored rows with matching keys."""
        batch_df, previous_df = (
            self.table.scan(parts, self.after.schema)
            for parts in (self.batch, self.rewritten)
        )
        return batch_df.union(semi_join(previous_df, batch_df, self.keys))


def upsert_staged(
    table: Table,
    base: Snapshot,
    batch: StagedWrite,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    stale: StagedWrite | None = None,
    properties: Mapping[str, Any] | None = None,
) -> UpsertResult:
    """Commit a staged batch, replacing existing rows that match its keys, or the keys of ``stale`` if provided.

    The batch's folders are added to the table as is. Partitions are derived from the key, so those with no rows in
    the batch are neither read nor written. The rest are rewritten without the matched rows. The rewrite also
    repartitions rows that were unpartitioned or partitioned by a different expression.
    """
    schema = table.schema_with(base, batch.schema)
    stale = stale or batch
    partition_by = batch.partition_by
    affected_parts = find_candidate_parts(base, stale)
    copied_parts = []
    if affected_parts:
        unmatched_df = anti_join(
            table.scan(affected_parts, schema),
            table.read_staged(stale),
            keys,
            null_safe,
        )
        copied_parts = stage_rebalanced(table, unmatched_df, partition_by).as_copy_of(
            affected_parts
        )
    parts = [*base.parts_except(affected_parts), *copied_parts, *batch.parts]
    committed = table.publish(
        base, parts, schema, {**(properties or {}), PARTITIONED_BY: partition_by}
    )
    return UpsertResult(
        table,
        keys,
        batch.parts,
        affected_parts,
        committed,
        base.rows + batch.rows - committed.rows,
    )


def stage_rebalanced(
    table: Table, df: DataFrame, partition_by: str | None
) -> StagedWrite:
    """Rebalance and stage rows shuffled by join key, to avoid writing a file per task in every partition.

    Adaptive query execution splits large partitions across multiple tasks.
    """
    if partition_by:
        df = (
            df.withColumn("_in", F.expr(partition_by))
            .hint("rebalance", "_in")
            .drop("_in")
        )
    return table.stage(df, partition_by=partition_by)


def find_candidate_parts(base: Snapshot, batch: StagedWrite) -> list[Part]:
    """Return the existing parts that may contain keys from the batch."""
    if base.properties.get(PARTITIONED_BY) != batch.partition_by:
        return list(base.parts)
    partitions = {None, *(part.partition for part in batch.parts)}
    return [part for part in base.parts if part.partition in partitions]


def require_key_derived_partitioning(
    df: DataFrame, keys: Sequence[str], partition_by: str | None
) -> None:
    """Validate that ``partition_by`` references only key columns.

    Otherwise an updated row could move to another partition and leave a stale duplicate in the old one.
    """
    if not partition_by:
        return
    try:
        df.select(*map(quoted, keys)).select(F.expr(partition_by))
    except AnalysisException as error:
        raise DeclarationError(
            f"'partition_by' must be an expression of {', '.join(keys)}: {partition_by}"
        ) from error
