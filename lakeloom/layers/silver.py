"""Silver layer: apply a contract to incrementally load bronze rows into a table with one current row per key.

Each run reads rows after the contract's watermark, deduplicates and cleans them, upserts them and advances the
watermark. The batch is staged once, and that write supplies the row counts, the new watermark and the upsert input.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.errors import MissingSetting
from lakeloom.frames import materialize, union_all
from lakeloom.layers.destinations import (
    CatalogDestination,
    Destination,
    LakehouseDestination,
)
from lakeloom.layers.staging import (
    StagedBatch,
    transform_batch,
    get_rejected_rows,
    stage_batch,
)
from lakeloom.operators.dedup import except_all_skew_safe
from lakeloom.operators.merge import classify_upsert_actions
from lakeloom.operators.projection import MappedColumn, Projection
from lakeloom.operators.quality import apply_procedures
from lakeloom.operators.watermark import (
    after_watermark,
    serialize_watermark,
    within_period,
)
from lakeloom.plans.contract import Contract
from lakeloom.plans.settings import Interval
from lakeloom.storage.control import Watermark
from lakeloom.storage.lakehouse import Lakehouse
from lakeloom.storage.upsert import UpsertResult

log = logging.getLogger(__name__)

# Audit column added to every written row, holding the run time as a string.
WRITE_DATE_COLUMN = "write_date"
WRITE_DATE_FORMAT = "%Y-%m-%d %H:%M:%S"


@dataclass(frozen=True)
class LoadResult:
    """Result of one run. Watermarks are strings, as in the control table. Use ``change`` to refresh a report."""

    mark_before: str | None
    mark_after: str | None
    table_rows: int
    rows_read: int = 0
    rows_rejected: int = 0
    rows_written: int = 0
    updated: int = 0
    change: UpsertResult | None = field(default=None, compare=False, repr=False)

    @property
    def status(self) -> str:
        return "loaded" if self.rows_written else "no_new_data"

    @property
    def inserted(self) -> int:
        return self.rows_written - self.updated


class SilverJob:
    """Loads a silver table according to a contract. Table names passed here override those in the contract.

    Methods that accept ``source_df`` read it instead of the source table. ``run_time`` defaults to the current time,
    and ``stamps`` adds literal columns to the written rows. ``on_step`` is called after each completed step:
    ``staged``, ``merged`` and ``marked``.
    """

    def __init__(
        self,
        lake: Lakehouse,
        contract: Contract,
        source_table: str | None = None,
        destination_table: str | None = None,
        on_step: Callable[[str], None] = log.debug,
    ):
        self.lake = lake
        self.contract = contract
        self.source_table = source_table or contract.source_table
        destination = self._required(
            destination_table or contract.destination_table, "destination"
        )
        self._required(contract.keys, "pk_columns")
        if (declared_table := contract.destination_table) not in (None, destination):
            log.warning(
                "contract '%s' names %s, but loads %s",
                contract.contract_id,
                declared_table,
                destination,
            )
        self.table = lake.table(destination)
        self.destination: Destination = LakehouseDestination(self.table, contract)
        if contract.options.store == "catalog":
            self.destination = CatalogDestination(
                self.table, contract, lake.catalog_name(destination)
            )
        self.quarantine = lake.table(f"{destination}_quarantine")
        self._on_step = on_step
        self._projections: dict[StructType, Projection] = {}

    def run(
        self,
        source_df: DataFrame | None = None,
        run_time: datetime | None = None,
        stamps: Mapping[str, Any] | None = None,
    ) -> LoadResult:
        """Load rows after the stored watermark, or all rows if no watermark is set."""
        watermark = self.stored_mark()
        df, source_version = (
            self._unseen_rows(watermark) if source_df is None else (source_df, 0)
        )
        if source_version and source_version == self._seen_version(
            watermark, source_version
        ):
            self.check(df)
            return LoadResult(
                watermark.watermark_value,
                watermark.watermark_value,
                self.destination.row_count(),
            )
        batch = self._stage(self._pending(df, watermark), watermark, run_time, stamps)
        if not source_version:
            self._set_aside(batch, reread=self._pending(df, watermark))
        elif self._needs_quarantine(batch):
            self._set_aside_by_version(batch, watermark, source_version)
        new_watermark = self._moved(watermark, batch, batch.newest_written)
        if source_version and batch.newest_read == batch.newest_written:
            new_watermark = replace(
                new_watermark,
                source_table=self.source_table,
                source_version=source_version,
            )
        return self._commit(batch, watermark, new_watermark)

    def load(
        self,
        rows: DataFrame,
        run_time: datetime | None = None,
        stamps: Mapping[str, Any] | None = None,
        receipt: Mapping[str, Any] | None = None,
    ) -> LoadResult:
        """Load ``rows`` as a single batch without watermark filtering. The watermark never moves backward.

        Each call is treated as a new batch and quarantines all its rejected rows. ``receipt`` is an idempotency key
        committed with the data, so a retry does not quarantine them twice.
        """
        watermark = self.stored_mark()
        batch = self._stage(rows, watermark, run_time, stamps)
        self._set_aside(batch, new=rows, receipt=receipt)
        return self._commit(
            batch,
            watermark,
            self._moved(watermark, batch, batch.newest_written),
            receipt,
        )

    def backfill(
        self,
        start: str,
        end: str,
        source_df: DataFrame | None = None,
        run_time: datetime | None = None,
    ) -> LoadResult:
        """Load rows with a watermark value in ``[start, end)`` without changing the stored watermark."""
        df = self._read_source() if source_df is None else source_df
        watermark_col = self._watermark(df)
        low, high = (
            F.lit(str(bound)).cast(watermark_col.type) for bound in (start, end)
        )
        period_df = df.filter(
            within_period(watermark_col.value, low, high, watermark_col.stored_time)
        )
        watermark = self.stored_mark()
        batch = self._stage(period_df, watermark, run_time)
        self._set_aside(batch, reread=period_df)
        return self._commit(batch, watermark, watermark)

    def catch_up(
        self,
        interval: Interval,
        source_df: DataFrame | None = None,
        run_time: datetime | None = None,
    ) -> Iterator[tuple[str, LoadResult]]:
        """Process a backlog in batches, yielding each batch's minimum watermark value and load result.

        Each batch covers a half-open ``interval`` from the earliest pending row and commits its data and watermark,
        so an interruption loses at most one batch of progress. Rows with a null watermark value are skipped.
        """
        if interval <= interval * 0:
            raise ValueError("the span of a slice must be positive")
        df = self._read_source() if source_df is None else source_df
        watermark_col = self._watermark(df)
        while True:
            watermark = self.stored_mark()
            min_pending = _get_min_pending_watermark(
                df, watermark_col, watermark, interval
            )
            if min_pending is None:
                return
            start = F.lit(min_pending).cast(watermark_col.type)
            period_df = df.filter(
                within_period(
                    watermark_col.value,
                    start,
                    start + F.lit(interval),
                    watermark_col.stored_time,
                )
            )
            batch = self._stage(period_df, watermark, run_time)
            self._set_aside(batch, reread=period_df)
            yield min_pending, self._commit(
                batch, watermark, self._moved(watermark, batch, batch.newest_read)
            )

    def preview(self, source_df: DataFrame | None = None) -> DataFrame:
        """Dry-run the next load, returning the upsert action and changed columns for each key in the batch.

        The table and watermark are not modified. Rows that would be rejected are excluded.
        """
        watermark = self.stored_mark()
        df = self._unseen_rows(watermark)[0] if source_df is None else source_df
        batch_df = materialize(
            transform_batch(self._pending(df, watermark), self._projection(df))
        )
        return classify_upsert_actions(
            batch_df,
            self.destination.stored(batch_df.schema),
            self.contract.keys,
            *self.contract.contest,
        )

    def check(self, source_df: DataFrame | None = None) -> None:
        """Raise if the contract is incompatible with the source or target schema. No rows are read."""
        df = self._read_source() if source_df is None else source_df
        cleaned_df = apply_procedures(
            df.select(*self._projection(df).values), self.contract
        )
        self.destination.stored(cleaned_df.schema)

    def stored_mark(self) -> Watermark:
        """Return the contract's watermark, whose value is None if it has not been set.

        A run commits its watermark with the data before updating the control table. If it was interrupted in
        between, the control table update is completed here so the same rows are not loaded again.
        """
        contract_id = self.contract.contract_id
        watermark = self.lake.control.get(contract_id)
        committed_watermark = self.table.snapshot().properties.get(
            _watermark_property_key(contract_id)
        )
        if committed_watermark and committed_watermark["version"] == (
            watermark.version if watermark else 0
        ):
            self.lake.control.put(Watermark(**committed_watermark))
            watermark = self.lake.control.get(contract_id)
        return watermark or Watermark(
            contract_id, self.table.name, self.contract.watermark_column, None, "string"
        )

    def _pending(self, rows: DataFrame, watermark: Watermark) -> DataFrame:
        """Return rows after the watermark, plus those whose watermark cast fails unless the contract nulls it."""
        if not self.contract.watermark_column or watermark.watermark_value is None:
            return rows
        watermark_col = self._watermark(rows)
        options = self.contract.options
        is_pending = after_watermark(
            watermark_col.value,
            watermark.as_type(watermark_col.type),
            options.lookback,
            watermark_col.stored_time,
        )
        if watermark_col.failed is not None and options.on_cast_error != "null":
            is_pending |= watermark_col.failed
        return rows.filter(is_pending)

    def _stage(
        self,
        rows: DataFrame,
        watermark: Watermark,
        run_time: datetime | None,
        stamps: Mapping[str, Any] | None = None,
    ) -> StagedBatch:
        write_date = (run_time or datetime.now(UTC)).strftime(WRITE_DATE_FORMAT)
        self.lake.create_schema_of(self.table.name)
        audit_cols = {**(stamps or {}), WRITE_DATE_COLUMN: write_date}
        batch = stage_batch(
            rows, self._projection(rows), self.table, watermark, audit_cols
        )
        self._on_step("staged")
        return batch

    def _needs_quarantine(self, batch: StagedBatch) -> bool:
        quarantine_enabled = "quarantine" in (
            self.contract.options.on_cast_error,
            self.contract.options.null_keys,
        )
        return batch.rows_rejected > 0 or (
            quarantine_enabled and not self.quarantine.exists()
        )

    def _set_aside_by_version(
        self, batch: StagedBatch, watermark: Watermark, source_version: int
    ) -> None:
        """Quarantine rejected rows, treating writes after the quarantine's checkpointed source version as new."""
        source = self.lake.table(self.source_table)
        key = f"checked.{self.contract.contract_id}.{self.source_table}"
        snapshot = source.snapshot(source_version)
        checkpoint = self.quarantine.snapshot().properties.get(key, 0)
        batch_parts = snapshot.parts_after(
            self._seen_version(watermark, source_version)
        )
        new_parts, old_parts = (
            [part for part in batch_parts if (part.added_in > checkpoint) == is_new]
            for is_new in (True, False)
        )
        pending_dfs = [
            self._pending(source.scan(parts, snapshot.schema), watermark)
            for parts in (new_parts, old_parts)
        ]
        self._set_aside(
            batch,
            pending_dfs[0],
            pending_dfs[1] if old_parts else None,
            {key: source_version} if new_parts else None,
        )

    def _set_aside(
        self,
        batch: StagedBatch,
        new: DataFrame | None = None,
        reread: DataFrame | None = None,
        receipt: Mapping[str, Any] | None = None,
    ) -> None:
        """Quarantine all rejected rows in ``new``. Rows in ``reread`` may have been processed by an earlier run and
        can only be matched by value, so their rejects are appended only if not already quarantined.
        """
        snapshot = self.quarantine.snapshot()
        if not self._needs_quarantine(batch) or snapshot.has(receipt):
            return
        rejected_dfs = [
            get_rejected_rows(df, self._projection(df))
            for df in (new, reread)
            if df is not None
        ]
        if reread is not None and snapshot.rows:
            rejected_dfs[-1] = except_all_skew_safe(
                rejected_dfs[-1],
                self.quarantine.scan(snapshot.parts, rejected_dfs[-1].schema),
            )
        self.quarantine.append(union_all(rejected_dfs), receipt)

    def _commit(
        self,
        batch: StagedBatch,
        watermark: Watermark,
        new_watermark: Watermark,
        properties: Mapping[str, Any] | None = None,
    ) -> LoadResult:
        """Commit the batch with its watermark, then update the control table. An empty batch is not published."""
        watermark_changed = (
            new_watermark.watermark_value is not None and new_watermark != watermark
        )
        watermark_props = (
            {_watermark_property_key(watermark.contract_id): asdict(new_watermark)}
            if watermark_changed
            else {}
        )
        result = self.destination.merge(
            batch.staged, {**watermark_props, **(properties or {})}
        )
        if result.rows_written:
            self._on_step("merged")
        if watermark_changed and (
            result.rows_written
            or new_watermark.watermark_value != watermark.watermark_value
        ):
            self.lake.control.put(new_watermark)
            self._on_step("marked")
        return LoadResult(
            mark_before=watermark.watermark_value,
            mark_after=new_watermark.watermark_value,
            table_rows=result.table_rows,
            rows_read=batch.rows_read,
            rows_rejected=batch.rows_rejected,
            rows_written=result.rows_written,
            updated=result.updated,
            change=result.change,
        )

    def _moved(
        self, watermark: Watermark, batch: StagedBatch, value: str | None
    ) -> Watermark:
        if not (column := self.contract.watermark_column):
            return watermark
        return Watermark(
            watermark.contract_id,
            self.table.name,
            column,
            value,
            batch.watermark_type,
            version=watermark.version,
        )

    def _unseen_rows(self, watermark: Watermark) -> tuple[DataFrame, int]:
        """Return the source rows, skipping writes known to be fully processed, and its version (0 if unversioned)."""
        if not self.lake.holds(self._required(self.source_table, "source")):
            return self._read_source(), 0
        source = self.lake.table(self.source_table)
        snapshot = source.snapshot()
        unprocessed_parts = snapshot.parts_after(
            self._seen_version(watermark, snapshot.version)
        )
        return source.scan(unprocessed_parts, snapshot.schema), snapshot.version

    def _seen_version(self, watermark: Watermark, current_version: int) -> int:
        same_job = (watermark.source_table, watermark.watermark_column) == (
            self.source_table,
            self.contract.watermark_column,
        )
        can_resume = (
            same_job
            and watermark.source_version <= current_version
            and not self.contract.options.lookback
        )
        return watermark.source_version if can_resume else 0

    def _read_source(self) -> DataFrame:
        return self.lake.read(self._required(self.source_table, "source"))

    def _projection(self, rows: DataFrame) -> Projection:
        if rows.schema not in self._projections:
            self._projections[rows.schema] = Projection(self.contract, rows.schema)
        return self._projections[rows.schema]

    def _watermark(self, rows: DataFrame) -> MappedColumn:
        return self._projection(rows).columns[
            self._required(self.contract.watermark_column, "watermark_column")
        ]

    def _required(self, value: Any, setting: str) -> Any:
        if not value:
            raise MissingSetting(f"contract '{self.contract.contract_id}'", setting)
        return value


def _get_min_pending_watermark(
    rows: DataFrame,
    watermark_col: MappedColumn,
    watermark: Watermark,
    interval: Interval,
) -> str | None:
    """Return the minimum value after the watermark, trying the next ``interval`` first to avoid a full backlog scan."""
    candidate_dfs = [rows]
    if watermark.watermark_value is not None:
        bound = watermark.as_type(watermark_col.type)
        pending_df = rows.filter(
            after_watermark(
                watermark_col.value, bound, stored=watermark_col.stored_time
            )
        )
        in_next_interval = within_period(
            watermark_col.value,
            bound,
            bound + F.lit(interval),
            watermark_col.stored_time,
        )
        candidate_dfs = [pending_df.filter(in_next_interval), pending_df]
    min_values = (
        df.agg(
            serialize_watermark(F.min(watermark_col.value), watermark_col.type)
        ).first()[0]
        for df in candidate_dfs
    )
    return next((value for value in min_values if value is not None), None)


def _watermark_property_key(contract_id: str) -> str:
    return f"mark.{contract_id}"
