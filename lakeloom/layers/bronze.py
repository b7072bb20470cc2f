"""The bronze layer: exactly-once, append-only ingestion of raw data from files and topics."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeloom.errors import DeclarationError, CheckpointNotFound, MalformedRecords
from lakeloom.frames import keeping, create_small_df
from lakeloom.functions.evolution import merge_fields
from lakeloom.plans.settings import parse_name_list
from lakeloom.plans.spec import FILE_FORMATS, IngestSpec
from lakeloom.session import run_concurrently
from lakeloom.sources.environment import Sources
from lakeloom.sources.feed import HARMLESS_PROBLEMS, SchemaEvolvedError
from lakeloom.storage.journal import Journal
from lakeloom.storage.lakehouse import Lakehouse
from lakeloom.storage.table import Table
from lakeloom.streaming.batches import (
    AfterBatch,
    BatchId,
    RunningStream,
    Trigger,
    append_once,
)

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "10 seconds"

# A tombstone (a message with a null value) marks a key as deleted, so it does not count as an error.
_ERROR_METRICS = (
    "count_if(reason != 'tombstone') AS faults",
    "to_json(min(CASE WHEN reason != 'tombstone' THEN origin END)) AS first_fault",
)
_CREATION_BATCH_ID = BatchId("creation", 0)


class BronzeIngest:
    """Runs one ingest spec. The schema and checkpoint are stored with the table, so later instances can resume."""

    def __init__(
        self, lake: Lakehouse, spec: IngestSpec, sources: Sources | None = None
    ):
        spec.check()
        self.lake = lake
        self.spec = spec
        self.table = lake.table(spec.target)
        self.quarantine = lake.table(spec.quarantine)
        self.sources = sources or Sources()
        self.feed = self.sources.feed(spec, self.table)
        self._on_malformed = spec.on_malformed
        self._trigger = Trigger()
        self._stream: RunningStream | None = None

    def run(self, after_batch: AfterBatch | None = None) -> Table:
        """Ingest all available data and stop, or run until stopped if the spec is ``continuous``."""
        self.start(after_batch).wait()
        return self.table

    def refresh(self, after_batch: AfterBatch | None = None) -> Table:
        """Run a full refresh: re-ingest from the original starting position into staging, then replace the table.

        Use this to apply a corrected spec to historical data. Only data still retained by the source is restored.
        Readers and later runs see the old table until the rebuild completes. A failed rebuild leaves it in place.
        """
        staging_lake = Lakehouse(
            self.lake.spark,
            str((self.table.location / "rebuilds").new_folder().location),
        )
        rebuild = BronzeIngest(staging_lake, self.spec.triggered(), self.sources)
        rebuild.feed.start_like(self.feed)
        rebuild.run(after_batch)
        if rebuild.quarantine.exists():
            self.quarantine.take_over(rebuild.quarantine)
        self.table.take_over(rebuild.table)
        if self.quarantine.exists() and not rebuild.quarantine.exists():
            self.quarantine.clear()
        self.feed = self.sources.feed(self.spec, self.table)
        return self.table

    def start(self, after_batch: AfterBatch | None = None) -> BronzeIngest:
        interval = (
            self.spec.setting("trigger_interval", DEFAULT_INTERVAL)
            if self.spec.continuous
            else None
        )
        self._trigger = Trigger(interval, after_batch)
        self._require_progress()
        self.lake.create_schema_of(self.spec.target)
        self._open()
        return self

    def wait(self) -> None:
        """Block until the ingest terminates."""
        self._through_restarts(RunningStream.wait)

    def drain(self) -> None:
        """Block until all available data is written to the table. A continuous ingest keeps running."""
        self._through_restarts(RunningStream.drain)

    def stop(self) -> None:
        self._stream.stop()

    def _require_progress(self) -> None:
        """Raise if the table contains ingested files but its checkpoint is missing.

        Only the checkpoint tracks which files were ingested. Topic offsets are stored in the table itself.
        """
        snapshot = self.table.snapshot()
        has_ingested_files = (
            self.spec.format in FILE_FORMATS
            and snapshot.rows
            and "ingest" in snapshot.properties
        )
        if has_ingested_files and not self.table.checkpoint.exists():
            raise CheckpointNotFound(self.spec.name, self.table.checkpoint)

    def _open(self) -> None:
        self._records = self.feed.stream()
        self._stream = RunningStream(
            self._records, self.table.checkpoint, self._write, self._trigger
        )

    def _through_restarts(self, wait_fn: Callable[[RunningStream], None]) -> None:
        while True:
            try:
                wait_fn(self._stream)
                break
            except SchemaEvolvedError as schema_change:
                log.info("restarting: %s", schema_change)
                self._stream.stop()
                self._open()
        if not self.table.exists() and not self._stream.query.isActive:
            self._write(
                create_small_df(self.lake.spark, [], self._records.schema),
                _CREATION_BATCH_ID,
            )

    def _write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if batch_id.is_in(self.table):
            return
        with keeping() as cache:
            decoded_df = self.feed.decode(batch_df, cache)
            if self._on_malformed != "null":
                decoded_df = self._with_reason(decoded_df)
            if self._on_malformed == "quarantine":
                decoded_df = cache(
                    decoded_df.withColumn(
                        "raw",
                        F.expr("IF(coalesce(reason, problem) IS NULL, NULL, raw)"),
                    )
                )
            self._append(decoded_df, batch_id)

    def _append(self, decoded_df: DataFrame, batch_id: BatchId) -> None:
        """Stage the batch in one pass, and commit it only if the metrics observed during the write pass validation."""
        snapshot = self.table.snapshot()
        use_quarantine = self._on_malformed == "quarantine"
        metric_exprs = [
            *self.feed.metrics(),
            *map(F.expr, _ERROR_METRICS if self._on_malformed == "fail" else ()),
        ]
        observation = Observation()
        observed_df = (
            decoded_df.observe(observation, *metric_exprs)
            if metric_exprs
            else decoded_df
        )
        staged = self.table.stage(
            self.feed.table_rows(
                observed_df.filter("reason IS NULL") if use_quarantine else observed_df
            )
        )
        with staged.discarded_on_error():
            metrics = observation.get if metric_exprs else {}
            if metrics.get("faults"):
                raise MalformedRecords(
                    self.spec.name,
                    metrics["faults"],
                    json.loads(metrics["first_fault"]),
                )
            all_rows = (
                self.feed.table_rows(decoded_df)
                if use_quarantine
                else self.table.read_staged(staged)
            )
            feed_properties = self.feed.review(all_rows, metrics)
        if use_quarantine:
            append_once(
                self.quarantine,
                decoded_df.filter("reason IS NOT NULL").select(
                    "origin.*", "reason", "raw"
                ),
                batch_id,
            )
        schema = staged.schema
        if snapshot.parts:
            schema = merge_fields(
                schema, snapshot.schema, lambda incoming, existing: incoming
            )
        spec_properties = {
            "description": self.spec.setting("description"),
            "ingest": self.spec.name,
        }
        self.table.publish(
            snapshot,
            [*snapshot.parts, *staged.parts],
            schema,
            spec_properties | feed_properties | batch_id.receipt,
        )

    def _with_reason(self, decoded_df: DataFrame) -> DataFrame:
        """Add the rejection ``reason``: a problem the spec does not ``tolerate``, or a matching ``reject_when`` rule."""
        is_tolerated = F.col("problem").isin(
            *HARMLESS_PROBLEMS, *parse_name_list(self.spec.setting("tolerate"))
        )
        flagged_df = decoded_df.withColumn(
            "reason", F.when(~is_tolerated, F.col("problem"))
        )
        conditions: Mapping[str, str] = self.spec.setting("reject_when", {})
        if not conditions:
            return flagged_df
        # The conditions reference payload fields, so flatten the payload and nest the rest to avoid name collisions.
        flattened_df = flagged_df.select(F.struct("*").alias("_record"), "payload.*")
        reason = F.coalesce(
            "_record.reason",
            *(F.when(F.expr(sql), name) for name, sql in conditions.items()),
        )
        return flattened_df.select(
            *(f"_record.{name}" for name in decoded_df.columns), reason.alias("reason")
        )


@dataclass(frozen=True)
class IngestOutcome:
    """The result of one ingest run.

    ``status`` is loaded, invalid (the spec cannot run) or failed (the run raised ``error``).
    ``row_count`` is the number of rows added, and ``table_rows`` is the table's total after the run.
    """

    name: str
    target: str
    status: str
    row_count: int | None = None
    table_rows: int | None = None
    error: Exception | None = None


def register(lake: Lakehouse, spec: IngestSpec) -> bool:
    """Upsert an ingest's registration record by name, excluding secrets. Returns whether it changed."""
    return Journal.named(lake.system / "ingests", spec.name).update(
        spec.without_secrets()
    )


def registered(lake: Lakehouse) -> list[dict[str, Any]]:
    """Return the latest record for each registered ingest."""
    return [
        record
        for folder in (lake.system / "ingests").folders()
        if (record := Journal(folder).latest())
    ]


def run_ingests(
    lake: Lakehouse,
    specs: Sequence[IngestSpec],
    sources: Sources | None = None,
    full_refresh: bool = False,
) -> list[IngestOutcome]:
    """Register and run specs concurrently, and report the rows added by each. One failure does not stop the rest.

    With ``full_refresh``, each table is rebuilt from all data still retained by its source.
    """
    owner_by_target = {spec.target: spec.name for spec in reversed(specs)}

    def run_ingest(spec: IngestSpec) -> IngestOutcome:
        try:
            ingest = BronzeIngest(lake, spec, sources)
            if owner_by_target[spec.target] != spec.name:
                raise DeclarationError(
                    f"{spec.target} is already fed by ingest '{owner_by_target[spec.target]}'"
                )
            register(lake, spec)
            rows_before = 0 if full_refresh else ingest.table.snapshot().rows
            table_rows = (
                (ingest.refresh() if full_refresh else ingest.run()).snapshot().rows
            )
            return IngestOutcome(
                spec.name, spec.target, "loaded", table_rows - rows_before, table_rows
            )
        except Exception as error:
            log.warning("ingest '%s' did not load: %s", spec.name, error)
            status = "invalid" if isinstance(error, DeclarationError) else "failed"
            return IngestOutcome(spec.name, spec.target, status, error=error)

    return run_concurrently(
        run_ingest, specs, never_ending=sum(spec.continuous for spec in specs)
    )
