"""Quarantine invalid rows exactly once, and release them when they pass validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from lakeloom.layers.silver import LoadResult, SilverJob
from lakeloom.operators.rules import (
    REASONS_COLUMN,
    ReadTable,
    filter_valid_rows,
    rejected,
    with_failure_reasons,
)
from lakeloom.plans.rules import Rule

# Flags silver rows that were released from quarantine.
RELEASED_COLUMN = "released"
_RELEASED_FROM_PROPERTY = "released_from"


class ValidatingLoader:
    """Loads rows that pass ``rules`` through a silver job and quarantines the rest, intact and with their ``reasons``.

    Set ``replace: if_ranked_higher`` in the job's contract so a row released late never overwrites a higher-ranked one.
    """

    def __init__(
        self, job: SilverJob, rules: Sequence[Rule], read_table: ReadTable | None = None
    ):
        self.job = job
        self.rules = rules
        self.read_table = read_table or job.lake.read
        self.quarantine = job.lake.table(f"{job.table.name}_held")

    def load(
        self,
        rows: DataFrame,
        run_time: datetime | None = None,
        receipt: Mapping[str, Any] | None = None,
    ) -> LoadResult:
        """Validate and load a batch. ``receipt`` is an idempotency key, so a retry does not quarantine rows twice."""
        validated_df = with_failure_reasons(rows, self.rules, self.read_table)
        if not self.quarantine.snapshot().has(receipt):
            self.quarantine.append(rejected(validated_df), receipt)
        return self.job.load(
            filter_valid_rows(validated_df), run_time, {RELEASED_COLUMN: False}, receipt
        )

    def reprocess(self, run_time: datetime | None = None) -> int:
        """Revalidate quarantined rows, load those that now pass and return their count.

        Rows are removed from quarantine only after their upsert commits. If the job is interrupted in between, the
        next run releases them again, which is idempotent for a keyed table.
        """
        snapshot = self.quarantine.snapshot()
        if not snapshot.rows:
            return 0
        validated_df = with_failure_reasons(
            self.quarantine.scan(snapshot.parts, snapshot.schema).drop(REASONS_COLUMN),
            self.rules,
            self.read_table,
        )
        staged_rejects = self.quarantine.stage(rejected(validated_df))
        if staged_rejects.rows == snapshot.rows:
            staged_rejects.discard()
            return 0
        with staged_rejects.discarded_on_error():
            self.job.load(
                filter_valid_rows(validated_df),
                run_time,
                {RELEASED_COLUMN: True},
                {_RELEASED_FROM_PROPERTY: snapshot.version},
            )
        self.quarantine.publish(snapshot, staged_rejects.parts, snapshot.schema)
        return snapshot.rows - staged_rejects.rows
