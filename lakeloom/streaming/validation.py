"""Validate a stream against data quality rules, routing rows to a target table or a quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeloom.operators.rules import (
    ReadTable,
    filter_valid_rows,
    rejected,
    with_failure_reasons,
)
from lakeloom.plans.rules import Rule
from lakeloom.session import run_concurrently
from lakeloom.storage.table import Table
from lakeloom.streaming.batches import (
    AVAILABLE_NOW,
    BatchId,
    RunningStream,
    Trigger,
    append_once,
)


def validate_stream(
    stream_df: DataFrame,
    rules: Sequence[Rule],
    table: Table,
    quarantine: Table,
    read_table: ReadTable | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningStream:
    """Append valid rows to ``table`` and invalid rows to ``quarantine``. Lookup tables are re-read for each batch.

    The two writes each read the batch separately, which is cheaper than caching full rows for both.
    """

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        validated_df = with_failure_reasons(batch_df, rules, read_table)
        outputs = [
            (table, filter_valid_rows(validated_df)),
            (quarantine, rejected(validated_df)),
        ]
        run_concurrently(lambda output: append_once(*output, batch_id), outputs)

    return RunningStream(stream_df, table.checkpoint, write_batch, trigger)
