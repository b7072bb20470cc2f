"""Incrementally update a gold report from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeloom.operators.aggregate import aggregate, key_columns
from lakeloom.plans.report import Report
from lakeloom.storage.table import Table
from lakeloom.storage.upsert import require_key_derived_partitioning, upsert_staged
from lakeloom.streaming.batches import (
    AVAILABLE_NOW,
    BatchId,
    RunningStream,
    Trigger,
    replay_state,
)


def upsert_report_stream(
    df: DataFrame, report: Report, table: Table, trigger: Trigger = AVAILABLE_NOW
) -> RunningStream:
    """Aggregate the stream and upsert the groups updated by each micro-batch.

    State holds one row per group and has no event-time watermark, so late data is never dropped. Spark does not
    support exact distinct counts in streaming queries; use ``approx_distinct`` instead.
    """
    keys = key_columns(report)

    def write_batch(updates_df: DataFrame, batch_id: BatchId) -> None:
        if batch_id.is_in(table):
            replay_state(updates_df)
        else:
            require_key_derived_partitioning(updates_df, keys, report.partition_by)
            staged = table.stage(updates_df, partition_by=report.partition_by)
            upsert_staged(
                table,
                table.snapshot(),
                staged,
                keys,
                null_safe=True,
                properties=batch_id.receipt,
            )

    return RunningStream(
        aggregate(df, report), table.checkpoint, write_batch, trigger, stateful=True
    )
