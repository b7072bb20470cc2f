"""Upsert a stream directly into a silver table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from lakeloom.layers.silver import SilverJob
from lakeloom.streaming.batches import AVAILABLE_NOW, BatchId, RunningStream, Trigger


def upsert_stream(
    stream_df: DataFrame,
    job: SilverJob,
    trigger: Trigger = AVAILABLE_NOW,
    run_time: datetime | None = None,
) -> RunningStream:
    """Load each micro-batch using the job's contract. Progress is tracked by the checkpoint, not the job's watermark.

    With the contract option ``replace: if_ranked_higher``, the result is independent of arrival order.
    """

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not batch_id.is_in(job.table):
            job.load(batch_df, run_time, receipt=batch_id.receipt)

    return RunningStream(stream_df, job.table.checkpoint, write_batch, trigger)
