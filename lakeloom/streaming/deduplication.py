"""Deduplicate a stream into a table, regardless of how late duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.columns import quoted
from lakeloom.storage.table import Table
from lakeloom.streaming.batches import (
    AVAILABLE_NOW,
    BatchId,
    RunningStream,
    Trigger,
    append_once,
    replay_state,
)


def append_distinct(
    stream_df: DataFrame, table: Table, trigger: Trigger = AVAILABLE_NOW
) -> RunningStream:
    """Append each distinct row once, in the first micro-batch that contains it. Nulls compare as equal.

    Seen rows are tracked in Spark's state store, so the cost of a batch does not depend on the table size.
    State never expires, because a retry may arrive at any time.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas partial aggregation combines them before
    the shuffle. The aggregate tracks each row's first and last batch timestamps, which are equal only for new rows.
    """

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if batch_id.is_in(table):
            replay_state(batch_df)
        else:
            append_once(table, batch_df, batch_id)

    cols = [quoted(name) for name in stream_df.columns]
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    seen_df = timestamped_df.groupBy(*cols).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return RunningStream(
        seen_df.filter("_is_new").select(*cols),
        table.checkpoint,
        write_batch,
        trigger,
        stateful=True,
    )
