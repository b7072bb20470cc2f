"""Run streaming queries with exactly-once micro-batch writes.

Spark checkpoints a batch as complete only after it is written, so an interruption in between replays the batch.
To make writes idempotent, each table commits a marker along with the batch's rows and skips committed batches.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from lakeloom.session import session_defaults
from lakeloom.storage.location import Location
from lakeloom.storage.table import Table

# The JVM does not JIT-compile larger methods, such as one that parses a wide record. This limit makes Spark split them.
STREAM_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Use RocksDB to keep state on executor disks instead of the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class BatchId:
    stream: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        """The commit marker: a table property recording that this batch and all earlier ones are committed."""
        return {f"last_batch.{self.stream}": self.number}

    def is_in(self, table: Table) -> bool:
        (key,) = self.receipt
        return table.snapshot().properties.get(key, -1) >= self.number


AfterBatch = Callable[[BatchId], None]


@dataclass(frozen=True)
class Trigger:
    """Streaming trigger settings. Without an ``every`` interval, the query processes all available data and stops.

    ``after_batch`` is called after each batch is written, before Spark commits it to the checkpoint.
    """

    every: str | None = None
    after_batch: AfterBatch | None = None


AVAILABLE_NOW = Trigger()


class RunningStream:
    """A running query that passes each micro-batch to ``write_batch``. Waiting on it re-raises that callback's errors.

    A ``stateful`` query runs in update mode, so each batch contains only the groups that changed.
    """

    def __init__(
        self,
        rows: DataFrame,
        checkpoint: Location,
        write_batch: Callable[[DataFrame, BatchId], None],
        trigger: Trigger = AVAILABLE_NOW,
        stateful: bool = False,
    ):
        self._write = write_batch
        self._trigger = trigger
        self._failure: Exception | None = None
        self._stream_id: Future[str] = Future()
        trigger_options = (
            {"processingTime": trigger.every}
            if trigger.every
            else {"availableNow": True}
        )
        output_mode = "update" if stateful else "append"
        writer = (
            rows.writeStream.foreachBatch(self._handle)
            .outputMode(output_mode)
            .trigger(**trigger_options)
        )
        with session_defaults(
            rows.sparkSession, STREAM_SETTINGS | (STATE_SETTINGS if stateful else {})
        ):
            self.query = writer.option("checkpointLocation", str(checkpoint)).start()
        self._stream_id.set_result(str(self.query.id))

    def wait(self) -> None:
        """Block until the query terminates."""
        self._surface_failure(self.query.awaitTermination)

    def drain(self) -> None:
        """Block until all available data is written and checkpointed. The query keeps running."""
        self._surface_failure(self.query.processAllAvailable)

    def stop(self) -> None:
        self.query.stop()

    def _handle(self, rows: DataFrame, batch_number: int) -> None:
        batch_id = BatchId(self._stream_id.result(), batch_number)
        try:
            self._write(rows, batch_id)
            if self._trigger.after_batch:
                self._trigger.after_batch(batch_id)
        except Exception as error:
            self._failure = error
            raise

    def _surface_failure(self, wait_fn: Callable[[], object]) -> None:
        try:
            wait_fn()
        except StreamingQueryException:
            if self._failure is None:
                raise
        if self._failure is not None:
            raise self._failure


def append_once(table: Table, rows: DataFrame, batch_id: BatchId) -> None:
    if not batch_id.is_in(table):
        table.append(rows, batch_id.receipt)


def replay_state(rows: DataFrame) -> None:
    """Write a batch to the noop sink. A stateful query must update its state even if the table has the batch."""
    rows.write.format("noop").mode("append").save()
