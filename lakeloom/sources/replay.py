"""Replay an archive in incremental deliveries, to rebuild a lakehouse in order or to test recovery."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import collect_bounded, repartition_for_parallelism
from lakeloom.session import scratch_folder
from lakeloom.sources.topics import lookup_by_partition
from lakeloom.storage.location import Location

HISTORY, AFTERWARDS = 1, 2

_DELIVERY_NUMBER_COLUMN = "delivery_number"


class Replay:
    """Stage rows, unchanged, as numbered deliveries. Iterating moves them into ``landing`` one at a time.

    All deliveries are written in a single pass. Each is then moved by a rename, so a stream never reads a partial one.
    """

    def __init__(self, rows: DataFrame, number: Column):
        base_dir = Location(
            rows.sparkSession, scratch_folder(rows.sparkSession, "replay")
        )
        self.landing = base_dir / "landing"
        self.landing.make_folder()
        self._rows = rows
        self._waiting = base_dir / "waiting"
        repartition_for_parallelism(rows).withColumn(
            _DELIVERY_NUMBER_COLUMN, number
        ).write.partitionBy(_DELIVERY_NUMBER_COLUMN).parquet(str(self._waiting))
        self.numbers = sorted(
            int(delivery_dir.name.partition("=")[2])
            for delivery_dir in self._waiting.folders()
        )

    def __iter__(self) -> Iterator[int]:
        for number in self.numbers:
            self.land(number)
            yield number

    def land(self, number: int) -> None:
        if number in self.numbers:
            (self._waiting / f"{_DELIVERY_NUMBER_COLUMN}={number}").move_to(
                self.folder_of(number)
            )

    def folder_of(self, number: int) -> Location:
        return self.landing / f"delivery-{number}"

    def stream(self) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.parquet(str(self.landing), recursiveFileLookup=True)


def replay_by_offset(messages_df: DataFrame, deliveries: int) -> Replay:
    """Replay a topic's messages, splitting each partition into consecutive offset ranges, one per delivery."""
    offset_ranges = collect_bounded(
        messages_df.groupBy("partition").agg(F.min("offset"), F.max("offset")),
        "partitions",
    )
    start_offset = lookup_by_partition(
        {partition: min_offset for partition, min_offset, _ in offset_ranges}
    )
    offsets_per_delivery = lookup_by_partition(
        {
            partition: (max_offset - min_offset) // deliveries + 1
            for partition, min_offset, max_offset in offset_ranges
        }
    )
    return Replay(
        messages_df,
        F.call_function("div", F.col("offset") - start_offset, offsets_per_delivery)
        + 1,
    )


def replay_split_at_timestamp(messages_df: DataFrame, cutoff_timestamp: str) -> Replay:
    """Replay a topic as two deliveries split at a UTC cutoff: ``HISTORY`` before it and ``AFTERWARDS`` from it onward.

    Because of producer clock skew, each partition is split at its lowest offset timestamped at or after the cutoff.
    """
    since_cutoff_df = messages_df.filter(
        F.col("timestamp") >= F.lit(cutoff_timestamp).cast("timestamp_ntz")
    )
    cutoff_offsets = dict(
        collect_bounded(
            since_cutoff_df.groupBy("partition").agg(F.min("offset")), "partitions"
        )
    )
    return Replay(
        messages_df,
        F.when(
            F.col("offset") >= lookup_by_partition(cutoff_offsets), AFTERWARDS
        ).otherwise(HISTORY),
    )
