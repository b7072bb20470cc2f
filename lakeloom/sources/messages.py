"""Base class for topic feeds, and the JSON message feed."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.errors import ColumnNameConflict
from lakeloom.frames import Materializer, keep_nothing, repartition_for_parallelism
from lakeloom.functions.columns import column
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.feed import Feed
from lakeloom.sources.json_records import parse_json
from lakeloom.sources.topics import (
    Offsets,
    TopicSource,
    get_starting_offsets,
    next_offsets,
    starting_offsets,
)
from lakeloom.storage.journal import Journal
from lakeloom.storage.table import Table

# The message metadata in a bronze table, in column order.
METADATA_COLUMNS = ("kafka_timestamp", "topic", "partition", "offset")
NEXT_OFFSETS = "next_offsets"


class TopicFeed(Feed):
    """Produces one row per message: metadata columns followed by the payload fields.

    The starting offsets are fixed on the first run. Later runs resume from the stream's checkpoint; if that is
    lost, ingestion resumes from the offsets committed with the table's last batch.
    """

    def __init__(self, spec: IngestSpec, table: Table, topics: TopicSource):
        super().__init__(spec, table)
        self.topics = topics
        self.prefix = spec.setting("metadata_prefix", "")
        self._starts = Journal(table.state / "starting-offsets")

    def stream(self) -> DataFrame:
        origin = F.struct(
            "topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp")
        )
        messages_df = self.topics.messages(self.spark, self.spec, self._start())
        return messages_df.select(origin.alias("origin"), F.col("value").alias("raw"))

    def start_like(self, previous_feed: TopicFeed) -> None:
        """On a rebuild, reuse the offsets that "latest" resolved to when the table was first ingested."""
        if (
            get_starting_offsets(self.spec) == "latest"
            and previous_feed._starts.version()
        ):
            self._starts.append({"offsets": previous_feed._starts.at(1)["offsets"]})

    def own_columns(self) -> dict[str, Column]:
        return {self.prefix + name: F.col("origin")[name] for name in METADATA_COLUMNS}

    def review(self, df: DataFrame, metrics: Mapping[str, Any]) -> dict[str, Any]:
        offsets_df = df.select(
            *(
                column(self.prefix + name).alias(name)
                for name in ("partition", "offset")
            )
        )
        return {NEXT_OFFSETS: {**self._reached(), **next_offsets(offsets_df)}}

    def refuse_clashes(self, payload_schema: StructType) -> None:
        reserved_names = {(self.prefix + name).lower() for name in METADATA_COLUMNS}
        if conflicting_names := [
            name for name in payload_schema.names if name.lower() in reserved_names
        ]:
            raise ColumnNameConflict(conflicting_names)

    def _start(self) -> Offsets:
        latest_entry = self._starts.latest()
        offsets = (
            _parse_partition_offsets(latest_entry["offsets"])
            if latest_entry
            else starting_offsets(self.spark, self.topics, self.spec)
        )
        if not latest_entry or not self.table.checkpoint.exists():
            offsets = {**offsets, **self._reached()}
            self._starts.append({"offsets": offsets})
        return offsets

    def _reached(self) -> Offsets:
        return _parse_partition_offsets(
            self.table.snapshot().properties.get(NEXT_OFFSETS, {})
        )


class JsonTopicFeed(TopicFeed):
    """Parses message values as UTF-8 JSON objects using the spec's ``json_schema``."""

    def __init__(self, spec: IngestSpec, table: Table, topics: TopicSource):
        super().__init__(spec, table, topics)
        self.schema = spec.struct("json_schema")
        self.refuse_clashes(self.schema)

    def decode(
        self, batch_df: DataFrame, materializer: Materializer = keep_nothing
    ) -> DataFrame:
        return parse_json(
            repartition_for_parallelism(batch_df),
            F.try_validate_utf8(F.col("raw").cast("string")),
            self.schema,
        )

    def payloads(self) -> DataFrame:
        """Stream only the payload fields, for jobs that read the topic without a bronze table."""
        # Unlike a plain select, a generator blocks predicate pushdown, which would parse the JSON again.
        return self.decode(self.stream()).select(F.inline(F.array("payload")))


def _parse_partition_offsets(stored_offsets: Mapping[str, int]) -> Offsets:
    return {int(partition): offset for partition, offset in stored_offsets.items()}
