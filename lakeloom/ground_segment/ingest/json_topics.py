"""Ingestion jobs for Kafka topics with JSON messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.errors import ColumnNameConflict
from lakeloom.ground_segment.drills import run_with_crash_recovery
from lakeloom.ground_segment.site import METADATA, Site
from lakeloom.layers.bronze import BronzeIngest
from lakeloom.sources.environment import Sources
from lakeloom.sources.messages import METADATA_COLUMNS
from lakeloom.sources.replay import (
    AFTERWARDS,
    HISTORY,
    replay_split_at_timestamp,
    replay_by_offset,
)
from lakeloom.sources.topics import TopicArchive

log = logging.getLogger(__name__)

INITIAL_START_TIME = "2025-12-15 00:00:00"


def bronze_kafka_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status topic into bronze, one row per message with Kafka metadata and the declared payload fields."""
    site = Site(spark, data_dir)
    bronze_df = site.ingest(
        METADATA.spec("status"), site.sources(), runs=2
    ).table.read()
    return bronze_df.select(
        *METADATA_COLUMNS,
        "id",
        "craft",
        "mode",
        "battery",
        "power.volts",
        "power.amps",
        "sent_at",
    )


def bronze_kafka_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the status topic in batches across a failure and restart, and count the bronze rows per partition.

    Every run after the first requests the latest offsets, but the checkpoint takes precedence.
    """
    site = Site(spark, data_dir)
    spec = METADATA.spec("status")
    deliveries = replay_by_offset(site.topic("json_messages", spec), deliveries=3)
    sources = Sources(topics=TopicArchive(str(deliveries.landing)))
    table = site.lake.table(spec.target)

    def build_ingest() -> BronzeIngest:
        starting_offsets = "latest" if table.exists() else "earliest"
        return BronzeIngest(
            site.lake,
            spec.with_settings(kafka_starting_offsets=starting_offsets),
            sources,
        )

    run_with_crash_recovery(
        deliveries, lambda after_batch: build_ingest().run(after_batch)
    )
    by_partition = table.read_as("partition int, offset bigint, id string").groupBy(
        "partition"
    )
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count("id").alias("rows_with_id"),
    )


def bronze_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover fields omitted from the original status spec by updating the spec and running a full refresh.

    An incremental run would resume from the checkpointed offsets and never populate those fields for earlier messages.
    """
    site = Site(spark, data_dir)
    spec = METADATA.spec("status")
    site.ingest(
        spec.with_settings(json_schema="id string, craft string"), site.sources()
    )
    bronze_df = BronzeIngest(site.lake, spec, site.sources()).refresh().read()
    return bronze_df.select(
        "partition", "offset", "id", "craft", "battery", "power.volts"
    )


def kafka_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the status topic from the latest offsets as of mid-December, skipping all earlier messages."""
    site = Site(spark, data_dir)
    spec = METADATA.spec("status").with_settings(kafka_starting_offsets=None)
    deliveries = replay_split_at_timestamp(
        site.topic("json_messages", spec), INITIAL_START_TIME
    )
    sources = Sources(topics=TopicArchive(str(deliveries.landing)))
    deliveries.land(HISTORY)
    site.ingest(spec, sources)
    deliveries.land(AFTERWARDS)
    return (
        site.ingest(spec, sources).table.read().select(*METADATA_COLUMNS, "id", "craft")
    )


def kafka_payload_name_clash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest commands, prefixing metadata columns to avoid conflicts with the payload's ``topic`` and ``offset``."""
    site = Site(spark, data_dir)
    spec = METADATA.spec("commands")
    try:
        ingest = site.ingest(spec, site.sources())
    except ColumnNameConflict as conflict:
        log.info("%s", conflict)
        ingest = site.ingest(
            spec.with_settings(metadata_prefix="meta_"), site.sources()
        )
    return ingest.table.read().select(
        *(f"meta_{name}" for name in METADATA_COLUMNS),
        *("id", "craft", "topic", "offset"),
        F.try_element_at("args", F.lit("axis")).alias("axis"),
        F.array_join("actions", ",").alias("actions"),
    )


def kafka_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest status messages that match the declared schema, and return the quarantined ones with their raw bytes."""
    site = Site(spark, data_dir)
    spec = METADATA.spec("status").with_settings(on_malformed="quarantine")
    quarantined_df = site.ingest(spec, site.sources(), runs=2).quarantine.read()
    return quarantined_df.select(
        "partition",
        "offset",
        "kafka_timestamp",
        "reason",
        F.hex("raw").alias("value_hex"),
    )
