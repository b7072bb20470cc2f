"""Streaming jobs for the telemetry and the status topic. All but the continuous ingest are stopped and restarted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.ground_segment.drills import run_with_crash_recovery
from lakeloom.ground_segment.site import METADATA, RUN_TIME, Site
from lakeloom.layers.bronze import BronzeIngest
from lakeloom.layers.silver import SilverJob
from lakeloom.sources.environment import Sources
from lakeloom.sources.messages import JsonTopicFeed
from lakeloom.sources.replay import Replay, replay_by_offset
from lakeloom.sources.topics import TopicArchive
from lakeloom.streaming.batches import AfterBatch, Trigger
from lakeloom.streaming.deduplication import append_distinct
from lakeloom.streaming.reports import upsert_report_stream
from lakeloom.streaming.upserts import upsert_stream
from lakeloom.streaming.validation import validate_stream


def stream_continuous_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a continuous ingest until all telemetry is processed, then summarize the bronze table per load."""
    site = Site(spark, data_dir)
    replay = _replay_readings(site)
    spec = METADATA.spec("live_sensor_readings").with_settings(
        source_path=str(replay.landing)
    )
    ingest = BronzeIngest(site.lake, spec, Sources()).start()
    try:
        for _ in replay:
            ingest.drain()
    finally:
        ingest.stop()
    by_load = ingest.table.read_as(
        "load_no int, reading_id bigint, ingested_at timestamp_ntz"
    ).groupBy("load_no")
    return by_load.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("reading_id").alias("readings"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch by contract, keeping the latest reading per craft and channel with no lateness limit."""
    site = Site(spark, data_dir)
    replay = _replay_readings(
        site,
        "reading_id",
        "craft_id",
        "channel",
        "measure",
        "measured_at",
        "ingested_at",
    )
    job = SilverJob(site.lake, METADATA.contract("live_channel_state"))

    def run_stream(after_batch: AfterBatch | None) -> None:
        upsert_stream(
            replay.stream(), job, Trigger(after_batch=after_batch), RUN_TIME
        ).wait()

    run_with_crash_recovery(replay, run_stream)
    return job.table.read_as(
        "craft_id bigint, channel string, reading_id bigint, value double, "
        "measured_at timestamp_ntz, ingested_at timestamp_ntz"
    )


def stream_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed readings to a valid or quarantine table, and return quarantined rows with all failed rules."""
    site = Site(spark, data_dir)
    replay = _replay_readings(site)
    rules = METADATA.rules("streamed_readings")
    table = site.lake.table("bronze.dbo.valid_readings")
    quarantine = site.lake.table("bronze.dbo.invalid_readings")

    def run_stream(after_batch: AfterBatch | None) -> None:
        trigger = Trigger(after_batch=after_batch)
        validate_stream(
            replay.stream(), rules, table, quarantine, site.read, trigger
        ).wait()

    run_with_crash_recovery(replay, run_stream)
    invalid_df = quarantine.read_as(
        "reading_id bigint, craft_id bigint, measure struct<value: double, unit: string>, "
        "measured_at timestamp_ntz, ingested_at timestamp_ntz, reasons array<string>"
    )
    reasons = F.array_join("reasons", ",").alias("reasons")
    return invalid_df.select(
        "reading_id", "craft_id", "measure.value", "measured_at", "ingested_at", reasons
    )


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each status event once, deduplicating producer retries across micro-batches and restarts."""
    site = Site(spark, data_dir)
    spec = METADATA.spec("status")
    table = site.lake.table("silver.ops.status_events")
    replay = replay_by_offset(site.topic("json_messages", spec), deliveries=3)
    feed = JsonTopicFeed(spec, table, TopicArchive(str(replay.landing)))

    def run_stream(after_batch: AfterBatch | None) -> None:
        events = (
            feed.payloads()
            .filter("id IS NOT NULL")
            .select("id", "craft", "mode", "battery", "sent_at")
        )
        append_distinct(events, table, Trigger(after_batch=after_batch)).wait()

    run_with_crash_recovery(replay, run_stream)
    return table.read_as(
        "id string, craft string, mode string, battery double, sent_at string"
    )


def stream_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly per-channel report from the stream of readings, with no lateness limit."""
    site = Site(spark, data_dir)
    replay = _replay_readings(site, "measured_at", "channel", "measure")
    report = METADATA.report("hourly_channels")
    table = site.lake.table(report.table)

    def run_stream(after_batch: AfterBatch | None) -> None:
        upsert_report_stream(
            replay.stream(), report, table, Trigger(after_batch=after_batch)
        ).wait()

    run_with_crash_recovery(replay, run_stream)
    return table.read_as(
        "hour_start timestamp_ntz, channel string, row_count bigint, "
        "min_value double, max_value double, mean_value double"
    )


def _replay_readings(site: Site, *columns: str) -> Replay:
    """Build a replay of the readings by load, optionally limited to ``columns`` and ``load_no``."""
    readings = site.read("sensor_readings")
    return Replay(
        readings.select(*columns, "load_no") if columns else readings, F.col("load_no")
    )
