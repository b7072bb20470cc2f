"""Audits of the ground segment's feeds: key conflicts, missed rows, layer reconciliation and offset gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from lakeloom.ground_segment.site import METADATA, POSITIONS_CONTRACT_ID, Site
from lakeloom.operators.audit import (
    find_key_conflicts,
    find_cleaned_key_collisions,
    reconcile,
    find_rows_missed_by_watermark,
)
from lakeloom.operators.dedup import latest_per_key
from lakeloom.operators.projection import project
from lakeloom.operators.sequence import gaps


def audit_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose latest rows tie on ``ingested_at`` but conflict, making deduplication ambiguous."""
    readings = (
        Site(spark, data_dir)
        .read("sensor_readings")
        .withColumn("value", F.col("measure.value"))
    )
    return find_key_conflicts(
        readings,
        ["reading_id"],
        "ingested_at",
        ["craft_id", "channel", "value", "status"],
    )


def audit_keys_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (craft, channel) keys that are distinct in the source but collide once the channel is normalized."""
    readings = Site(spark, data_dir).read("sensor_readings")
    return find_cleaned_key_collisions(
        readings, ["craft_id"], "channel", F.trim(F.lower("channel"))
    )


def audit_missed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings that a strict watermark on ``ingested_at`` skips permanently, with the reason for each."""
    readings = (
        Site(spark, data_dir)
        .read("sensor_readings")
        .select("reading_id", "load_no", "ingested_at")
    )
    return find_rows_missed_by_watermark(
        readings, ["reading_id"], "ingested_at", "load_no"
    )


def audit_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored position table against the latest poll per key, up to the table's watermark."""
    site = Site(spark, data_dir)
    contract = METADATA.contract(POSITIONS_CONTRACT_ID)
    site.lake.control.adopt(
        site.read("load_marks").filter(F.col("contract_id") == POSITIONS_CONTRACT_ID)
    )
    watermark = site.lake.control.get(POSITIONS_CONTRACT_ID)
    polls = (
        project(site.read("position_polls"), contract)
        .drop("message")
        .filter("ingested_at IS NOT NULL")
    )
    if watermark and watermark.watermark_value is not None:
        polls = polls.filter(
            F.col("ingested_at") <= watermark.as_type(TimestampNTZType())
        )
    expected_df = latest_per_key(
        polls, contract.keys, ["ingested_at", "latitude", "longitude"]
    )
    return reconcile(
        expected_df,
        site.read("stored_positions"),
        contract.keys,
        "ingested_at",
        ["latitude", "longitude"],
    )


def audit_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges within each partition of each archived topic."""
    site = Site(spark, data_dir)
    json_offsets, avro_offsets = (
        site.read(source).select(
            F.lit(source).alias("source"), "topic", "partition", "offset"
        )
        for source in ("json_messages", "avro_messages")
    )
    offset_gaps = gaps(
        json_offsets.union(avro_offsets),
        "offset",
        within=["source", "topic", "partition"],
    )
    return offset_gaps.withColumnRenamed("missing", "missing_offsets")
