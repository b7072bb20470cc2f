"""Telemetry quality checks: declared rules, learned ranges, referential integrity and column profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.ground_segment.site import METADATA, Site
from lakeloom.layers.gold import publish
from lakeloom.operators.lookup import lookup_join
from lakeloom.operators.profile import profile
from lakeloom.operators.ranges import check_ranges, learn_ranges
from lakeloom.operators.rules import count_failures

LAST_TRAINING_LOAD = 2


def validate_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that fail each validation rule in each load."""
    site = Site(spark, data_dir)
    counts = count_failures(
        site.read("sensor_readings"),
        METADATA.rules("delivered_readings"),
        by=["load_no"],
    )
    return publish(
        site.lake,
        "gold.quality.rule_counts",
        counts,
        "Broken rules per delivery of readings",
    ).read()


def validate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings whose ``craft_id`` is null or missing from the spacecraft table."""
    site = Site(spark, data_dir)
    craft_ids = site.read("spacecraft").select("craft_id")
    orphans = lookup_join(
        site.read("sensor_readings"), craft_ids, ["craft_id"], "left_anti"
    )
    problem = F.when(F.col("craft_id").isNull(), "no_craft").otherwise("unknown_craft")
    return orphans.groupBy("craft_id", problem.alias("problem")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("reading_id").alias("readings"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def learned_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each channel's normal range from the training loads, and quarantine later readings outside it.

    Returns the saved ranges, with the number of readings checked and flagged for each.
    """
    site = Site(spark, data_dir)
    channel = F.lower(F.trim("channel")).alias("channel")
    readings = site.read("sensor_readings").select(
        "reading_id", channel, "measure.value", "measured_at", "load_no"
    )
    valid_df = readings.filter(
        "channel IS NOT NULL AND abs(value) < double('Infinity')"
    )
    is_training = F.col("load_no") <= LAST_TRAINING_LOAD

    learned_ranges = learn_ranges(valid_df.filter(is_training), ["channel"], "value")
    ranges = publish(
        site.lake,
        "gold.quality.channel_ranges",
        learned_ranges,
        "Normal values of each channel",
    ).read()
    checked_df = check_ranges(
        valid_df.filter(~is_training), ranges, ["channel"], "value"
    )
    site.lake.table("bronze.dbo.readings_out_of_range").append(
        checked_df.filter("out_of_range").drop("out_of_range")
    )

    agg_exprs = F.count("*").alias("checked_rows"), F.count_if("out_of_range").alias(
        "flagged_rows"
    )
    summary_df = ranges.join(
        checked_df.groupBy("channel").agg(*agg_exprs), "channel", "left"
    )
    return summary_df.fillna(0, ["checked_rows", "flagged_rows"])


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each load of readings: nulls, distinct values, padding and lengths per column."""
    column_paths = [
        *("reading_id", "craft_id", "channel", "measure.value", "measure.unit"),
        *("status", "note", "measured_at", "ingested_at"),
    ]
    return profile(
        Site(spark, data_dir).read("sensor_readings"), column_paths, by=["load_no"]
    )
