"""Gold tables built from the telemetry."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.frames import create_small_df
from lakeloom.functions.utc import milliseconds_between
from lakeloom.ground_segment.site import METADATA, Site
from lakeloom.layers.gold import build_report, publish, publish_grants, refresh_report
from lakeloom.layers.silver import SilverJob
from lakeloom.operators.aggregate import aggregate
from lakeloom.operators.dedup import latest_per_key
from lakeloom.plans.metadata import Metadata
from lakeloom.storage.layout import rewrite_layout


def gold_fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current readings and faults by fleet and orbit class, with a subtotal per fleet and a grand total."""
    site = Site(spark, data_dir)
    return build_report(
        site.lake, METADATA.report("fleet_health"), _aggregate_craft_health(site)
    ).read()


def gold_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute received volumes for every combination of day, channel and status, for dashboards."""
    site = Site(spark, data_dir)
    return build_report(
        site.lake, METADATA.report("status_volumes"), site.read("sensor_readings")
    ).read()


def approx_distinct_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct crafts and readings per day and overall. Only sketches are shuffled, never the ids."""
    site = Site(spark, data_dir)
    return build_report(
        site.lake, METADATA.report("daily_reach"), site.read("sensor_readings")
    ).read()


def approx_ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily freshness: approximate quantiles and the maximum of the measurement-to-ingestion delay."""
    site = Site(spark, data_dir)
    delay = milliseconds_between(F.col("measured_at"), F.col("ingested_at"))
    delays = site.read("sensor_readings").withColumn("delay_ms", delay)
    return build_report(site.lake, METADATA.report("daily_freshness"), delays).read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily per-craft report after each load, including late rows and corrections."""
    site = Site(spark, data_dir)
    job = SilverJob(
        site.lake,
        METADATA.contract("readings").with_options(replace="if_ranked_higher"),
    )
    report = METADATA.report("craft_days")
    for load in site.loads("sensor_readings"):
        refresh_report(site.lake, report, [job.load(load.rows, load.run_time).change])
    gold_table = site.lake.table(report.table)
    return gold_table.read_as(
        "craft_id bigint, day date, readings bigint, valued bigint, last_ingested_at timestamp_ntz"
    )


def gold_layout_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the appended readings partitioned by day and sorted by craft, and summarize each day's rows and files."""
    site = Site(spark, data_dir)
    table = site.lake.table("gold.telemetry.readings")
    for load_df in [load.rows for load in site.loads("sensor_readings")] or [
        site.read("sensor_readings")
    ]:
        table.append(load_df)
    rewritten = rewrite_layout(
        table,
        partition_by={"day": F.col("measured_at").cast("date")},
        sort_by=["craft_id"],
    )
    df = table.read().withColumn(
        "opens_file", F.expr("_metadata.row_index = 0" if rewritten.rows else "false")
    )
    return df.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("reading_id").alias("readings"),
        F.min("craft_id").alias("min_craft_id"),
        F.max("craft_id").alias("max_craft_id"),
        F.coalesce(F.sum(F.length("note")), F.lit(0)).alias("note_chars"),
        F.count_if("opens_file").alias("file_count"),
    )


def gold_governed_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish craft health to each consumer listed in the contracts of both source tables, restricted by its grant.

    Returns the published rows, labeled with their consumer and table. A consumer must be listed in the
    contracts and also have a grant; otherwise nothing is published to it.
    """
    site = Site(spark, data_dir)
    report = METADATA.report("craft_health")
    publish(site.lake, report.table, _aggregate_craft_health(site), report.description)
    metadata = Metadata.from_table(site.read("metadata_files"))
    consumers = metadata.consumers_of(
        "bronze.dbo.sensor_readings"
    ) & metadata.consumers_of("bronze.dbo.spacecraft")
    grants = [grant for grant in METADATA.grants() if grant.consumer in consumers]
    views = [
        table.read().select(
            F.lit(grant.consumer).alias("consumer"),
            F.lit(table.name).alias("published_table"),
            "*",
        )
        for grant, table in publish_grants(site.lake, grants)
    ]
    empty_df = create_small_df(spark, [], "consumer string, published_table string")
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        views,
        empty_df,
    )


def _aggregate_craft_health(site: Site) -> DataFrame:
    """Count current readings and faults per craft and join spacecraft details. Aggregating first avoids join skew."""
    readings = site.read("sensor_readings").select(
        "reading_id", "ingested_at", "craft_id", "status"
    )
    latest_df = latest_per_key(
        readings, ["reading_id"], ["ingested_at", "craft_id", "status"]
    )
    return aggregate(latest_df, METADATA.report("craft_health")).join(
        site.read("spacecraft"), "craft_id", "left"
    )
