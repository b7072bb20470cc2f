"""Lakehouse operations: catalog table access, feed onboarding and quarantine reprocessing."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.frames import collect_bounded, create_small_df
from lakeloom.ground_segment.site import METADATA, RUN_TIME, Site
from lakeloom.layers.bronze import BronzeIngest
from lakeloom.layers.gold import build_report
from lakeloom.layers.quarantine import ValidatingLoader
from lakeloom.layers.silver import SilverJob
from lakeloom.plans.metadata import Metadata
from lakeloom.plans.onboarding import NewFeed, add_feed
from lakeloom.session import scratch_folder
from lakeloom.sources.replay import Replay
from lakeloom.storage.lakehouse import WATERMARKS_TABLE, Lakehouse

REGISTER_COMPLETE_FROM = "2025-12-15"


def catalog_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two batches of readings into catalog tables, then build a per-craft report using only the table names.

    All layers run after each batch, and once more without new data.
    """
    readings = Site(spark, data_dir).read("sensor_readings")
    name_template = f"ground_{uuid.uuid4().hex[:12]}_{{catalog}}_{{schema}}.{{table}}"
    lake = Lakehouse(spark, scratch_folder(spark, "lakehouse"), name_template).set_up()
    replay = Replay(readings, F.when(F.col("load_no") <= 2, 1).otherwise(2))
    spec = METADATA.spec("live_sensor_readings").triggered()
    spec = spec.with_settings(
        source_path=str(replay.landing), description="Raw sensor readings"
    )
    job = SilverJob(lake, METADATA.contract("reading_crafts"), spec.target)
    report = METADATA.report("craft_freshness")
    for batch_no in (1, 2, 3):
        replay.land(batch_no)
        BronzeIngest(lake, spec).run()
        job.run(run_time=RUN_TIME)
        build_report(lake, report)
    return _build_report_from_catalog(
        spark,
        *map(
            lake.catalog_name,
            (spec.target, job.table.name, report.table, WATERMARKS_TABLE),
        ),
    )


def _build_report_from_catalog(
    spark: SparkSession, bronze: str, silver: str, gold: str, watermarks: str
) -> DataFrame:
    """Build a per-craft report from four catalog table names, independent of the jobs and their storage paths."""
    layer_dfs = [
        spark.read.table(bronze).selectExpr("craft_id", "1 AS in_bronze"),
        spark.read.table(silver).selectExpr("craft_id", "1 AS in_silver"),
        spark.read.table(gold).select("craft_id", "last_ingested_at"),
    ]
    combined_df = (
        layer_dfs[0].unionByName(layer_dfs[1], True).unionByName(layer_dfs[2], True)
    )
    per_craft_df = combined_df.groupBy("craft_id").agg(
        F.count("in_bronze").alias("bronze_rows"),
        F.count("in_silver").alias("silver_rows"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    watermark = (
        spark.read.table(watermarks)
        .select(F.col("watermark_value").cast("timestamp_ntz"))
        .scalar()
    )
    return per_craft_df.withColumns(
        {
            "mark": watermark,
            "bronze_comment": F.lit(spark.catalog.getTable(bronze).description),
        }
    )


def onboard_feed_by_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard the notice feed through metadata alone and run its ingest and silver job. Onboarding is idempotent."""
    site = Site(spark, data_dir)
    site.lake.control.adopt(site.read("load_marks"))
    metadata_table = site.attach("metadata_files", "silver.control.metadata_files")
    schema_hints = "_id string, craft string, severity string, issued_at string, outage struct<minutes: string>"
    settings = {"row_tag": "notice", "schema_hints": schema_hints}
    contract = replace(METADATA.contract("notices"), contract_id="")
    feed = NewFeed("raw/", "xml", "Notices to operators", contract, settings)
    for _ in range(2):
        files = dict(
            collect_bounded(
                metadata_table.read().select("file_path", "content"), "metadata files"
            )
        )
        watermarked_ids = [
            row.contract_id
            for row in collect_bounded(site.lake.control.read(), "marks")
        ]
        if (updated_files := add_feed(files, feed, watermarked_ids)) != files:
            metadata_table.overwrite(
                create_small_df(
                    spark, updated_files.items(), "file_path string, content string"
                ).coalesce(1)
            )
        metadata = Metadata.from_table(metadata_table.read())
        site.ingest(metadata.spec(feed.spec_name), site.sources("notice_files"))
        job_config = next(job for job in metadata.jobs() if job.name == feed.job_name)
        tables = job_config.source_table, job_config.destination_table
        job = SilverJob(site.lake, metadata.contract(job_config.contract_id), *tables)
        job.run(run_time=RUN_TIME)
    schema = "notice_id bigint, craft string, severity string, issued_at timestamp_ntz, outage_minutes bigint"
    return job.table.read_as(schema).withColumn(
        "contract_id", F.lit(job_config.contract_id)
    )


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings whose craft is missing from a stale lookup table, then reprocess against the full table.

    Returns the final silver table and the rows still in quarantine. Reprocessing a second time changes neither.
    """
    site = Site(spark, data_dir)
    job = SilverJob(site.lake, METADATA.contract("registered_readings"))
    rules = METADATA.rules("registered_readings")
    spacecraft = site.read("spacecraft")
    stale_spacecraft = spacecraft.filter(
        F.col("updated_at") < F.lit(REGISTER_COMPLETE_FROM).cast("timestamp_ntz")
    )
    for load in site.loads("sensor_readings"):
        ValidatingLoader(job, rules, lambda name: stale_spacecraft).load(
            load.rows, load.run_time, {"load_no": load.number}
        )
    loader = ValidatingLoader(job, rules, site.read)
    for _ in range(2):
        loader.reprocess(RUN_TIME)
    id_fields = "reading_id bigint, craft_id bigint"
    time_field = "ingested_at timestamp_ntz"
    silver_df = job.table.read_as(
        f"{id_fields}, value double, {time_field}, released boolean"
    )
    quarantined_df = loader.quarantine.read_as(
        f"{id_fields}, measure struct<value: double>, {time_field}"
    )
    return silver_df.selectExpr("'silver' AS place", "*").union(
        quarantined_df.selectExpr(
            "'quarantine'",
            "reading_id",
            "craft_id",
            "measure.value",
            "ingested_at",
            "false",
        )
    )
