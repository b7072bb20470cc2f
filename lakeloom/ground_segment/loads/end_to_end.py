"""End-to-end pipelines from landed files or Kafka topics through bronze to silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.ground_segment.loads.runs import POSITION_COLUMNS
from lakeloom.ground_segment.site import METADATA, POSITIONS_CONTRACT_ID, RUN_TIME, Site
from lakeloom.layers.gold import build_report
from lakeloom.layers.silver import SilverJob
from lakeloom.plans.contract import ORIGIN_COLUMNS


def json_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the position files into a cleaned silver table, deduplicated by key. Both stages are idempotent."""
    site = Site(spark, data_dir)
    spec = METADATA.spec("positions")
    job = SilverJob(
        site.lake, METADATA.contract(POSITIONS_CONTRACT_ID), source_table=spec.target
    )
    for _ in range(2):
        site.ingest(spec, site.sources("position_files"))
        job.run(run_time=RUN_TIME)
    return job.table.read_as(f"{POSITION_COLUMNS}, write_date string")


def csv_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headerless station logs into a typed silver table with the latest row for each contact."""
    site = Site(spark, data_dir)
    site.ingest(METADATA.spec("contacts"), site.sources("contact_files"))
    job = SilverJob(site.lake, METADATA.contract("contacts"))
    job.run(run_time=RUN_TIME)
    return job.table.read_as(
        "contact_id bigint, station string, frames bigint, megabytes double, logged_at timestamp_ntz"
    )


def kafka_json_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the status topic into a silver table with the latest status sent by each spacecraft."""
    site = Site(spark, data_dir)
    site.ingest(METADATA.spec("status"), site.sources())
    job = SilverJob(site.lake, METADATA.contract("craft_status"))
    job.run(run_time=RUN_TIME)
    return job.table.read_as(
        "craft string, mode string, battery double, volts double, sent_at timestamp_ntz, "
        "kafka_timestamp timestamp_ntz, partition int, offset bigint"
    )


def kafka_avro_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Avro topic of orbit fixes into a silver table with the latest fix per spacecraft and epoch."""
    site = Site(spark, data_dir)
    site.ingest(METADATA.spec("fixes"), site.sources(avro=True))
    job = SilverJob(site.lake, METADATA.contract("orbit_fixes"))
    job.run(run_time=RUN_TIME)
    return job.table.read_as(
        "craft string, epoch bigint, altitude_km double, revolution int, source string, quality string, "
        "kafka_timestamp timestamp_ntz"
    )


def file_origin_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the position files into silver with per-row lineage: source file, contract, run and version count."""
    site = Site(spark, data_dir)
    spec = METADATA.spec("positions").with_settings(keep_origin=True)
    site.ingest(spec, site.sources("position_files"))
    lineage_contract = METADATA.contract(POSITIONS_CONTRACT_ID).with_columns(
        *ORIGIN_COLUMNS
    )
    contract = lineage_contract.with_options(
        tie_breakers="source_file", null_keys="drop", versions_column="versions"
    )
    job = SilverJob(site.lake, contract, source_table=spec.target)
    job.run(run_time=RUN_TIME, stamps={"contract_id": contract.contract_id})
    return job.table.read_as(
        "timestamp bigint, ingested_at timestamp_ntz, source_file string, landed_at timestamp_ntz, "
        "file_bytes bigint, versions bigint, contract_id string, write_date string"
    )


def parquet_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load telemetry into bronze, the latest readings into silver, and a daily per-channel report into gold.

    The pipeline runs twice. The second run finds no new data, so no stage writes anything.
    """
    site = Site(spark, data_dir)
    job = SilverJob(site.lake, METADATA.contract("readings"))
    report = METADATA.report("daily_channels")
    for _ in range(2):
        site.ingest(METADATA.spec("sensor_readings"), site.sources())
        if job.run(run_time=RUN_TIME).table_rows:
            build_report(site.lake, report)
    return site.lake.table(report.table).read_as(
        "day date, channel string, readings bigint, crafts bigint, "
        "min_value double, max_value double, mean_value double"
    )
