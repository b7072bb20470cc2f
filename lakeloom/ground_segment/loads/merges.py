"""Upsert jobs: composite keys, conditional updates, schema evolution and multiple feeds."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.errors import SchemaConflict
from lakeloom.ground_segment.loads.runs import build_stored_positions_job
from lakeloom.ground_segment.site import METADATA, RUN_TIME, Site
from lakeloom.layers.bronze import BronzeIngest
from lakeloom.layers.silver import SilverJob
from lakeloom.operators.dedup import latest_per_key
from lakeloom.plans.contract import ColumnMapping
from lakeloom.plans.settings import parse_name_list
from lakeloom.session import run_concurrently

log = logging.getLogger(__name__)

FEEDS = ("positions_a", "positions_b")


def latest_per_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently shipped row for each order line, breaking ties deterministically."""
    keys = parse_name_list("l_orderkey, l_linenumber")
    order_by = ["l_shipdate", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice"]
    return latest_per_key(
        Site(spark, data_dir).read("lineitem").select(*keys, *order_by), keys, order_by
    )


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of readings by spacecraft and channel. Null keys never match, so those rows are inserted."""
    site = Site(spark, data_dir)
    job = SilverJob(site.lake, METADATA.contract("channel_state"))
    for load in site.loads("sensor_readings"):
        job.load(load.rows, load.run_time)
    return job.table.read_as(
        "craft_id bigint, channel string, reading_id bigint, value double, measured_at timestamp_ntz, load_no int"
    )


def merge_only_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all polls into the position table, updating only from newer rows and quarantining rows with null keys."""
    job = build_stored_positions_job(
        Site(spark, data_dir), replace="if_newer", null_keys="quarantine"
    )
    job.run(run_time=RUN_TIME)
    return job.table.read().drop("message")


def merge_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue loading readings after adding two contract columns, which stay null for rows that are not rewritten.

    In between, a contract that changes an existing column's type is rejected, leaving the table unchanged.
    """
    site = Site(spark, data_dir)
    readings_df = site.read("sensor_readings")
    initial_df = readings_df.filter("load_no <= 2")
    incremental_df = readings_df.filter("load_no > 2")
    contract = METADATA.contract("reading_values")
    SilverJob(site.lake, contract).load(initial_df, datetime(2025, 12, 15, 0, 45, 1))

    incompatible_job = SilverJob(
        site.lake,
        contract.with_columns(ColumnMapping("measure.value", "value", "string")),
    )
    try:
        incompatible_job.check(incremental_df)
    except SchemaConflict as conflict:
        log.info("%s", conflict)

    added_columns = ColumnMapping("craft_id", "craft_id", "bigint"), ColumnMapping(
        "measure.unit", "unit", "string"
    )
    evolved_job = SilverJob(site.lake, contract.with_columns(*added_columns))
    evolved_job.load(incremental_df, datetime(2025, 12, 29, 0, 45, 1))
    return evolved_job.table.read_as(
        "reading_id bigint, value double, ingested_at timestamp_ntz, craft_id bigint, unit string, write_date string"
    )


def merge_two_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both poller feeds into one silver table. Each feed has its own bronze table, contract and watermark."""
    site = Site(spark, data_dir)
    lake = site.lake
    sources = site.sources("position_files")

    def ingest_feed(feed: str) -> DataFrame:
        spec = METADATA.spec("positions").with_settings(
            source_path=f"raw/{feed}/", target_table=feed, keep_origin=True
        )
        return BronzeIngest(lake, spec, sources).run().read()

    jobs = [SilverJob(lake, METADATA.contract(feed)) for feed in FEEDS]
    bronze_dfs = run_concurrently(ingest_feed, FEEDS)
    for load in site.loads("position_files"):
        for feed, job, bronze_df in zip(FEEDS, jobs, bronze_dfs):
            job.run(
                bronze_df.filter(F.col("_origin.load_no") <= load.number),
                load.run_time,
                stamps={"feed": feed},
            )
    return jobs[0].table.read_as(
        "timestamp bigint, latitude double, ingested_at timestamp_ntz, feed string"
    )
