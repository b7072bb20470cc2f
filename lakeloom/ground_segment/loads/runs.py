"""Silver job runs: initial load, incremental load, rerun, failure recovery, backfill and catch-up."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.errors import UnconvertibleValues
from lakeloom.frames import create_small_df
from lakeloom.ground_segment.drills import InjectedFailure, inject_failure_after
from lakeloom.ground_segment.site import METADATA, POSITIONS_CONTRACT_ID, RUN_TIME, Site
from lakeloom.layers.silver import SilverJob
from lakeloom.layers.silver_jobs import run_jobs
from lakeloom.plans.contract import ColumnMapping
from lakeloom.plans.metadata import Metadata

POSITION_COLUMNS = "timestamp bigint, latitude double, longitude double, message string, ingested_at timestamp_ntz"
SOURCE_TABLES = ("position_polls", "sensor_readings", "spacecraft")


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the silver position table from all polls: cast, deduplicate by timestamp, clean and set the watermark."""
    site = Site(spark, data_dir)
    job = SilverJob(
        site.lake,
        METADATA.contract(POSITIONS_CONTRACT_ID),
        site.attach("position_polls").name,
        "silver.dbo.positions",
    )
    job.run(run_time=RUN_TIME)
    return job.table.read_as(f"{POSITION_COLUMNS}, write_date string")


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly upsert of polls past the stored watermark into the position table. A second run is a no-op."""
    site = Site(spark, data_dir)
    site.lake.control.adopt(site.read("load_marks"))
    job = build_stored_positions_job(site)
    job.run(run_time=RUN_TIME)
    job.run(run_time=RUN_TIME)
    return job.table.read()


def silver_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the nightly run's action and changed columns per position, without updating the table or watermark."""
    site = Site(spark, data_dir)
    site.lake.control.adopt(site.read("load_marks"))
    return (
        build_stored_positions_job(site)
        .preview()
        .withColumn("changed_columns", F.array_join("changed_columns", ","))
    )


def silver_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all polls into the position table after its watermark is lost, keeping unmatched target rows."""
    job = build_stored_positions_job(Site(spark, data_dir))
    job.run(run_time=RUN_TIME)
    return job.table.read()


def silver_backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the second quarter to recover skipped polls, leaving newer target rows and the watermark unchanged."""
    site = Site(spark, data_dir)
    site.lake.control.adopt(site.read("load_marks"))
    job = build_stored_positions_job(site, replace="unless_older", null_keys="drop")
    job.backfill("2025-04-01", "2025-07-01", run_time=RUN_TIME + timedelta(days=1))
    return job.table.read().drop("message")


def silver_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch of polls to bronze and run the silver job. ``run_no`` records which run last wrote a row."""
    site = Site(spark, data_dir)
    job = SilverJob(site.lake, METADATA.contract(POSITIONS_CONTRACT_ID))
    for load in site.loads("position_polls"):
        site.lake.table(job.source_table).append(load.rows)
        job.run(run_time=load.run_time, stamps={"run_no": load.number})
    return job.table.read_as(f"{POSITION_COLUMNS}, run_no int")


def silver_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings nightly, recovering from two injected failures with no effect on the final table.

    The second run fails between the merge and the watermark update, and the third with files staged but uncommitted.
    """
    site = Site(spark, data_dir)
    contract = METADATA.contract("reading_values").with_columns(
        ColumnMapping("craft_id", "craft_id", "bigint")
    )
    failure_steps = {2: "merged", 3: "staged"}
    for run_number, load in enumerate(site.loads("sensor_readings"), start=1):
        if run_number in failure_steps:
            with suppress(InjectedFailure):
                SilverJob(
                    site.lake,
                    contract,
                    on_step=inject_failure_after(failure_steps[run_number]),
                ).run(load.arrived, load.run_time)
        SilverJob(site.lake, contract).run(load.arrived, load.run_time)
    table = site.lake.table(contract.destination_table)
    return table.read_as(
        "reading_id bigint, craft_id bigint, value double, ingested_at timestamp_ntz"
    )


def silver_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch of readings, run once more, and return the row counts and watermarks for each run."""
    site = Site(spark, data_dir)
    job = SilverJob(site.lake, METADATA.contract("reading_values"))
    runs = [
        job.run(load.arrived, load.run_time) for load in site.loads("sensor_readings")
    ]
    runs.append(
        job.run(site.read("sensor_readings"), RUN_TIME + timedelta(days=len(runs)))
    )
    rows = [
        (
            run_number,
            run.status,
            run.rows_read,
            run.inserted,
            run.updated,
            run.table_rows,
            run.mark_before,
            run.mark_after,
        )
        for run_number, run in enumerate(runs, start=1)
    ]
    counts_schema = (
        "rows_read bigint, inserted bigint, updated bigint, table_rows bigint"
    )
    run_log_df = create_small_df(
        spark,
        rows,
        f"run_no int, status string, {counts_schema}, mark_before string, mark_after string",
    )
    return _cast_to_timestamps(run_log_df, "mark_before", "mark_after")


def silver_catch_up_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog of readings in one-week batches, committing each, and return one log row per batch."""
    site = Site(spark, data_dir)
    job = SilverJob(site.lake, METADATA.contract("reading_values"))
    batches = job.catch_up(timedelta(days=7), site.read("sensor_readings"), RUN_TIME)
    rows = [
        (batch_number, first_ingested_at, run.mark_after, run.rows_read, run.table_rows)
        for batch_number, (first_ingested_at, run) in enumerate(batches, start=1)
    ]
    schema = "round_no int, first_ingested_at string, mark_after string, rows_read bigint, table_rows bigint"
    return _cast_to_timestamps(
        create_small_df(spark, rows, schema), "first_ingested_at", "mark_after"
    )


def contract_strict_cast_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch of polls with strict casts, where one invalid value fails the batch, and report the outcomes."""
    site = Site(spark, data_dir)
    job = SilverJob(
        site.lake,
        METADATA.contract(POSITIONS_CONTRACT_ID).with_options(
            on_cast_error="fail", null_keys="drop"
        ),
    )
    rows = []
    for load in site.loads("position_polls"):
        try:
            outcome = "loaded", job.load(load.rows, load.run_time).rows_read, 0
        except UnconvertibleValues as error:
            outcome = "failed", error.rows_read, error.bad_rows
        rows.append((load.number, *outcome, job.table.snapshot().rows))
    return create_small_df(
        spark,
        rows,
        "load_no int, status string, input_rows bigint, bad_rows bigint, table_rows bigint",
    )


def silver_run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job in the metadata files using its contract and stored watermark, and report each outcome."""
    site = Site(spark, data_dir)
    metadata = Metadata.from_table(site.read("metadata_files"))
    site.lake.control.adopt(site.read("load_marks"))
    inputs = {
        job.source_table: job.source_table.rsplit(".", 1)[-1]
        for job in metadata.jobs()
        if job.source_table
    }
    site.attach_all(
        {
            table_name: name
            for table_name, name in inputs.items()
            if name in SOURCE_TABLES
        }
    )
    lenient_options = {"on_cast_error": "null", "plain_text": True, "lenient": True}
    outcomes = run_jobs(site.lake, metadata, run_time=RUN_TIME, options=lenient_options)
    rows = [
        (job.name, job.destination_table, job.status, job.row_count, job.mark)
        for job in outcomes
    ]
    schema = "name string, destination_table string, status string, row_count bigint, new_mark string"
    return _cast_to_timestamps(create_small_df(spark, rows, schema), "new_mark")


def build_stored_positions_job(site: Site, **options: str) -> SilverJob:
    """Build the position job, with the polls as its source and the previous feed's table as its destination."""
    contract = METADATA.contract(POSITIONS_CONTRACT_ID).with_options(**options)
    site.attach_all(
        {
            contract.source_table: "position_polls",
            contract.destination_table: "stored_positions",
        }
    )
    return SilverJob(site.lake, contract)


def _cast_to_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(name).try_cast("timestamp_ntz") for name in columns}
    )
