"""Watermark jobs: a shared control table, a lookback window, and a renamed integer watermark column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from lakeloom.functions.conversion import convert
from lakeloom.ground_segment.site import METADATA, Site
from lakeloom.layers.silver import SilverJob
from lakeloom.layers.silver_jobs import advance_watermark
from lakeloom.session import run_concurrently

# Contract ID, source table, watermark column and destination table of each contract that updates its watermark.
REPORTING_CONTRACTS = (
    ("1", "position_polls", "ingested_at", "silver.dbo.positions"),
    ("2", "sensor_readings", "ingested_at", "silver.dbo.readings"),
    ("3", "sensor_readings", "measured_at", "silver.dbo.channel_state"),
    ("4", "spacecraft", "updated_at", "silver.fleet.spacecraft"),
)


def watermark_control_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance four contracts' watermarks to the latest source values, and return the full control table.

    The update runs twice. The second pass finds no rows past the watermarks, so it writes nothing.
    """
    site = Site(spark, data_dir)
    control_table = site.lake.control
    control_table.adopt(site.read("load_marks"))

    def update_watermark(contract: tuple[str, str, str, str]) -> bool:
        contract_id, source, column, destination = contract
        source_df = site.read(source)
        timestamp_col = convert(
            F.col(column),
            source_df.schema[column].dataType,
            TimestampNTZType(),
            plain_text=True,
        )
        return advance_watermark(
            control_table,
            contract_id,
            destination,
            source_df.select(timestamp_col.alias(column)),
        )

    for _ in range(2):
        run_concurrently(update_watermark, REPORTING_CONTRACTS)
    watermark = F.col("watermark_value").cast("timestamp_ntz")
    return control_table.read().select(
        "destination_table", "contract_id", "watermark_column", watermark
    )


def watermark_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings nightly with a 48-hour lookback from the watermark to capture late-arriving rows."""
    site = Site(spark, data_dir)
    job = SilverJob(
        site.lake, METADATA.contract("reading_values").with_options(lookback="48 hours")
    )
    for load in site.loads("sensor_readings"):
        job.run(load.arrived, load.run_time, stamps={"run_no": load.number})
    return job.table.read_as(
        "reading_id bigint, value double, ingested_at timestamp_ntz, run_no int"
    )


def watermark_renamed_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the polls nightly using an integer watermark column (epoch seconds) that the contract renames."""
    site = Site(spark, data_dir)
    job = SilverJob(site.lake, METADATA.contract("track"))
    for load in site.loads("position_polls"):
        job.run(load.arrived, load.run_time, stamps={"run_no": load.number})
    return job.table.read_as(
        "epoch_seconds bigint, latitude double, longitude double, run_no int"
    )
