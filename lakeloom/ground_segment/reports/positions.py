"""Gold tables built from the position feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.geo import great_circle_km
from lakeloom.ground_segment.site import METADATA, Site
from lakeloom.layers.gold import build_report, publish
from lakeloom.operators.sequence import find_islands, with_previous_value

OUTAGE_SECONDS = 60


def gold_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored positions per day: total, located and successful counts, and the maximum ingest lag."""
    site = Site(spark, data_dir)
    return build_report(
        site.lake, METADATA.report("daily_positions"), site.read("stored_positions")
    ).read()


def gold_position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time, great-circle distance and ground speed between consecutive valid positions."""
    site = Site(spark, data_dir)
    valid_filter = "timestamp IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    positions = (
        site.read("stored_positions")
        .filter(valid_filter)
        .select("timestamp", "latitude", "longitude")
    )
    coordinates = map(
        F.col, ("previous.latitude", "previous.longitude", "latitude", "longitude")
    )
    features = (
        with_previous_value(
            positions, "timestamp", "previous", F.struct(*positions.columns)
        )
        .withColumn("gap_seconds", F.try_subtract("timestamp", "previous.timestamp"))
        .withColumn("distance_km", great_circle_km(*coordinates))
        .withColumn("speed_kmh", F.col("distance_km") * 3600 / F.col("gap_seconds"))
        .drop("previous")
    )
    return publish(
        site.lake, "gold.features.position_movement", features, "Movement between fixes"
    ).read()


def gold_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contiguous periods of successful polls and the outage duration before each (gaps and islands)."""
    site = Site(spark, data_dir)
    successful_polls = site.read("position_polls").filter(
        "timestamp > 0 AND iss_position IS NOT NULL"
    )
    islands = find_islands(successful_polls, "timestamp", OUTAGE_SECONDS)
    report_df = islands.toDF(
        "first_timestamp", "last_timestamp", "fixes", "polls", "outage_seconds"
    )
    return publish(
        site.lake,
        "gold.reports.feed_outages",
        report_df,
        "Stretches of polling and the outages between",
    ).read()
