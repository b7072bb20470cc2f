"""Ingestion jobs for Kafka topics with Avro messages in the schema registry wire format."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.errors import MalformedRecords
from lakeloom.frames import collect_bounded, create_small_df
from lakeloom.functions import avro_frame
from lakeloom.ground_segment.site import METADATA, Site
from lakeloom.layers.bronze import IngestOutcome, run_ingests
from lakeloom.operators.lookup import lookup_join
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.avro_messages import (
    WRITER_VERSION_COLUMN,
    build_reader_schema,
    route_by_header,
)
from lakeloom.sources.environment import Sources
from lakeloom.sources.messages import METADATA_COLUMNS
from lakeloom.sources.replay import replay_by_offset
from lakeloom.sources.topics import TopicArchive


def bronze_kafka_avro_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orbit fixes into bronze using the latest schema. Messages that cannot be decoded get a null payload."""
    site = Site(spark, data_dir)
    bronze_df = site.ingest(
        METADATA.spec("fixes"), site.sources(avro=True), runs=2
    ).table.read()
    return bronze_df.select(
        *METADATA_COLUMNS,
        "craft",
        "epoch",
        "altitude_km",
        "revolution",
        "source",
        "quality",
    )


def avro_subject_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream burns into bronze, overriding the topic-derived registry subject, and sum each burn's pulses."""
    site = Site(spark, data_dir)
    bronze_df = site.ingest(
        METADATA.spec("burns"), site.sources(avro=True)
    ).table.read()
    return bronze_df.select(
        *METADATA_COLUMNS,
        *("craft", "burn_at", "kind"),
        F.array_size("pulses").alias("pulse_count"),
        F.aggregate("pulses", F.lit(0.0), lambda total, pulse: total + pulse).alias(
            "pulse_total"
        ),
    )


def avro_schema_evolution_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orbit fixes starting at schema version 1, evolving the bronze schema with each new version.

    Returns the decoded messages. Rows written before a field was added get its default value.
    """
    site = Site(spark, data_dir)
    spec = METADATA.spec("fixes").with_settings(schema_registry_start_version=1)
    deliveries = replay_by_offset(site.topic("avro_messages", spec), deliveries=3)
    sources = Sources(
        topics=TopicArchive(str(deliveries.landing)), registry=site.registry
    )
    for _ in deliveries:
        site.ingest(spec, sources)

    table = site.lake.table(spec.target)
    latest_schema = build_reader_schema(
        site.registry.versions("orbit.fixes-value")[-1:]
    )
    read_schema = (
        latest_schema.add("partition", "integer")
        .add("offset", "long")
        .add(WRITER_VERSION_COLUMN, "integer")
    )
    decoded_df = table.scan(table.snapshot().parts, read_schema).withColumnRenamed(
        WRITER_VERSION_COLUMN, "writer_version"
    )
    decoded_df = decoded_df.filter("writer_version IS NOT NULL")
    return decoded_df.select(
        "partition", "offset", "writer_version", "craft", "source", "quality"
    )


def avro_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each Avro topic in the default mode, where a malformed message fails its batch, and report outcomes."""
    site = Site(spark, data_dir)
    subject_by_id = {
        schema.schema_id: schema.subject for schema in site.registry.schemas
    }
    schema_id_col = avro_frame.schema_id(F.col("value"))
    topic_schemas_df = (
        site.read("avro_messages")
        .select("topic", F.when(schema_id_col.isin(list(subject_by_id)), schema_id_col))
        .distinct()
    )
    subjects_by_topic = defaultdict(set)
    for topic, schema_id in collect_bounded(topic_schemas_df, "schemas in use"):
        subjects_by_topic[topic] |= (
            {subject_by_id[schema_id]} if schema_id is not None else set()
        )

    specs = []
    for topic_number, topic in enumerate(sorted(subjects_by_topic), start=1):
        settings = {
            "kafka_topic": topic,
            "kafka_starting_offsets": "earliest",
            "schema_registry_value_subject": sorted(
                subjects_by_topic[topic] or set(subject_by_id.values())
            ),
            "target_table": f"topic_{topic_number}",
            "description": f"Messages of {topic}",
        }
        specs.append(
            IngestSpec(topic, "kafka_avro", "bronze", "bus", configuration=settings)
        )
    outcomes = run_ingests(site.lake, specs, site.sources(avro=True))
    return create_small_df(
        spark,
        map(_build_topic_report_row, outcomes),
        "topic string, status string, rows_written bigint, bad_messages bigint, bad_partition int, bad_offset bigint",
    )


def avro_header_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route Avro messages by header schema ID, quarantine invalid frames, and count the messages per route."""
    site = Site(spark, data_dir)
    schemas = [
        (schema.schema_id, schema.subject, schema.version)
        for schema in site.registry.schemas
    ]
    routed_table = site.lake.table("bronze.bus.bodies")
    quarantine_table = site.lake.table("bronze.bus.bodies_quarantine")
    route_by_header(
        site.read("avro_messages"),
        [schema_id for schema_id, _, _ in schemas],
        routed_table,
        quarantine_table,
    )

    registered_df = routed_table.read().select(
        "topic", F.lit("registered").alias("route"), "schema_id", "body"
    )
    quarantined_df = quarantine_table.read().select(
        "topic", "route", "schema_id", avro_frame.body(F.col("value"))
    )
    aggregations = F.count("*").alias("messages"), F.coalesce(
        F.sum(F.length("body")), F.lit(0)
    ).alias("body_bytes")
    route_totals_df = (
        registered_df.union(quarantined_df)
        .groupBy("topic", "route", "schema_id")
        .agg(*aggregations)
    )
    enriched_df = lookup_join(
        route_totals_df,
        create_small_df(
            spark, schemas, "schema_id bigint, subject string, version int"
        ),
        ["schema_id"],
    )
    return enriched_df.select(
        "topic", "route", "schema_id", "subject", "version", "messages", "body_bytes"
    )


def _build_topic_report_row(outcome: IngestOutcome) -> tuple:
    error = outcome.error
    if error is None:
        return outcome.name, outcome.status, outcome.row_count, 0, None, None
    if not isinstance(error, MalformedRecords):
        raise error
    return (
        outcome.name,
        outcome.status,
        0,
        error.count,
        error.first["partition"],
        error.first["offset"],
    )
