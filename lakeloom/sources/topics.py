"""Topic sources that read messages from Kafka brokers or from a Parquet archive of Kafka records."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from contextlib import closing
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.frames import collect_bounded, create_small_df
from lakeloom.functions.utc import instant_to_utc
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.landing import file_stream

ARCHIVE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"
RECORDS_PER_TASK = 1_000_000

# Kafka's sentinel values for explicit starting offsets: -1 means latest and -2 means earliest.
LATEST, EARLIEST = -1, -2

Offsets = Mapping[int, int]


class TopicSource(Protocol):
    slow_to_reread: bool

    def end_offsets(self, spark: SparkSession, spec: IngestSpec) -> Offsets:
        """Return each partition's end offset, which is the offset its next message will get."""

    def messages(
        self, spark: SparkSession, spec: IngestSpec, start: Offsets
    ) -> DataFrame:
        """Return a stream with the ``ARCHIVE_SCHEMA`` columns. Partitions not in ``start`` are read from earliest."""


class KafkaBrokers:
    """Spark's Kafka source. Requires the connector on the classpath. ``kafka.*`` settings are passed through."""

    slow_to_reread = True

    def end_offsets(self, spark: SparkSession, spec: IngestSpec) -> Offsets:
        kafka = spark._jvm.org.apache.kafka
        topic = spec.required("kafka_topic")
        options = self.options(spec, {}, ())
        config = {
            name.removeprefix("kafka."): value
            for name, value in options.items()
            if name.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
        ) as consumer:
            partitions = [
                kafka.common.TopicPartition(topic, p.partition())
                for p in consumer.partitionsFor(topic)
            ]
            return {
                tp.partition(): offset
                for tp, offset in consumer.endOffsets(partitions).items()
            }

    def messages(
        self, spark: SparkSession, spec: IngestSpec, start: Offsets
    ) -> DataFrame:
        records = spark.readStream.load(
            format="kafka", **self.options(spec, start, self.end_offsets(spark, spec))
        )
        return records.withColumn("timestamp", instant_to_utc(F.col("timestamp")))

    @staticmethod
    def options(
        spec: IngestSpec, start: Offsets, partitions: Iterable[int]
    ) -> dict[str, str]:
        """Build the reader options. Spark requires a starting offset for every topic partition, even empty ones."""
        topic = spec.required("kafka_topic")
        options = {
            "kafka.bootstrap.servers": spec.required("kafka_bootstrap_servers"),
            "subscribe": topic,
            "startingOffsets": json.dumps(
                {topic: {p: start.get(p, EARLIEST) for p in partitions}}
            ),
            "maxOffsetsPerTrigger": spec.setting("max_offsets_per_trigger"),
            # Split high-volume partitions across multiple tasks.
            "maxRecordsPerPartition": spec.setting(
                "max_records_per_task", RECORDS_PER_TASK
            ),
            **{
                name: spec.setting(name)
                for name in spec.configuration
                if name.startswith("kafka.")
            },
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }


class TopicArchive:
    """Kafka records archived as Parquet files at ``path``, a directory or glob pattern where new files arrive.

    Avro topics can be stored separately at ``avro_path``.
    """

    slow_to_reread = False

    def __init__(self, path: str, avro_path: str | None = None):
        self._paths = {"kafka_json": path, "kafka_avro": avro_path or path}

    def end_offsets(self, spark: SparkSession, spec: IngestSpec) -> Offsets:
        return next_offsets(
            self._at_rest(spark, spec).filter(
                F.col("topic") == spec.required("kafka_topic")
            )
        )

    def messages(
        self, spark: SparkSession, spec: IngestSpec, start: Offsets
    ) -> DataFrame:
        df = (
            file_stream(spark, spec)
            .schema(ARCHIVE_SCHEMA)
            .parquet(self._paths[spec.format])
        )
        df = df.filter(F.col("topic") == spec.required("kafka_topic"))
        return (
            df.filter(
                F.coalesce(F.col("offset") >= lookup_by_partition(start), F.lit(True))
            )
            if start
            else df
        )

    def _at_rest(self, spark: SparkSession, spec: IngestSpec) -> DataFrame:
        reader = spark.read.schema(ARCHIVE_SCHEMA)
        try:
            return reader.parquet(self._paths[spec.format], recursiveFileLookup=True)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_small_df(spark, [], ARCHIVE_SCHEMA)


def starting_offsets(
    spark: SparkSession, source: TopicSource, spec: IngestSpec
) -> Offsets:
    """Return the starting offsets for a first run, resolving "latest" to the current end offsets."""
    configured = get_starting_offsets(spec)
    if configured == "earliest":
        return {}
    end_offsets = source.end_offsets(spark, spec)
    if configured == "latest":
        return end_offsets
    explicit_offsets = {
        int(p): offset
        for p, offset in json.loads(configured)[spec.required("kafka_topic")].items()
    }
    return {
        p: end_offsets.get(p, 0) if offset == LATEST else offset
        for p, offset in explicit_offsets.items()
    }


def next_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the offset after the last message in each partition."""
    return dict(
        collect_bounded(
            messages.groupBy("partition").agg(F.max("offset") + 1),
            "partitions of a topic",
        )
    )


def lookup_by_partition(values: Offsets) -> Column:
    """Look up each message's partition in ``values``, returning null if it has no entry."""
    map_entries = ", ".join(
        f"{partition}, {value}L" for partition, value in values.items()
    )
    return F.expr(
        f"try_element_at(CAST(map({map_entries}) AS map<int, bigint>), `partition`)"
    )


def get_starting_offsets(spec: IngestSpec) -> str:
    configured = spec.setting("kafka_starting_offsets", "latest")
    if isinstance(configured, Mapping):
        return json.dumps(configured)
    if configured.lstrip().startswith("{"):
        return configured
    return spec.choice("kafka_starting_offsets", "latest", "earliest")
