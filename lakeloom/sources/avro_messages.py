"""Feed for Avro messages in the schema registry wire format."""

from __future__ import annotations

import base64
import functools
import json
from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from lakeloom.errors import DeclarationError
from lakeloom.frames import Materializer, keep_nothing, repartition_for_parallelism
from lakeloom.functions import avro_frame
from lakeloom.functions.avro_body import (
    MICROS_PER_UNIT,
    SchemaNode,
    parse_schema,
    to_spark_type,
)
from lakeloom.functions.avro_decoders import choose_decoder
from lakeloom.functions.evolution import ALIASES_KEY, DEFAULT_KEY, conform, widen
from lakeloom.plans.settings import parse_name_list
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.feed import SchemaEvolvedError
from lakeloom.sources.messages import TopicFeed
from lakeloom.sources.registry import RegisteredSchema, SchemaRegistry
from lakeloom.sources.topics import TopicSource
from lakeloom.storage.journal import Journal
from lakeloom.storage.table import Table

WRITER_VERSION_COLUMN = "_writer_version"


class AvroTopicFeed(TopicFeed):
    """Decodes each message with the writer schema referenced in its header and conforms it to the reader schema.

    The reader schema is the subject's latest version at stream start, or ``schema_registry_start_version``. A message
    with a newer version restarts the stream on that version so that no fields are lost, unless
    ``avro_schema_evolution_mode`` is ``none``. For a topic with multiple record types, configure multiple subjects.
    """

    def __init__(
        self,
        spec: IngestSpec,
        table: Table,
        topics: TopicSource,
        registry: SchemaRegistry,
    ):
        super().__init__(spec, table, topics)
        self.registry = registry
        default_subject = f"{spec.required('kafka_topic')}-value"
        self.subjects = parse_name_list(
            spec.setting("schema_registry_value_subject", default_subject)
        )
        self.evolves = (
            spec.choice("avro_schema_evolution_mode", "restart", "none") == "restart"
        )
        self._saved = Journal(table.state / "schema")
        self._readers: dict[str, RegisteredSchema] = {}

    def stream(self) -> DataFrame:
        saved_versions = (self._saved.latest() or {}).get("subjects", {})
        self._read_as(
            [
                self._reader_at_start(subject, saved_versions.get(subject))
                for subject in self.subjects
            ]
        )
        return super().stream()

    def decode(
        self, batch_df: DataFrame, materialize: Materializer = keep_nothing
    ) -> DataFrame:
        batch_df = materialize(batch_df) if self.topics.slow_to_reread else batch_df
        writers = self._writers_in(batch_df)
        newer = [
            writer
            for writer in writers
            if writer.version > self._readers[writer.subject].version
        ]
        if newer and self.evolves:
            self._read_as(newer)
            raise SchemaEvolvedError(
                f"ingest '{self.spec.name}' met version {newer[-1].version} of {newer[-1].subject}"
            )
        return parse_avro(
            repartition_for_parallelism(batch_df),
            writers,
            build_reader_schema(list(self._readers.values())),
        )

    def own_columns(self) -> dict[str, Column]:
        return {**super().own_columns(), WRITER_VERSION_COLUMN: F.col("writer_version")}

    def _reader_at_start(
        self, subject: str, saved_version: int | None
    ) -> RegisteredSchema:
        versions = self.registry.versions(subject)
        if start_version := self.spec.setting("schema_registry_start_version"):
            versions = [
                schema
                for schema in versions
                if schema.version <= max(int(start_version), saved_version or 0)
            ]
        if not versions:
            raise DeclarationError(
                f"ingest '{self.spec.name}': the registry has no schema for subject '{subject}'"
            )
        return versions[-1]

    def _read_as(self, schemas: Sequence[RegisteredSchema]) -> None:
        self._readers.update({schema.subject: schema for schema in schemas})
        self.refuse_clashes(build_reader_schema(list(self._readers.values())))
        self._saved.update(
            {
                "subjects": {
                    subject: schema.version for subject, schema in self._readers.items()
                }
            }
        )

    def _writers_in(self, batch_df: DataFrame) -> list[RegisteredSchema]:
        """Return the registered schemas referenced in the batch's headers, so that only their decoders run."""
        schemas_by_id = {
            s.schema_id: s
            for subject in self.subjects
            for s in self.registry.versions(subject)
        }
        schema_ids_df = batch_df.select(avro_frame.schema_id(F.col("raw")).alias("id"))
        registered_ids_df = schema_ids_df.filter(
            F.col("id").isin(list(schemas_by_id))
        ).distinct()
        return sorted(schemas_by_id[row.id] for row in registered_ids_df.collect())


def parse_avro(
    df: DataFrame, writers: Sequence[RegisteredSchema], reader: StructType
) -> DataFrame:
    """Decode raw messages, adding ``payload``, ``problem`` and ``writer_version`` columns."""
    raw, schema_id = F.col("raw"), F.col("schema_id")
    schemas = {writer.schema_id: writer.schema_json for writer in writers}
    decoded = (
        choose_decoder(df.sparkSession)(schema_id, avro_frame.body(raw), schemas)
        if schemas
        else F.struct()
    )
    df = df.withColumn("schema_id", avro_frame.schema_id(raw)).withColumn(
        "decoded", decoded
    )
    payloads = [
        conform(F.col("decoded")[field.name], field.dataType, reader)
        for field in df.schema["decoded"].dataType
    ]
    versions = [
        F.when(schema_id == writer.schema_id, writer.version) for writer in writers
    ]
    header_error = avro_frame.get_header_error(
        raw, [writer.schema_id for writer in writers]
    )
    # The cast attaches the reader schema's defaults and aliases, which the table uses to read rows of older versions.
    return df.withColumn(
        "payload", F.coalesce(*payloads, F.lit(None)).cast(reader)
    ).select(
        "origin",
        "raw",
        "payload",
        F.when(
            F.col("payload").isNull(), F.coalesce(header_error, F.lit("malformed"))
        ).alias("problem"),
        F.when(
            F.col("payload").isNotNull(), F.coalesce(*versions, F.lit(None).cast("int"))
        ).alias("writer_version"),
    )


def route_by_header(
    df: DataFrame, known_ids: Collection[int], target: Table, quarantine: Table
) -> None:
    """Route Kafka records by their wire-format header, without decoding the body.

    Bodies with a registered schema go to ``target``, partitioned by schema ID. The rest go to ``quarantine`` as is.
    """
    value = F.col("value")
    kafka_cols = ["topic", "partition", "offset", "timestamp", "key"]
    error = avro_frame.get_header_error(value, known_ids)
    schema_id = avro_frame.schema_id(value).alias("schema_id")
    quarantine.overwrite(
        df.filter(error.isNotNull()).select(
            *kafka_cols, error.alias("route"), schema_id, value
        )
    )
    valid_df = df.filter(error.isNull()).select(
        *kafka_cols, avro_frame.body(value).alias("body"), schema_id
    )
    target.overwrite(valid_df, subfolders=["schema_id"])


def build_reader_schema(schemas: Sequence[RegisteredSchema]) -> StructType:
    """Merge Avro record schemas into one Spark schema, storing defaults and aliases as field metadata."""
    records = [parse_schema(schema.schema_json) for schema in schemas]
    return functools.reduce(
        widen,
        (_with_avro_metadata(to_spark_type(record), record) for record in records),
        StructType(),
    )


def _with_avro_metadata(data_type: DataType, node: SchemaNode) -> DataType:
    node = _unwrap_optional(node)
    if node["type"] == "array":
        return ArrayType(_with_avro_metadata(data_type.elementType, node["items"]))
    if node["type"] != "record":
        return data_type
    fields = []
    for field, avro_field in zip(data_type, node["fields"]):
        metadata = (
            {ALIASES_KEY: avro_field["aliases"]} if avro_field.get("aliases") else {}
        )
        if avro_field.get("default") is not None:
            metadata[DEFAULT_KEY] = json.dumps(
                _avro_default_to_json(
                    avro_field["default"], _unwrap_optional(avro_field["type"])
                )
            )
        fields.append(
            StructField(
                field.name,
                _with_avro_metadata(field.dataType, avro_field["type"]),
                True,
                metadata,
            )
        )
    return StructType(fields)


def _unwrap_optional(node: SchemaNode) -> SchemaNode:
    """Return the single non-null branch of an optional type, or any other node unchanged."""
    non_null_branches = [
        branch for branch in node.get("branches", ()) if branch["type"] != "null"
    ]
    return non_null_branches[0] if len(non_null_branches) == 1 else node


def _avro_default_to_json(default: Any, node: SchemaNode) -> Any:
    """Convert an Avro default to the JSON representation that Spark expects for its type."""
    logical_type = node.get("logicalType")
    if node["type"] == "union":
        return {"member0": _avro_default_to_json(default, node["branches"][0])}
    if logical_type in MICROS_PER_UNIT:
        return (
            datetime(1970, 1, 1)
            + timedelta(microseconds=default * MICROS_PER_UNIT[logical_type])
        ).isoformat()
    if logical_type == "date":
        return (date(1970, 1, 1) + timedelta(days=default)).isoformat()
    if logical_type == "decimal":
        return str(
            Decimal(int.from_bytes(default.encode("latin-1"), signed=True)).scaleb(
                -node.get("scale", 0)
            )
        )
    if node["type"] in ("bytes", "fixed"):
        return base64.b64encode(default.encode("latin-1")).decode()
    return default
