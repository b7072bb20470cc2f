"""Avro decoder selection. Spark's native ``from_avro`` is used when available on the cluster."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro

from lakeloom.functions.avro_body import decode_by_id, parse_schema
from lakeloom.functions.columns import any_of

NATIVE_CLASS = "org/apache/spark/sql/avro/AvroDataToCatalyst.class"

Decoder = Callable[[Column, Column, Mapping[int, str]], Column]


def choose_decoder(spark: SparkSession) -> Decoder:
    """Return the native decoder if spark-avro is available, else ``decode_by_id``. Both use the same output format."""
    has_spark_avro = (
        spark._jsparkSession.sharedState().jarClassLoader().getResource(NATIVE_CLASS)
        is not None
    )
    return decode_natively if has_spark_avro else decode_by_id


def decode_natively(
    schema_id: Column, body: Column, schemas: Mapping[int, str]
) -> Column:
    """Decode with ``from_avro``. Spark returns all-null records for bad input, so any such record counts as corrupt."""
    fields = []
    for id_key, schema_json in schemas.items():
        # Instants are stored as UTC wall-clock time, which has the same encoding as a local timestamp.
        ntz_schema_json = re.sub(
            r'("logicalType"\s*:\s*")timestamp-', r"\1local-timestamp-", schema_json
        )
        record = from_avro(
            F.when(schema_id == id_key, body), ntz_schema_json, {"mode": "PERMISSIVE"}
        )
        has_value = any_of(
            record[field["name"]].isNotNull()
            for field in parse_schema(schema_json)["fields"]
        )
        fields.append(F.when(has_value, record).alias(str(id_key)))
    return F.struct(*fields)
