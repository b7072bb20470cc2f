"""The interface that each source format implements for ingestion.

A feed streams raw records and decodes each micro-batch into four columns:

``origin``
    the record's source: its file, or its topic, partition and offset
``raw``
    the original, unparsed record
``payload``
    the parsed fields, as a struct
``problem``
    the reason the payload is missing or incomplete, or null
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.errors import LakeloomError
from lakeloom.frames import Materializer, keep_nothing
from lakeloom.functions.columns import column
from lakeloom.functions.evolution import suffix_duplicate_names
from lakeloom.plans.spec import IngestSpec
from lakeloom.storage.table import Table

RESCUED_COLUMN = "_rescued"

# These problems never reject a record. They indicate that parsing was lossy, so the raw record is also rescued.
RESPELLED, UNKNOWN_FIELD = HARMLESS_PROBLEMS = ("respelled", "unknown_field")


class SchemaEvolvedError(LakeloomError):
    """A batch has fields the running stream would drop. The evolved schema is saved and the stream must restart."""


class Feed(ABC):
    def __init__(self, spec: IngestSpec, table: Table):
        self.spec = spec
        self.table = table
        self.spark = table.spark

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of raw records."""

    @abstractmethod
    def decode(
        self, batch_df: DataFrame, materialize: Materializer = keep_nothing
    ) -> DataFrame:
        """Decode a micro-batch into the ``origin``, ``raw``, ``payload`` and ``problem`` columns.

        A feed that first scans the batch to infer its schema may ``materialize`` data that is expensive to recompute.
        """

    def table_rows(self, decoded_df: DataFrame) -> DataFrame:
        """Build bronze rows from the payload fields, rescuing the raw record when the payload is incomplete."""
        metadata_cols = self.own_columns()
        fields = decoded_df.schema["payload"].dataType
        names = suffix_duplicate_names([*metadata_cols, RESCUED_COLUMN, *fields.names])[
            len(metadata_cols) + 1 :
        ]
        return decoded_df.select(
            *(value.alias(name) for name, value in metadata_cols.items()),
            *(
                column("payload", field.name).alias(name, metadata=field.metadata)
                for field, name in zip(fields, names)
            ),
            F.expr("CASE WHEN problem IS NOT NULL THEN raw END").alias(RESCUED_COLUMN),
        )

    @abstractmethod
    def own_columns(self) -> dict[str, Column]:
        """Return the ingestion metadata columns that precede the payload columns."""

    def start_like(self, previous_feed: Feed) -> None:
        """Copy the state that determines the starting position from the previous feed before a rebuild's first run."""

    def metrics(self) -> list[Column]:
        """Return the aggregates to compute over the decoded batch while it is written."""
        return []

    def review(self, df: DataFrame, metrics: Mapping[str, Any]) -> dict[str, Any]:
        """Validate a batch's table rows before publishing. Raise to reject them, or return properties to store."""
        return {}
