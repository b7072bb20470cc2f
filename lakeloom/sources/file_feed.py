"""Base class for file feeds: handles the landing zone, the persisted schema, and folder partition columns."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import Materializer, keep_nothing
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.feed import Feed, SchemaEvolvedError
from lakeloom.sources.folder_columns import FolderColumns
from lakeloom.sources.landing import Landing
from lakeloom.sources.saved_schema import SavedSchema
from lakeloom.storage.table import Table

ORIGIN_COLUMN = "_origin"


class FileFeed(Feed):
    def __init__(self, spec: IngestSpec, table: Table, landing: Landing):
        super().__init__(spec, table)
        self.landing = landing
        self.schema = SavedSchema(spec, table)
        self.folder_columns = FolderColumns(
            spec, table, landing.folder(spec) if landing.has_folders(spec) else None
        )

    @abstractmethod
    def parse(self, batch_df: DataFrame, materializer: Materializer) -> DataFrame:
        """Parse a batch like ``decode``, but include every field inferred so far in the payload."""

    def decode(
        self, batch_df: DataFrame, materializer: Materializer = keep_nothing
    ) -> DataFrame:
        return self.schema.as_stored(self.parse(batch_df, materializer))

    def own_columns(self) -> dict[str, Column]:
        origin_columns = (
            {ORIGIN_COLUMN: F.col("origin")} if self.spec.flag("keep_origin") else {}
        )
        return origin_columns | self.folder_columns.columns()

    def metrics(self) -> list[Column]:
        return self.folder_columns.metrics()

    def review(self, df: DataFrame, metrics: Mapping[str, Any]) -> dict[str, Any]:
        if self.folder_columns.learn(metrics.get("folders", ())):
            raise SchemaEvolvedError(
                f"ingest '{self.spec.name}' met new columns in the names of folders"
            )
        return {}
