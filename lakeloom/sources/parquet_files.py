"""Parquet file feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.frames import Materializer
from lakeloom.functions.columns import quoted
from lakeloom.functions.evolution import is_same_type
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.feed import SchemaEvolvedError
from lakeloom.sources.file_feed import FileFeed
from lakeloom.sources.landing import Landing, file_origin, file_stream
from lakeloom.storage.location import escape_glob, uri_to_path
from lakeloom.storage.table import Table

_ORIGIN = "_origin_of_row"
_OPENED_FILE = "_file_opened_by_row"


class ParquetFileFeed(FileFeed):
    """Reads Parquet rows unchanged, including nested values.

    A stream's schema is fixed at startup and is initially inferred from one file. The footers of each batch's files
    (bounded by the batch size) are therefore compared with the persisted schema. If they contain new columns, the
    batch is not committed and the stream restarts with the widened schema.
    A column that needs a wider type fails ingestion until ``schema_hints`` gives a type covering both old and new.
    """

    def __init__(self, spec: IngestSpec, table: Table, landing: Landing):
        super().__init__(spec, table, landing)
        self.folder = landing.folder(spec)
        self.needs_raw = bool(spec.setting("reject_when")) or not self.schema.evolves

    def stream(self) -> DataFrame:
        schema = self.schema.current()
        if not self.schema.inferred().fields:
            schema = self._learn([self.folder], every_file=False)
        stream_df = (
            file_stream(self.spark, self.spec).schema(schema).parquet(self.folder)
        )
        first_row_file_path = F.expr(
            "CASE WHEN _metadata.row_index = 0 THEN _metadata.file_path END"
        )
        return stream_df.withColumns(
            {_ORIGIN: file_origin(self.spec), _OPENED_FILE: first_row_file_path}
        )

    def parse(self, batch_df: DataFrame, materializer: Materializer) -> DataFrame:
        payload = F.struct(
            *(
                quoted(name)
                for name in batch_df.columns
                if name not in (_ORIGIN, _OPENED_FILE)
            )
        )
        null_string = F.lit(None).cast("string")
        raw = (
            F.to_json(payload, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
            if self.needs_raw
            else null_string
        )
        return batch_df.select(
            F.col(_ORIGIN).alias("origin"),
            raw.alias("raw"),
            payload.alias("payload"),
            null_string.alias("problem"),
            _OPENED_FILE,
        )

    def metrics(self) -> list[Column]:
        return [*super().metrics(), F.collect_set(_OPENED_FILE).alias("files")]

    def review(self, df: DataFrame, metrics: Mapping[str, Any]) -> dict[str, Any]:
        previous_schema = self.schema.current()
        file_paths = [escape_glob(uri_to_path(uri)) for uri in metrics["files"]]
        schema_changed = file_paths and not is_same_type(
            previous_schema, self._learn(file_paths)
        )
        properties = super().review(df, metrics)
        if schema_changed:
            raise SchemaEvolvedError(f"ingest '{self.spec.name}' met new columns")
        return properties

    def _learn(self, paths: Sequence[str], every_file: bool = True) -> StructType:
        return self.schema.learn(lambda known_schema: self._footers(paths, every_file))

    def _footers(self, paths: Sequence[str], every_file: bool) -> StructType:
        glob_options = {"pathGlobFilter": self.spec.setting("file_pattern")}
        try:
            return self.spark.read.parquet(
                *paths, mergeSchema=every_file, recursiveFileLookup=True, **glob_options
            ).schema
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return StructType()
