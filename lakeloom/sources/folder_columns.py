"""Partition columns derived from Hive-style folder names, such as ``day=2025-01-02``."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType, StructField, StructType

from lakeloom.frames import create_small_df
from lakeloom.functions.evolution import normalize_inferred_type, widen
from lakeloom.plans.settings import parse_name_list
from lakeloom.plans.spec import IngestSpec
from lakeloom.sources.text_types import to_string_schema, infer_leaf_types
from lakeloom.storage.journal import Journal
from lakeloom.storage.location import NULL_PARTITION_VALUE, Location
from lakeloom.storage.table import Table


class FolderColumns:
    """Discovers partition columns at any depth under ``root`` and persists their schema for the table.

    Types are inferred as for delimited files. Columns declared in ``folder_columns`` always exist and remain strings.
    """

    def __init__(self, spec: IngestSpec, table: Table, root: str | None):
        self.spark = table.spark
        self.root = root
        declared_names = parse_name_list(spec.setting("folder_columns"))
        self.declared = StructType(
            [StructField(name, StringType()) for name in declared_names]
        )
        self.journal = Journal(table.state / "folder-schema")

    def schema(self) -> StructType:
        latest_entry = self.journal.latest()
        return (
            widen(self.declared, StructType.fromJson(latest_entry["schema"]))
            if latest_entry
            else self.declared
        )

    def columns(self) -> dict[str, Column]:
        return {
            field.name: _value(field.name).try_cast(field.dataType)
            for field in normalize_inferred_type(self.schema())
        }

    def metrics(self) -> list[Column]:
        """Return a metric that collects a batch's distinct folders whose paths may contain partition columns."""
        path = F.col("origin.file_path")
        folder = F.left(
            path, F.length(path) - F.length(F.substring_index(path, "/", -1))
        )
        return (
            [F.collect_set(F.when(path.contains("="), folder)).alias("folders")]
            if self.root
            else []
        )

    def learn(self, folders: Collection[str]) -> bool:
        """Widen the persisted schema using a batch's folder paths, and return whether it changed."""
        if not folders:
            return False
        root_depth = len(_path_segments(str(Location(self.spark, self.root))))
        parsed_paths = (
            (segment.partition("=") for segment in _path_segments(folder)[root_depth:])
            for folder in sorted(folders)
        )
        partitions = [
            {name: value for name, separator, value in segments if name and separator}
            for segments in parsed_paths
        ]
        untyped_schema = StructType(
            [
                StructField(name, NullType())
                for name in dict.fromkeys(
                    key for partition in partitions for key in partition
                )
            ]
        )
        rows = [
            [
                {
                    name: unquote(value)
                    for name, value in partition.items()
                    if value != NULL_PARTITION_VALUE
                }
            ]
            for partition in partitions
        ]
        if not untyped_schema.fields:
            return False
        inferred_schema = infer_leaf_types(
            create_small_df(
                self.spark,
                rows,
                StructType().add("texts", to_string_schema(untyped_schema)),
            ),
            untyped_schema,
        )
        widened_schema = widen(self.schema(), inferred_schema)
        return widened_schema != self.schema() and self.journal.update(
            {"schema": widened_schema.jsonValue()}
        )


def _path_segments(path: str) -> list[str]:
    scheme, host = urlsplit(path)[:2]
    return [
        segment for segment in path.removeprefix(f"{scheme}:").split("/") if segment
    ][bool(host) :]


def _value(column_name: str) -> Column:
    """Extract a partition column's URL-decoded string value from the file path."""
    path = F.col("origin.file_path")
    prefix = f"/{column_name}="
    encoded = F.when(
        path.contains(prefix),
        F.substring_index(F.substring_index(path, prefix, -1), "/", 1),
    )
    decoded = F.when(
        path.contains("%"),
        F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    )
    return F.when(~encoded.isin("", NULL_PARTITION_VALUE), F.coalesce(decoded, encoded))
