"""A versioned Parquet table with atomic commits: stage data in a new folder, then publish it.

A folder becomes visible once the next version's JSON manifest lists it as one of the table's parts. Readers never
see a partial write, and an interrupted job leaves the table unchanged. A table supports one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.errors import SchemaConflict, TableNotFound
from lakeloom.frames import create_small_df, union_all
from lakeloom.functions.columns import column
from lakeloom.functions.evolution import conform_fields, merge_fields, is_same_type
from lakeloom.storage.journal import Journal
from lakeloom.storage.location import (
    NULL_PARTITION_VALUE,
    Location,
    ManagedFolder,
    escape_glob,
)

# Maximum number of partitions whose row counts are tracked during a write. Above this, counts come from the files.
COUNTED_PARTITIONS = 10_000

_PARTITION = "_partition"
_STATE = "state"
# Listing a folder in the manifest marks it as complete, so no _SUCCESS file is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class Part:
    """Metadata for one data folder. ``partition`` is the partition value of its rows, if the write was partitioned.

    ``added_in`` is the version that added the part's most recent rows. It is preserved when rows are only copied to
    a new folder, so incremental readers do not treat them as new.
    """

    folder: str
    schema: StructType
    rows: int
    size: int
    file_count: int
    has_subfolders: bool = False
    partition: str | None = None
    added_in: int = 0


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Version 0 is a table that does not exist."""

    version: int = 0
    schema: StructType = field(default_factory=StructType)
    parts: Sequence[Part] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)

    def has(self, commit_marker: Mapping[str, Any] | None) -> bool:
        """Return whether the snapshot's properties contain the given batch commit marker."""
        return bool(commit_marker) and all(
            self.properties.get(key) == value for key, value in commit_marker.items()
        )

    def parts_after(self, version: int) -> list[Part]:
        """Return the parts that contain rows added after ``version``."""
        return [part for part in self.parts if part.added_in > version]

    def parts_except(self, parts: Sequence[Part]) -> list[Part]:
        excluded_folders = {part.folder for part in parts}
        return [part for part in self.parts if part.folder not in excluded_folders]

    def to_json(self) -> dict[str, Any]:
        layouts = defaultdict(list)
        for part in self.parts:
            layouts[part.schema].append(
                {key: value for key, value in vars(part).items() if key != "schema"}
            )
        return {
            "schema": self.schema.jsonValue(),
            "properties": dict(self.properties),
            "layouts": [
                {"schema": schema.jsonValue(), "parts": parts}
                for schema, parts in layouts.items()
            ],
        }

    @classmethod
    def from_json(cls, manifest: Mapping[str, Any]) -> Snapshot:
        parts = []
        for layout in manifest["layouts"]:
            schema = StructType.fromJson(layout["schema"])
            parts += [Part(schema=schema, **part) for part in layout["parts"]]
        return cls(
            manifest["version"],
            StructType.fromJson(manifest["schema"]),
            parts,
            manifest["properties"],
        )


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed, with the metrics observed during the write."""

    parts: Sequence[Part]
    schema: StructType
    partition_by: str | None
    metrics: Mapping[str, Any]
    _folder: ManagedFolder

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    def as_copy_of(self, source_parts: Sequence[Part]) -> list[Part]:
        return [
            replace(part, added_in=max(source.added_in for source in source_parts))
            for part in self.parts
        ]

    def discard(self) -> None:
        self._folder.remove()

    @contextmanager
    def discarded_on_error(self) -> Iterator[None]:
        """Discard the staged data if the block raises. Intended for validation between staging and publishing."""
        try:
            yield
        except Exception:
            self.discard()
            raise


class Table:
    """A versioned Parquet table. ``on_publish`` is called after each commit."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: Location,
        on_publish: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self._on_publish = on_publish
        self._versions = Journal(location / "versions")

    @property
    def state(self) -> Location:
        """The folder where the stream that writes to this table stores its schema and checkpoint."""
        state_path = self.snapshot().properties.get(_STATE)
        return (
            Location(self.spark, state_path) if state_path else self.location / _STATE
        )

    @property
    def checkpoint(self) -> Location:
        return self.state / "checkpoint"

    def exists(self) -> bool:
        return self._versions.version() > 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest snapshot by default."""
        manifest = (
            self._versions.latest() if version is None else self._versions.at(version)
        )
        return Snapshot.from_json(manifest) if manifest else Snapshot()

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the returned DataFrame."""
        snapshot = self.snapshot()
        if not snapshot.version:
            raise TableNotFound(self.name)
        return self.scan(snapshot.parts, snapshot.schema)

    def read_as(self, ddl: str) -> DataFrame:
        """Read with the given DDL schema. Missing columns are null, and the result is empty before the first write."""
        return self.scan(self.snapshot().parts, StructType.fromDDL(ddl))

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self.scan(staged.parts, staged.schema)

    def scan(
        self, parts: Sequence[Part], schema: StructType | None = None
    ) -> DataFrame:
        """Read parts with ``schema`` (default: the first part's). Parts with the same layout share one scan."""
        schema = parts[0].schema if schema is None else schema
        paths_by_layout = defaultdict(list)
        for part in parts:
            paths_by_layout[part.schema, part.has_subfolders and part.folder].append(
                escape_glob(part.folder)
            )
        dfs = []
        for (write_schema, has_subfolders), paths in paths_by_layout.items():
            df = self.spark.read.schema(write_schema).parquet(*paths)
            schema_matches = not has_subfolders and is_same_type(write_schema, schema)
            dfs.append(
                df
                if schema_matches
                else df.select(*conform_fields(column, write_schema, schema))
            )
        return union_all(dfs) if dfs else create_small_df(self.spark, [], schema)

    def stage(
        self,
        df: DataFrame,
        metrics: Sequence[Column] = (),
        partition_by: str | None = None,
        subfolders: Sequence[str] = (),
    ) -> StagedWrite:
        """Write ``df`` to a new folder of this table without committing it.

        Each value of the SQL expression ``partition_by`` becomes a part that can be replaced independently.
        Alternatively, the ``subfolders`` columns partition the files within a single part, for partition pruning.
        Row counts and ``metrics`` are observed in the write stage, where Spark counts a retried task only once.
        """
        folder = (self.location / "data").new_folder()
        schema = df.schema.toNullable()
        if partition_by:
            df = df.withColumn(_PARTITION, F.expr(partition_by))
            subfolders = [_PARTITION]
            metrics = [*metrics, _rows_per_partition().alias("partition_rows")]
        observation = Observation()
        observed_df = df.observe(observation, F.expr("count(*) AS rows"), *metrics)
        observed_df.write.options(**_WRITE_OPTIONS).parquet(
            str(folder.location), partitionBy=list(subfolders)
        )
        stats = observation.get
        if partition_by:
            parts = self._partitions(
                folder.location, schema, dict(stats["partition_rows"])
            )
        else:
            parts = [
                Part(
                    str(folder.location),
                    schema,
                    stats["rows"],
                    *folder.location.usage(),
                    bool(subfolders),
                )
            ]
        return StagedWrite(
            [part for part in parts if part.rows], schema, partition_by, stats, folder
        )

    def publish(
        self,
        base: Snapshot,
        parts: Sequence[Part],
        schema: StructType,
        properties: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Commit a new version consisting of ``parts``. Fails if the table has changed since ``base`` was read."""
        version = base.version + 1
        parts = [
            part if part.added_in else replace(part, added_in=version)
            for part in parts
            if part.rows
        ]
        snapshot = Snapshot(
            version, schema, parts, {**base.properties, **(properties or {})}
        )
        self._versions.append(snapshot.to_json(), after=base.version)
        if self._on_publish:
            self._on_publish(self)
        return snapshot

    def append(
        self, df: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Append ``df``, creating the table if it does not exist. New columns are added to the schema."""
        base = self.snapshot()
        schema = self.schema_with(base, df.schema)
        return self.publish(
            base, [*base.parts, *self.stage(df).parts], schema, properties
        )

    def overwrite(
        self,
        df: DataFrame,
        subfolders: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Replace the table's data and schema. ``df`` may be derived from the table itself."""
        base = self.snapshot()
        staged = self.stage(df, subfolders=subfolders)
        return self.publish(base, staged.parts, staged.schema, properties)

    def clear(self) -> Snapshot:
        """Commit a version with no rows or properties. Existing data files are not deleted."""
        base = replace(self.snapshot(), properties={})
        return self.publish(base, [], base.schema)

    def take_over(self, rebuilt: Table) -> Snapshot:
        """Replace this table's data, properties and ``state`` with those of the ``rebuilt`` table."""
        source = rebuilt.snapshot()
        parts = [replace(part, added_in=0) for part in source.parts]
        properties = {_STATE: str(rebuilt.state)}
        return self.publish(
            replace(self.snapshot(), properties=source.properties),
            parts,
            source.schema,
            properties,
        )

    def attach(self, path: str) -> Snapshot:
        """Register external Parquet data in place. It is never modified: updates go to the table's own folder."""
        location = Location(self.spark, path)
        df = self.spark.read.parquet(escape_glob(location))
        base = self.snapshot()
        part = Part(
            str(location),
            df.schema,
            df.count(),
            *location.usage(),
            bool(location.folders()),
        )
        return self.publish(
            base, [*base.parts, part], self.schema_with(base, df.schema)
        )

    def schema_with(self, base: Snapshot, incoming_schema: StructType) -> StructType:
        """Return the table schema with any new columns appended. Existing columns cannot change name or type."""
        existing_fields = {old.name.lower(): old for old in base.schema}
        for new in incoming_schema:
            old = existing_fields.get(new.name.lower(), new)
            if old.name != new.name or not is_same_type(old.dataType, new.dataType):
                raise SchemaConflict(
                    f"{self.name} stores {old.simpleString()} and cannot take {new.simpleString()}"
                )
        return merge_fields(
            base.schema, incoming_schema.toNullable(), lambda old, new: old
        )

    def _partitions(
        self, output_dir: Location, schema: StructType, counts: Mapping[str, int]
    ) -> list[Part]:
        """Build one part per partition folder. If ``counts`` is incomplete, count rows from the Parquet footers."""
        folders = {
            unquote(folder.name.partition("=")[2]): folder
            for folder in output_dir.folders()
        }
        if counts.keys() != folders.keys():
            df = self.spark.read.schema(schema[:].add(_PARTITION, "string")).parquet(
                escape_glob(output_dir)
            )
            counts = dict(
                df.groupBy(F.coalesce(_PARTITION, F.lit(NULL_PARTITION_VALUE)))
                .count()
                .collect()
            )
        return [
            Part(str(path), schema, counts[name], *path.usage(), partition=name)
            for name, path in folders.items()
        ]


def _rows_per_partition() -> Column:
    """Aggregate (partition value, row count) pairs. Exact up to ``COUNTED_PARTITIONS``, as no counter is evicted."""
    partition_value = F.coalesce(
        F.nullif(F.col(_PARTITION).cast("string"), F.lit("")),
        F.lit(NULL_PARTITION_VALUE),
    )
    return F.call_function(
        "approx_top_k",
        partition_value,
        F.lit(COUNTED_PARTITIONS),
        F.lit(COUNTED_PARTITIONS),
    )
