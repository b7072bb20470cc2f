"""Shared context for the ground segment's jobs: input tables, metadata and a scratch lakehouse."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.frames import collect_bounded
from lakeloom.layers.bronze import BronzeIngest
from lakeloom.plans.metadata import Metadata
from lakeloom.plans.spec import IngestSpec
from lakeloom.session import scratch_folder, run_concurrently
from lakeloom.sources.environment import Sources
from lakeloom.sources.landing import BundleLanding
from lakeloom.sources.registry import StaticSchemaRegistry
from lakeloom.sources.topics import TopicArchive
from lakeloom.storage.lakehouse import Lakehouse
from lakeloom.storage.location import escape_glob
from lakeloom.storage.table import Table

METADATA = Metadata.from_package(resources.files(__package__) / "metadata")

# The position feed's contract id, as stored in the control table.
POSITIONS_CONTRACT_ID = "1"

# Jobs take a fixed run time instead of reading the system clock, so their results are reproducible.
RUN_TIME = datetime(2026, 1, 2, 0, 45, 1)


class Load(NamedTuple):
    """One load of a table, with the cumulative rows up to and including it and the time of the next nightly run."""

    number: int
    rows: DataFrame
    arrived: DataFrame
    run_time: datetime


class Site:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._inputs: dict[str, DataFrame] = {}

    @functools.cached_property
    def lake(self) -> Lakehouse:
        return Lakehouse(self.spark, scratch_folder(self.spark, "lakehouse")).set_up()

    @functools.cached_property
    def registry(self) -> StaticSchemaRegistry:
        return StaticSchemaRegistry.from_table(self.read("avro_schemas"))

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._inputs:
            self._inputs[name] = self.spark.read.parquet(escape_glob(self.path(name)))
        return self._inputs[name]

    def topic(self, name: str, spec: IngestSpec) -> DataFrame:
        """Read the messages for the spec's Kafka topic from an input table."""
        return self.read(name).filter(F.col("topic") == spec.required("kafka_topic"))

    def attach(self, name: str, table_name: str | None = None) -> Table:
        """Register an input table in the lakehouse (in bronze by default) without copying its data."""
        table = self.lake.table(table_name or f"bronze.dbo.{name}")
        table.attach(self.path(name))
        return table

    def attach_all(self, inputs: Mapping[str, str]) -> None:
        """Attach input tables concurrently. ``inputs`` maps lakehouse table names to input table names."""
        tables = [self.lake.table(table_name) for table_name in inputs]
        run_concurrently(
            lambda table: table.attach(self.path(inputs[table.name])), tables
        )

    def loads(self, name: str) -> Iterator[Load]:
        """Yield the loads of an input table in ``load_no`` order."""
        df = self.read(name)
        load_numbers = sorted(
            load_no
            for (load_no,) in collect_bounded(
                df.select("load_no").distinct(), "deliveries"
            )
        )
        for day_offset, load_no in enumerate(load_numbers):
            load_df = df.filter(F.col("load_no") == load_no)
            cumulative_df = df.filter(F.col("load_no") <= load_no)
            yield Load(
                load_no, load_df, cumulative_df, RUN_TIME + timedelta(days=day_offset)
            )

    def sources(self, *file_tables: str, avro: bool = False) -> Sources:
        """Expose the input tables as ingest sources: landing file bundles, Parquet folders and topic archives."""
        return Sources(
            BundleLanding(
                self._pattern(*file_tables), parquet_folders=self._pattern("{folder}")
            ),
            TopicArchive(
                self._pattern("json_messages"), avro_path=self._pattern("avro_messages")
            ),
            self.registry if avro else None,
        )

    def ingest(self, spec: IngestSpec, sources: Sources, runs: int = 1) -> BronzeIngest:
        """Run a triggered ingest ``runs`` times. Runs after the first find no new data."""
        ingest = BronzeIngest(self.lake, spec, sources)
        for _ in range(runs):
            ingest.run()
        return ingest

    def _pattern(self, *names: str) -> str:
        """Build a glob for these tables. Unlike a plain path, it lets a stream read either a file or a directory."""
        return (
            escape_glob(self.data_dir)
            + "/{"
            + ",".join(f"{name}.parquet" for name in names)
            + "}"
        )
