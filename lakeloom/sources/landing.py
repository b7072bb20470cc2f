"""Landing zones: locate raw files awaiting ingestion and stream them as text.

Files are either stored in folders or packed into Parquet bundles with one row per file. Bundles are intended for
feeds that send millions of single-record files, where listing and opening each file would dominate the runtime.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lakeloom.frames import (
    Materializer,
    estimate_size_bytes,
    materialize,
    repartition_for_parallelism,
)
from lakeloom.functions.conversion import is_blank
from lakeloom.functions.utc import instant_to_utc
from lakeloom.operators.lookup import lookup_join
from lakeloom.plans.spec import IngestSpec

BUNDLE_SCHEMA = "file_path string, folder string, load_no int, landed_at timestamp_ntz, content string"

# By default Spark silently skips files modified over a week before the newest one, which can affect moved files.
UNLIMITED_FILE_AGE = "36500d"
# By default a backlog of files is committed in batches of this size, so that an interruption loses little work.
BATCH_BYTES_PER_CORE = 1024**3
# Below this many bytes per task, the overhead of opening files outweighs the time spent reading them.
TINY_FILES_TASK_BYTES = 4 * 1024**2

_LINE_END = r"\r?\n"


class Landing(ABC):
    """Base landing zone. Streams have columns ``raw`` and ``origin``, a struct with the ``file_path`` when needed."""

    one_record_per_file = False

    @abstractmethod
    def folder(self, spec: IngestSpec) -> str:
        """Return the path to the spec's files, for formats that Spark reads directly."""

    @abstractmethod
    def files(self, spark: SparkSession, spec: IngestSpec) -> DataFrame:
        """Return a stream with one row per file."""

    @abstractmethod
    def text(self, spark: SparkSession, spec: IngestSpec) -> DataFrame:
        """Stream file contents at the most efficient granularity, as input to ``lines`` or ``headed_lines``."""

    @abstractmethod
    def lines(self, batch_df: DataFrame) -> DataFrame:
        """Return one row per non-blank line, repartitioned for parallelism."""

    @abstractmethod
    def headed_lines(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ``header`` (first line) per ``file_path``, and the remaining ``lines`` with their ``header``."""

    def has_folders(self, spec: IngestSpec) -> bool:
        """Return whether the spec's files are in physical folders, whose names may encode partition columns."""
        return True

    def gathered(self, batch_df: DataFrame, materializer: Materializer) -> DataFrame:
        """Coalesce and materialize the batch if needed, to make rescans cheap and avoid writing many small files."""
        return batch_df


class FolderLanding(Landing):
    """Reads plain files, splitting large ones across tasks. A relative ``source_path`` resolves against ``root``."""

    def __init__(self, root: str | None = None):
        self.root = root

    def folder(self, spec: IngestSpec) -> str:
        path = spec.required("source_path")
        is_absolute = path.startswith("/") or ":/" in path
        return (
            path if is_absolute or not self.root else f"{self.root.rstrip('/')}/{path}"
        )

    def files(self, spark: SparkSession, spec: IngestSpec) -> DataFrame:
        files_df = file_stream(spark, spec).text(self.folder(spec), wholetext=True)
        return files_df.select(
            file_origin(spec), _strip_byte_order_mark("value").alias("raw")
        )

    def text(self, spark: SparkSession, spec: IngestSpec) -> DataFrame:
        lines_df = file_stream(spark, spec).text(self.folder(spec))
        position_columns = (
            ["_metadata.file_path", "_metadata.file_block_start"]
            if spec.flag("header")
            else []
        )
        return lines_df.select(
            file_origin(spec), F.col("value").alias("raw"), *position_columns
        ).filter(~is_blank(F.col("raw")))

    def lines(self, batch_df: DataFrame) -> DataFrame:
        return repartition_for_parallelism(batch_df, in_row_groups=False)

    def headed_lines(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Every scan of a batch reads the same splits in the same order, so line positions are deterministic.
        position = F.struct(
            "file_block_start", F.monotonically_increasing_id().alias("line")
        )
        indexed_df = batch_df.select(
            "origin", "raw", "file_path", position.alias("place")
        )
        header_aggs = F.min("place").alias("top"), F.min_by("raw", "place").alias(
            "header"
        )
        headers_df = materialize(indexed_df.groupBy("file_path").agg(*header_aggs))
        data_lines_df = lookup_join(
            repartition_for_parallelism(indexed_df, in_row_groups=False),
            headers_df,
            ["file_path"],
        ).filter("NOT place <=> top")
        return headers_df.drop("top"), data_lines_df.select("origin", "raw", "header")

    def gathered(self, batch_df: DataFrame, materializer: Materializer) -> DataFrame:
        target_partitions = estimate_size_bytes(batch_df) // TINY_FILES_TASK_BYTES
        if batch_df.rdd.getNumPartitions() <= target_partitions:
            return batch_df
        return materializer(
            batch_df.coalesce(
                max(
                    target_partitions,
                    batch_df.sparkSession.sparkContext.defaultParallelism,
                )
            )
        )


class BundleLanding(Landing):
    """Reads files packed into the Parquet bundles at ``bundles``, a folder or glob pattern.

    A ``source_path`` such as ``raw/contacts/`` selects the files in folder ``contacts``, and ``raw/`` selects all.
    Parquet files are never bundled; ``parquet_folders`` is their path template, with a ``{folder}`` placeholder.
    """

    one_record_per_file = True

    def __init__(self, bundles: str, parquet_folders: str = "{folder}"):
        self.bundles = bundles
        self.parquet_folders = parquet_folders

    def folder(self, spec: IngestSpec) -> str:
        return self.parquet_folders.replace("{folder}", self._folder_name(spec))

    def has_folders(self, spec: IngestSpec) -> bool:
        return spec.format == "parquet"

    def files(self, spark: SparkSession, spec: IngestSpec) -> DataFrame:
        return self.unpack(
            file_stream(spark, spec).schema(BUNDLE_SCHEMA).parquet(self.bundles), spec
        )

    def text(self, spark: SparkSession, spec: IngestSpec) -> DataFrame:
        return self.files(spark, spec)

    def lines(self, batch_df: DataFrame) -> DataFrame:
        return self._split_lines(repartition_for_parallelism(batch_df)).select(
            "origin", "raw"
        )

    def headed_lines(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        header = F.split(_strip_leading_blank_lines(), _LINE_END, limit=2)[0]
        headers_df = batch_df.select("origin.file_path", header.alias("header")).filter(
            ~is_blank(F.col("raw"))
        )
        return headers_df, self._split_lines(
            repartition_for_parallelism(batch_df)
        ).filter("line > 0").select("origin", "raw", "header")

    def unpack(self, bundles_df: DataFrame, spec: IngestSpec) -> DataFrame:
        """Select the spec's files from the bundle rows, as ``origin`` and ``raw`` columns."""
        folder = self._folder_name(spec)
        file_size = F.octet_length("content").cast("bigint").alias("file_bytes")
        origin = F.struct(
            "file_path", "landed_at", file_size, "folder", "load_no"
        ).alias("origin")
        selected_df = (
            bundles_df.filter(F.col("folder") == folder) if folder else bundles_df
        )
        return selected_df.select(origin, F.col("content").alias("raw"))

    @staticmethod
    def _split_lines(files_df: DataFrame) -> DataFrame:
        return (
            files_df.select(
                "origin",
                F.split(_strip_leading_blank_lines(), _LINE_END).alias("lines"),
            )
            .withColumn("header", F.col("lines")[0])
            .select(
                "origin", "header", F.posexplode_outer("lines").alias("line", "raw")
            )
            .filter(~is_blank(F.col("raw")))
        )

    @staticmethod
    def _folder_name(spec: IngestSpec) -> str:
        return spec.required("source_path").strip("/").partition("/")[2]


def file_stream(spark: SparkSession, spec: IngestSpec) -> DataStreamReader:
    """Create a stream reader with recursive file lookup and the spec's batch size limits."""
    max_files = spec.setting("max_files_per_trigger")
    default_max_bytes = (
        None
        if max_files
        else BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    options = {
        "maxFilesPerTrigger": max_files,
        "maxBytesPerTrigger": spec.setting("max_bytes_per_trigger", default_max_bytes),
        "maxFileAge": spec.setting("max_file_age", UNLIMITED_FILE_AGE),
        "pathGlobFilter": spec.setting("file_pattern"),
        "recursiveFileLookup": "true",
    }
    return spark.readStream.options(
        **{name: value for name, value in options.items() if value}
    )


def file_origin(spec: IngestSpec) -> Column:
    """Build the ``origin`` column for rows that Spark reads directly from a source file.

    Spark computes all columns of a stream, even those a batch does not use. So unless the spec needs the full origin,
    the struct contains only the path, and is populated only when that path may contain a partition column.
    """
    uri = F.col("_metadata.file_path")
    path = F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
    if not spec.needs_origin:
        return F.when(uri.contains("="), F.struct(path.alias("file_path"))).alias(
            "origin"
        )
    return F.struct(
        path.alias("file_path"),
        instant_to_utc(F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.col("_metadata.file_size").alias("file_bytes"),
    ).alias("origin")


def _strip_leading_blank_lines() -> Column:
    """Strip the byte order mark and leading blank lines from the ``raw`` column."""
    return F.regexp_replace("raw", r"\A\x{FEFF}?(?:\s*\n)?", "")


def _strip_byte_order_mark(column_name: str) -> Column:
    """Strip the byte order mark, which Spark removes when reading by line but not when reading whole files."""
    return F.regexp_replace(column_name, r"\A\x{FEFF}", "")
