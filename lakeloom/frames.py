"""Helpers for safely sizing, repartitioning, caching and collecting DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.errors import TooManyRows
from lakeloom.session import scratch_folder

METADATA_ROW_LIMIT = 100_000

# Decoding this many on-disk bytes takes about as long as launching a task and writing its output file.
MIN_BYTES_PER_TASK = 256 * 1024
# For sources without size statistics, such as Kafka, Spark's default estimate is far larger than this.
MAX_SIZE_ESTIMATE_BYTES = 2**55
# Typical maximum size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024

Materializer = Callable[[DataFrame], DataFrame]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (total file size for a scan) without reading any data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_for_parallelism(
    rows: DataFrame, in_row_groups: bool = True
) -> DataFrame:
    """Repartition an under-partitioned or skewed DataFrame before expensive per-row work.

    A single row group or compressed file would otherwise be decoded by one task. The shuffle is skipped if the data
    is already well distributed or too small to benefit. If ``in_row_groups`` is False, checking the partition count
    is sufficient and no data is read.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    num_tasks = estimate_task_count(rows.sparkSession, size_bytes)
    if num_tasks == 1 or size_bytes > MAX_SIZE_ESTIMATE_BYTES:
        return rows
    may_be_skewed = in_row_groups and size_bytes < num_tasks * ROW_GROUP_BYTES
    needs_repartition = rows.rdd.getNumPartitions() < num_tasks or (
        may_be_skewed and _is_skewed(rows, num_tasks)
    )
    return rows.repartition(num_tasks) if needs_repartition else rows


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return a suitable task count for the given on-disk size, capped at the default parallelism."""
    return max(
        1, min(size_bytes // MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns in the same order."""
    return functools.reduce(lambda left, right: left.union(right), dfs)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "materialized")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def keeping() -> Iterator[Materializer]:
    """Yield a function that persists DataFrames for reuse, and unpersist them on exit.

    Lineage is preserved, so cached partitions are recomputed after executor loss.
    """
    with ExitStack() as stack:

        def persist(rows: DataFrame) -> DataFrame:
            stack.callback(rows.unpersist)
            return rows.persist()

        yield persist


def keep_nothing(rows: DataFrame) -> DataFrame:
    return rows


def collect_bounded(
    rows: DataFrame, description: str, limit: int = METADATA_ROW_LIMIT
) -> list[Row]:
    """Collect metadata such as watermarks or partition ids. Raises instead of truncating above ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooManyRows(f"expected at most {limit} {description}")
    return collected


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run report, without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _is_skewed(rows: DataFrame, num_tasks: int) -> bool:
    """Check for partition skew. Each row group is read by a single task, regardless of how its file is split."""
    partition_counts = rows.groupBy(F.spark_partition_id()).count()
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    return bool(total_rows) and max_rows > 2 * total_rows / num_tasks
