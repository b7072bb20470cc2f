"""Maintenance jobs for tables built from many small writes: file compaction, and re-clustering for faster reads."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.frames import estimate_task_count
from lakeloom.functions.columns import column
from lakeloom.storage.table import Snapshot, Table

TARGET_FILE_BYTES = 256 * 1024 * 1024
SMALL_FILE_BYTES = 32 * 1024 * 1024


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> Snapshot:
    """Compact appended directories of small files. Others are untouched, so the cost scales with recent writes."""
    snapshot = table.snapshot()
    unpartitioned_parts = [
        part
        for part in snapshot.parts
        if not part.has_subfolders and not part.partition
    ]
    small_parts = [
        part
        for part in unpartitioned_parts
        if part.size < part.file_count * small_file_bytes
    ]
    num_files = math.ceil(sum(part.size for part in small_parts) / TARGET_FILE_BYTES)
    if sum(part.file_count for part in small_parts) <= num_files:
        return snapshot
    compacted = table.stage(
        table.scan(small_parts, snapshot.schema).coalesce(num_files)
    ).as_copy_of(small_parts)
    return table.publish(
        snapshot, [*snapshot.parts_except(small_parts), *compacted], snapshot.schema
    )


def rewrite_layout(
    table: Table, partition_by: Mapping[str, Column], sort_by: Sequence[str]
) -> Snapshot:
    """Rewrite the table with new partitioning and sort order. Readers see the old layout until the commit.

    ``partition_by`` adds partition columns with one directory per value, which enables partition pruning.
    Within a partition, each file covers a range of the ``sort_by`` columns, which suits keys and watermark columns.
    """
    snapshot = table.snapshot()
    df = table.scan(snapshot.parts, snapshot.schema).withColumns(partition_by)
    keys = [column(name) for name in (*partition_by, *sort_by)]
    num_tasks = max(
        math.ceil(snapshot.size / TARGET_FILE_BYTES),
        estimate_task_count(table.spark, snapshot.size),
    )
    # Use a row ID as the final range key so that skewed values are also split into evenly sized ranges.
    ranged_df = df.withColumn(
        "_place", F.monotonically_increasing_id()
    ).repartitionByRange(num_tasks, *keys, "_place")
    staged = table.stage(
        ranged_df.drop("_place").sortWithinPartitions(*keys),
        subfolders=list(partition_by),
    )
    return table.publish(snapshot, staged.as_copy_of(snapshot.parts), staged.schema)
