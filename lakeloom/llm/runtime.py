"""Cluster runtime helpers for shipping operator code to executors and materializing tables in the shared folder."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.frames import (
    ROW_GROUP_BYTES,
    Materializer,
    estimate_size_bytes,
    materialize,
    estimate_task_count,
)
from lakeloom.llm.texts import SLICE_BYTES, slices
from lakeloom.session import session_settings, shared_folder
from lakeloom.storage.location import Location
from lakeloom.storage.scratch import scratch_tables

# Shuffle files are not needed once the result is materialized, but Spark would keep them until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Several copies of each batch are held off-heap, so Spark's default of 64 MiB is too large for wide text rows.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
MOST_TASKS = 100_000

Columns = Mapping[str, np.ndarray | pa.Array | list]

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, so that it only needs to be installed on the driver.

    Also lowers the Arrow batch size for the rest of the session, unless it is already configured.
    """
    if not spark.conf.get(BATCH_SETTING, None):
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    target = (
        Location(spark, shared_folder(spark))
        / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    target.publish_bytes(zip_buffer.getvalue())
    context.addPyFile(str(target))
    _prepared_contexts.add(context)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by the Unicode replacement character."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def row_key() -> Column:
    """Build a non-null key from the id and text hash, which distinguishes rows even with duplicate or null ids."""
    return F.concat_ws(
        ":",
        F.col("doc_id").cast("string"),
        F.hex(F.xxhash64(F.col("text").cast("string"))),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def map_text_slices(
    func: Callable[[pa.Array], Columns], schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column one slice at a time and return the results as a struct column.

    No other column leaves the JVM, and task memory scales with the slice size rather than the partition size.
    """
    prepare_workers(SparkSession.active())
    struct_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(struct_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            _batch(func(text_slice), schema).to_struct_array()
            for text_slice in slices(texts, slice_bytes)
        ]
        return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

    # Marked nondeterministic so the optimizer does not duplicate the UDF call in every filter and field that uses it.
    return F.arrow_udf(process_texts, struct_type).asNondeterministic()(
        valid_utf8_text()
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    prepare_workers(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (_batch(columns, schema) for columns in func(batches)),
        schema_ddl,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema_ddl: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns columns by name. The caller must bound the group size."""
    return df.groupBy(key).applyInArrow(
        make_arrow_table_function(func, schema_ddl), schema_ddl
    )


def make_arrow_table_function(
    func: Callable[[pa.Table], Columns], schema_ddl: str
) -> Callable[[pa.Table], pa.Table]:
    prepare_workers(SparkSession.active())
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return lambda group: pa.Table.from_batches([_batch(func(group), schema)])


def repartition_by_group(
    df: DataFrame, group_column: str, num_groups: int
) -> DataFrame:
    """Give each zero-based group id its own partition, or distribute groups evenly if they exceed ``MOST_TASKS``."""
    return df.repartitionById(min(num_groups, MOST_TASKS), group_column)


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition a small table that has too few files to use the available cores. Other tables are unchanged."""
    size_bytes = estimate_size_bytes(docs)
    num_tasks = estimate_task_count(docs.sparkSession, size_bytes)
    needs_repartition = (
        size_bytes < num_tasks * ROW_GROUP_BYTES
        and 0 < 2 * len(docs.inputFiles()) <= num_tasks
    )
    return docs.repartition(num_tasks) if needs_repartition else docs


def written(df: DataFrame, materializer: Materializer = materialize) -> DataFrame:
    """Truncate lineage by materializing ``df`` in the shared folder, where it survives executor loss."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materializer(df)


@contextmanager
def working_tables() -> Iterator[Materializer]:
    """Yield a materializer like ``written`` whose tables are deleted when the context exits."""
    with scratch_tables() as materializer:
        yield lambda df: written(df, materializer)


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )
