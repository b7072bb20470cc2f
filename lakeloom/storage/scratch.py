"""Temporary storage for a job's intermediate results, with automatic cleanup."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from lakeloom.frames import Materializer
from lakeloom.session import shared_folder
from lakeloom.storage.location import Location, escape_glob


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to the shared directory and reads it back. Files are deleted on exit.

    Materialized data survives executor loss, and its size is known when Spark decides whether to broadcast it.
    """
    with ExitStack() as cleanup_stack:

        def materialize(df: DataFrame) -> DataFrame:
            spark = df.sparkSession
            temp_dir = Location(spark, shared_folder(spark)).new_folder()
            cleanup_stack.callback(temp_dir.remove)
            df.write.parquet(str(temp_dir.location))
            return spark.read.schema(df.schema).parquet(escape_glob(temp_dir.location))

        yield materialize
