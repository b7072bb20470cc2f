"""SparkSession setup, shared executor storage and concurrent job execution."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from lakeloom.errors import LakeloomError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, so scans cannot skip old rows.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without this cap, a micro-batch runs one listing task per file, which costs far more than reading small files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. The library works with any session, regardless of time zone."""
    builder = SparkSession.builder.appName("lakeloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like ``session_settings``, but values already set on the session take precedence."""
    with _settings_lock:
        missing_settings = {
            key: value
            for key, value in settings.items()
            if not spark.conf.get(key, None)
        }
        with session_settings(spark, missing_settings):
            yield


def run_concurrently(
    func: Callable[[Item], Result], items: Sequence[Item], never_ending: int = 0
) -> list[Result]:
    """Run independent jobs concurrently so small ones do not leave the cluster idle. Results are in input order.

    ``never_ending`` is the number of jobs that run until stopped. Each adds a thread so it cannot starve the others.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS + never_ending) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise LakeloomError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


@functools.cache
def _local_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="lakeloom-")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
