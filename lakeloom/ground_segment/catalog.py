"""Job discovery for the ground segment."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

discover_jobs = ("ingest", "loads", "quality", "reports", "streams")

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return every function in the job packages with the signature ``(spark, data_dir)``, keyed by name."""
    packages = [
        importlib.import_module(f"{__package__}.{name}") for name in discover_jobs
    ]
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
