"""DuckDB reference queries that define the jobs' expected results independently of Spark."""

from __future__ import annotations

from importlib import resources
from importlib.resources.abc import Traversable
from string import Template

SHARED_FOLDER = "inputs"


def load_expected_queries() -> dict[str, str]:
    """Return the reference queries keyed by job name. They read from views named after the input tables.

    A query can use ``$name`` to inline the subquery in ``inputs/name.sql``, such as the parsed position files.
    """
    package = resources.files(__package__)
    subqueries = {
        name: f"(\n{sql})"
        for name, sql in _read_sql_files(package / SHARED_FOLDER).items()
    }
    folders = [
        folder
        for folder in package.iterdir()
        if folder.is_dir() and folder.name != SHARED_FOLDER
    ]
    queries = {
        name: sql for folder in folders for name, sql in _read_sql_files(folder).items()
    }
    return {
        name: Template(queries[name]).safe_substitute(subqueries)
        for name in sorted(queries)
    }


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    files = [file for file in folder.iterdir() if file.name.endswith(".sql")]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
