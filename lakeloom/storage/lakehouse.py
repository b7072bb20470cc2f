"""The lakehouse root directory, which contains all layers, their tables and the control table."""

from __future__ import annotations

import re
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakeloom.errors import DeclarationError, TableNotFound
from lakeloom.functions.columns import quoted
from lakeloom.storage.catalog import sync_to_catalog
from lakeloom.storage.control import ControlTable
from lakeloom.storage.location import Location
from lakeloom.storage.table import Table

LAYERS = ("bronze", "silver", "gold")
SYSTEM_FOLDER = "lakeloom.system"
WATERMARKS_TABLE = "silver.control.marks"

_NAME_PART = re.compile(r"\w[\w-]*")


class Lakehouse:
    """A collection of tables named ``catalog.schema.table`` and stored at ``<root>/<catalog>/<schema>/<table>``.

    If ``catalog_names`` is set, all tables and watermarks are registered in the session catalog for any Spark code to
    read. It is a template: ``{catalog}.{schema}.{table}``, or ``{catalog}_{schema}.{table}`` for the built-in catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_names: str | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.catalog_names = catalog_names
        self.system = self.root / SYSTEM_FOLDER
        self.control = ControlTable(
            spark,
            self.system / "marks",
            catalog_names and self.catalog_name(WATERMARKS_TABLE),
        )

    def set_up(self) -> Lakehouse:
        """Create the three catalogs and an empty control table if they do not exist.

        Also syncs all tables to the session catalog, in case it is new or a job was interrupted before syncing.
        """
        for layer in LAYERS:
            (self.root / layer).make_folder()
        self.control.create()
        for name in self.table_names() if self.catalog_names else ():
            self._show(self.table(name))
        return self

    def catalog_name(self, name: str) -> str:
        """Return the table's name in the session catalog."""
        if not self.catalog_names or not _is_table_name(name):
            return name
        return self.catalog_names.format_map(
            dict(zip(("catalog", "schema", "table"), name.split(".")))
        )

    def create_schema_of(self, table_name: str) -> None:
        """Create the table's catalog and schema if they do not exist."""
        catalog, schema, _ = split_table_name(table_name)
        (self.root / catalog / schema).make_folder()

    def table(self, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        catalog, schema, table = split_table_name(name)
        return Table(self.spark, name, self.root / catalog / schema / table, self._show)

    def existing_table(self, name: str) -> Table:
        if not self.holds(name):
            raise TableNotFound(name)
        return self.table(name)

    def holds(self, name: str) -> bool:
        return _is_table_name(name) and self.table(name).exists()

    def table_names(self) -> list[str]:
        names = [
            f"{catalog.name}.{schema.name}.{table.name}"
            for catalog in self.root.folders()
            for schema in catalog.folders()
            for table in schema.folders()
        ]
        return [name for name in names if self.holds(name)]

    def read(self, name: str) -> DataFrame:
        """Read a lakehouse table, falling back to a table or view in the session's catalogs."""
        if self.holds(name):
            return self.table(name).read()
        for candidate_name in dict.fromkeys((self.catalog_name(name), name)):
            with suppress(AnalysisException):
                if self.spark.catalog.tableExists(candidate_name):
                    return self.spark.read.table(candidate_name)
        raise TableNotFound(name)

    def create_views(self) -> None:
        """Register the current snapshot of each table ``a.b.c`` as the temporary view ``a_b_c``."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(
                quoted(name.replace(".", "_"))
            )

    def _show(self, table: Table) -> None:
        if self.catalog_names:
            sync_to_catalog(table, self.catalog_name(table.name))


def split_table_name(name: str) -> list[str]:
    if not _is_table_name(name):
        raise DeclarationError(
            f"'{name}' is not a table name of the form catalog.schema.table"
        )
    return name.split(".")


def _is_table_name(name: str) -> bool:
    parts = name.split(".")
    return len(parts) == 3 and all(_NAME_PART.fullmatch(part) for part in parts)
