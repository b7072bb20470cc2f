"""Table registration in the session catalog, so that any Spark code can read tables by name.

These are external tables over directories that are fully written before registration. No statement in this module
copies, overwrites or deletes a file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeloom.errors import DeclarationError
from lakeloom.functions.columns import quoted
from lakeloom.functions.evolution import is_additive_change, is_same_type
from lakeloom.storage.location import Location
from lakeloom.storage.table import Snapshot, Table

# Each data directory of a lakehouse table is registered as one partition, indexed by this column.
PART_COLUMN = "_part"

_FOLDER = "lakeloom.folder"
_VERSION = "lakeloom.version"


class CatalogTable:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = quoted(*name.split("."))
        self._schema_name = quoted(*name.split(".")[:-1])

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.read.table(self.name)

    def details(self) -> dict[str, str]:
        """Return the ``DESCRIBE TABLE EXTENDED`` output keyed by label, such as ``Provider``."""
        return {
            label: value
            for label, value, _ in self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.name}"
            ).collect()
        }

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def create_schema(self) -> None:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema_name}")

    def create(self, schema: StructType, using: str, path: Location) -> None:
        self.create_schema()
        clauses = f"USING {using} LOCATION {sql_literal(path)} TBLPROPERTIES {_format_properties({_FOLDER: path})}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) {clauses}"
        )

    def alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def sync_to_catalog(table: Table, name: str) -> None:
    """Sync catalog table ``name`` to the table's current snapshot, using its description as the table comment.

    An append adds a partition and an overwrite updates a partition's location, each in a single statement. Directories
    that Spark cannot read directly with the current schema, because a column's type has changed, are rewritten first.
    """
    current, catalog_table = table.snapshot(), CatalogTable(table.spark, name)
    eligible = [
        p
        for p in current.parts
        if p.folder.startswith(f"{table.location}/") and not p.has_subfolders
    ]
    if parts_to_rewrite := current.parts_except(
        [p for p in eligible if is_additive_change(p.schema, current.schema)]
    ):
        rewritten_parts = table.stage(
            table.scan(parts_to_rewrite, current.schema)
        ).as_copy_of(parts_to_rewrite)
        current = table.publish(
            current,
            [*current.parts_except(parts_to_rewrite), *rewritten_parts],
            current.schema,
        )

    synced = _get_catalog_snapshot(table, catalog_table)
    if synced.version and not is_same_type(synced.schema, current.schema):
        table.spark.sql(f"DROP TABLE {catalog_table.name}")
        synced = Snapshot()
    if synced.version == current.version:
        return
    if not synced.version:
        schema = StructType([*current.schema, StructField(PART_COLUMN, IntegerType())])
        catalog_table.create(
            schema, f"parquet PARTITIONED BY ({PART_COLUMN})", table.location
        )
    partition_count = len(
        table.spark.sql(f"SHOW PARTITIONS {catalog_table.name}").collect()
    )
    # A skipped version means an earlier sync was interrupted, so any partition's location may have changed.
    registered = (
        set(enumerate(p.folder for p in synced.parts))
        if synced.version == current.version - 1
        else set()
    )
    for index, part in enumerate(current.parts):
        if index >= partition_count:
            catalog_table.alter(
                f"ADD PARTITION ({PART_COLUMN} = {index}) LOCATION {sql_literal(part.folder)}"
            )
        elif (index, part.folder) not in registered:
            catalog_table.alter(
                f"PARTITION ({PART_COLUMN} = {index}) SET LOCATION {sql_literal(part.folder)}"
            )
    for index in reversed(range(len(current.parts), partition_count)):
        catalog_table.alter(f"DROP PARTITION ({PART_COLUMN} = {index})")
    comment = current.properties.get("description") or ""
    catalog_table.alter(
        f"SET TBLPROPERTIES {_format_properties({'comment': comment, _VERSION: current.version})}"
    )


def sql_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _get_catalog_snapshot(table: Table, catalog_table: CatalogTable) -> Snapshot:
    if not catalog_table.exists():
        return Snapshot()
    properties = catalog_table.properties()
    if properties.get(_FOLDER) != str(table.location):
        raise DeclarationError(
            f"the catalog already has a table {catalog_table.name}, which is not {table.name}"
        )
    return table.snapshot(int(properties.get(_VERSION, 0)))


def _format_properties(properties: Mapping[str, object]) -> str:
    return (
        "("
        + ", ".join(
            f"{sql_literal(key)} = {sql_literal(value)}"
            for key, value in properties.items()
        )
        + ")"
    )
