"""Control table that tracks each contract's incremental load watermark."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakeloom.frames import collect_bounded
from lakeloom.functions.conversion import convert
from lakeloom.operators.dedup import latest_per_key
from lakeloom.operators.watermark import serialize_watermark
from lakeloom.storage.catalog import CatalogTable
from lakeloom.storage.journal import Journal
from lakeloom.storage.location import Location, escape_glob

CONTROL_SCHEMA = (
    "destination_table string, contract_id string, watermark_column string, watermark_value string, "
    "watermark_type string, version bigint"
)


@dataclass(frozen=True)
class Watermark:
    """A contract's high-water mark. The value is stored as a string with its type to support any orderable column.

    ``source_version``, if set, is a version of ``source_table`` with no rows past the watermark. The next run
    can skip that version's files entirely.
    """

    contract_id: str
    destination_table: str
    watermark_column: str
    watermark_value: str | None
    watermark_type: str
    source_table: str | None = None
    source_version: int = 0
    version: int = 0

    def as_type(self, column_type: DataType) -> Column:
        """Return the watermark as a ``column_type`` literal. A failed cast fails the job rather than skipping rows."""
        if (
            self.watermark_value is None
            or self.watermark_type == column_type.simpleString()
        ):
            return F.lit(self.watermark_value).cast(column_type)
        stored_type = DataType.fromDDL(self.watermark_type)
        converted = convert(
            F.lit(self.watermark_value).cast(stored_type), stored_type, column_type
        )
        error_message = f"the mark of contract '{self.contract_id}' is no {column_type.simpleString()}; reset it"
        return F.coalesce(converted, F.raise_error(error_message))


class ControlTable:
    """A JSON table with one current row per contract.

    Each contract appends to its own directory. This avoids write contention, lets a job look up its watermark without
    a scan, and retains earlier watermarks as history. If ``catalog_name`` is set, the session catalog exposes the
    current rows under that name and all rows under ``<catalog_name>_history``.
    """

    def __init__(
        self, spark: SparkSession, location: Location, catalog_name: str | None = None
    ):
        self.spark = spark
        self.location = location
        self._current = catalog_name and CatalogTable(spark, catalog_name)
        self._history = catalog_name and CatalogTable(spark, f"{catalog_name}_history")

    def create(self) -> None:
        self.location.make_folder()
        if self._history:
            schema = DataType.fromDDL(CONTROL_SCHEMA)
            self._history.create(
                schema, "json OPTIONS (recursiveFileLookup true)", self.location
            )
            latest_query = f"SELECT max_by(struct(*), version) AS mark FROM {self._history.name} GROUP BY contract_id"
            columns = ", ".join(
                f"mark.{name}" for name in schema.names if name != "version"
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self._current.name} AS SELECT {columns} FROM ({latest_query})"
            )

    def get(self, contract_id: str) -> Watermark | None:
        """Return the contract's watermark, or None if it has none. An unreadable row is an error, not a first run."""
        document = self._journal(contract_id).latest()
        return Watermark(**document) if document else None

    def put(self, watermark: Watermark) -> bool:
        """Upsert the contract's watermark and return whether it changed."""
        changed = self._journal(watermark.contract_id).update(asdict(watermark))
        if changed and self._history and self._history.exists():
            self.spark.catalog.refreshTable(self._history.name)
        return changed

    def reset(self, contract_id: str) -> None:
        """Clear the watermark so that the contract's next run does a full load."""
        if watermark := self.get(contract_id):
            self.put(
                replace(
                    watermark, watermark_value=None, source_table=None, source_version=0
                )
            )

    def adopt(self, watermarks_df: DataFrame) -> None:
        """Import watermarks from another control table that has one row per contract."""
        value_type = watermarks_df.schema["watermark_value"].dataType
        value = serialize_watermark(F.col("watermark_value"), value_type)
        serialized_df = watermarks_df.select(
            "contract_id", "destination_table", "watermark_column", value
        )
        for row in collect_bounded(serialized_df, "marks"):
            self.put(Watermark(*row, watermark_type=value_type.simpleString()))

    def history(self) -> DataFrame:
        """Return the full watermark history, versioned per contract."""
        self.location.make_folder()
        return self.spark.read.json(
            escape_glob(self.location), CONTROL_SCHEMA, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        """Return the latest row for each contract."""
        return latest_per_key(self.history(), ["contract_id"], ["version"]).drop(
            "version"
        )

    def _journal(self, contract_id: str) -> Journal:
        return Journal.named(self.location, contract_id)
