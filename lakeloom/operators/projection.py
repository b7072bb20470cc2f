"""Apply a contract's column mapping: nested field extraction, renames and casts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lakeloom.functions.columns import any_of, find_field
from lakeloom.functions.conversion import is_safe_cast, convert
from lakeloom.operators.dedup import is_orderable
from lakeloom.operators.quality import known_procedures
from lakeloom.operators.watermark import SourceTimeColumn
from lakeloom.plans.contract import ColumnMapping, Contract
from lakeloom.plans.validation import require_valid

FAILED_COLUMNS = "failed_columns"


@dataclass(frozen=True, eq=False)
class MappedColumn:
    """Expressions that derive a destination column from the source. ``failed`` is None if the cast cannot fail."""

    name: str
    type: DataType
    raw: Column
    raw_type: DataType
    value: Column
    failed: Column | None
    stored_time: SourceTimeColumn | None


class Projection:
    """A contract's column mapping, validated and compiled against a source schema."""

    def __init__(self, contract: Contract, source: StructType):
        require_valid(contract, source, known_procedures())
        self.contract = contract
        self.columns = {
            mapping.destination: _compile_mapping(contract, mapping, source)
            for mapping in contract.columns
        }
        self.values = [
            mapped.value.alias(name) for name, mapped in self.columns.items()
        ]
        self.failures = {
            name: mapped.failed
            for name, mapped in self.columns.items()
            if mapped.failed is not None
        }
        self.any_failure = any_of(self.failures.values())

    def raw_values(self) -> list[Column]:
        """Return the uncast mapped columns and the names of those that fail to cast. Maps are serialized as JSON."""
        raw_columns = [
            (
                mapped.raw if is_orderable(mapped.raw_type) else F.to_json(mapped.raw)
            ).alias(name)
            for name, mapped in self.columns.items()
        ]
        failed_names = F.concat_ws(
            ",",
            *(F.when(cast_failed, name) for name, cast_failed in self.failures.items()),
        )
        return [*raw_columns, failed_names.alias(FAILED_COLUMNS)]


def project(df: DataFrame, contract: Contract) -> DataFrame:
    """Select the mapped columns in mapping order, handling cast failures according to ``on_cast_error``.

    In ``quarantine`` mode, rows with a failed cast are excluded; ``find_cast_failures`` returns them.
    """
    projection = Projection(contract, df.schema)
    if contract.options.on_cast_error == "fail":
        return df.select(
            *(
                _cast_or_raise(mapped, contract)
                for mapped in projection.columns.values()
            )
        )
    if contract.options.on_cast_error == "quarantine":
        # Drop rows with a generator: a filter would be pushed below the projection and evaluate every cast again.
        flagged_df = df.select(
            F.struct(*projection.values).alias("typed"),
            projection.any_failure.alias("failed"),
        )
        return flagged_df.selectExpr("inline(IF(failed, NULL, array(typed)))")
    return df.select(*projection.values)


def find_cast_failures(df: DataFrame, contract: Contract) -> DataFrame:
    """Return the rows where a non-null value fails to cast, with their raw values and the failed column names."""
    projection = Projection(contract, df.schema)
    return df.filter(projection.any_failure).select(*projection.raw_values())


def _compile_mapping(
    contract: Contract, mapping: ColumnMapping, source: StructType
) -> MappedColumn:
    field = find_field(source, mapping.source)
    raw = field.column
    target_type = contract.declared_type(mapping) if mapping.cast else field.type
    value = convert(raw, field.type, target_type, contract.options.plain_text)
    cast_failed = (
        None
        if is_safe_cast(field.type, target_type)
        else raw.isNotNull() & value.isNull()
    )
    source_time = SourceTimeColumn.of(
        raw, field.type, target_type, contract.options.plain_text
    )
    return MappedColumn(
        mapping.destination,
        target_type,
        raw,
        field.type,
        value,
        cast_failed,
        source_time,
    )


def _cast_or_raise(mapped: MappedColumn, contract: Contract) -> Column:
    if mapped.failed is None:
        return mapped.value.alias(mapped.name)
    error_prefix = f"contract '{contract.contract_id}': column {mapped.name} cannot hold the value "
    error = F.raise_error(F.concat(F.lit(error_prefix), mapped.raw.cast("string")))
    return F.when(mapped.failed, error).otherwise(mapped.value).alias(mapped.name)
