"""Transform and deduplicate a source batch according to its contract, and stage it for the target silver table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeloom.errors import DuplicateKeys, UnconvertibleValues
from lakeloom.functions.columns import any_of, all_not_null, quoted
from lakeloom.operators.dedup import latest_per_key
from lakeloom.operators.projection import Projection
from lakeloom.operators.quality import apply_procedures, drop_missing_required
from lakeloom.operators.watermark import serialize_watermark
from lakeloom.plans.contract import Contract
from lakeloom.storage.control import Watermark
from lakeloom.storage.table import StagedWrite, Table
from lakeloom.storage.upsert import require_key_derived_partitioning

REJECT_REASON_COLUMN = "reject_reason"

_COUNT_EXPRS = {
    "_read": "count(*)",
    "_failures": "count_if(_reason = 'unconvertible')",
    "_versions": "count_if(_accepted)",
}


@dataclass(frozen=True)
class StagedBatch:
    """A staged write and its metrics. The maximum watermarks are serialized and never below the starting watermark."""

    staged: StagedWrite
    rows_read: int
    rows_rejected: int
    newest_read: str | None
    newest_written: str | None
    watermark_type: str


def stage_batch(
    df: DataFrame,
    projection: Projection,
    table: Table,
    watermark: Watermark,
    stamps: Mapping[str, Any],
) -> StagedBatch:
    """Map columns, deduplicate, drop incomplete rows, clean and stage a batch in one scan and one shuffle.

    Input metrics are aggregated per key before the shuffle and observed after it, so they need no extra pass
    and stay exact when tasks are retried.
    """
    contract = projection.contract
    options = projection.contract.options
    watermark_col = projection.columns.get(contract.watermark_column)
    watermark_type = watermark_col.type if watermark_col else StringType()

    def max_watermark(name: str) -> Column:
        value = (
            F.greatest(F.max(quoted(name)), watermark.as_type(watermark_type))
            if watermark_col
            else F.lit(None)
        )
        return serialize_watermark(value, watermark_type).alias("newest")

    observation = Observation()
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_EXPRS]
    batch_df = _finalize_rows(
        _deduplicate_with_metrics(df, projection).observe(
            observation, *sums, max_watermark("_newest")
        ),
        contract,
        stamps,
    )
    table.schema_with(table.snapshot(), batch_df.schema)
    require_key_derived_partitioning(batch_df, contract.keys, options.partition_by)
    staged = table.stage(
        batch_df, [max_watermark(contract.watermark_column)], options.partition_by
    )

    metrics = observation.get
    rows_read, cast_failures, rows_accepted = (metrics[name] for name in _COUNT_EXPRS)
    with staged.discarded_on_error():
        if cast_failures and options.on_cast_error == "fail":
            raise UnconvertibleValues(
                contract.contract_id,
                rows_read,
                cast_failures,
                _count_failures_by_column(df, projection),
            )
        _require_distinct_keys(table, staged, contract)
    max_watermarks = metrics["newest"], staged.metrics["newest"]
    return StagedBatch(
        staged,
        rows_read,
        rows_read - rows_accepted,
        *max_watermarks,
        watermark_type.simpleString(),
    )


def transform_batch(df: DataFrame, projection: Projection) -> DataFrame:
    """Return the rows ``stage_batch`` would write, minus audit columns. Rejected rows are dropped without raising."""
    return _finalize_rows(
        _deduplicate_with_metrics(df, projection), projection.contract, stamps={}
    )


def get_rejected_rows(df: DataFrame, projection: Projection) -> DataFrame:
    """Return the rows ``stage_batch`` rejects, with the raw values of their mapped columns and the reject reason."""
    validated_df = df.select(
        *projection.raw_values(), _reject_reason(projection).alias(REJECT_REASON_COLUMN)
    )
    return validated_df.filter(F.col(REJECT_REASON_COLUMN).isNotNull())


def _deduplicate_with_metrics(df: DataFrame, projection: Projection) -> DataFrame:
    """Return the latest row per key, preferring accepted rows, with metrics aggregated over all rows for that key."""
    contract = projection.contract
    typed_df = df.select(
        *projection.values, _reject_reason(projection).alias("_reason")
    )
    typed_df = typed_df.withColumn("_accepted", F.expr("_reason IS NULL"))
    if contract.options.clean_first:
        typed_df = apply_procedures(typed_df, contract)
    metric_exprs = dict(_COUNT_EXPRS)
    if contract.watermark_column:
        metric_exprs["_newest"] = f"max({quoted(contract.watermark_column)})"
    return latest_per_key(
        typed_df, contract.keys, ["_accepted", *contract.ranking], metric_exprs
    )


def _reject_reason(projection: Projection) -> Column:
    """Build an expression for a source row's reject reason, which is null if the row is accepted."""
    contract = projection.contract
    reasons = []
    if contract.options.on_cast_error != "null":
        reasons.append(F.when(projection.any_failure, "unconvertible"))
    if contract.options.null_keys == "quarantine":
        reasons.append(
            F.when(
                any_of(projection.columns[key].value.isNull() for key in contract.keys),
                "null_key",
            )
        )
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def _finalize_rows(
    latest_df: DataFrame, contract: Contract, stamps: Mapping[str, Any]
) -> DataFrame:
    options = contract.options
    version_count_cols = (
        [F.col("_versions").alias(options.versions_column)]
        if options.versions_column
        else []
    )
    df = latest_df.filter("_accepted").select(
        *map(quoted, contract.column_names), *version_count_cols
    )
    df = drop_missing_required(df, contract)
    if options.null_keys == "drop":
        df = df.filter(all_not_null(contract.keys))
    if not options.clean_first:
        df = apply_procedures(df, contract)
    return df.withColumns({name: F.lit(value) for name, value in stamps.items()})


def _count_failures_by_column(df: DataFrame, projection: Projection) -> dict[str, int]:
    counts = df.agg(
        *(F.count_if(failed) for failed in projection.failures.values())
    ).first()
    return {name: count for name, count in zip(projection.failures, counts) if count}


def _require_distinct_keys(
    table: Table, staged: StagedWrite, contract: Contract
) -> None:
    """Raise if cleaning a key column after deduplication produced duplicate keys, which an upsert cannot resolve."""
    cleaned_cols = {name for _, names in contract.procedures for name in names}
    if contract.options.clean_first or cleaned_cols.isdisjoint(contract.keys):
        return
    keyed_df = table.read_staged(staged).filter(all_not_null(contract.keys))
    key_counts_df = keyed_df.groupBy(*map(quoted, contract.keys)).agg(
        F.count("*").alias("_rows")
    )
    if duplicate_key := key_counts_df.filter("_rows > 1").drop("_rows").first():
        raise DuplicateKeys(contract.contract_id, duplicate_key.asDict())
