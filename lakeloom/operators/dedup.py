"""Deduplication operators: latest row per key and skew-safe multiset difference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from lakeloom.functions.columns import quoted

COPIES_PER_CHUNK = 10_000

_LATEST_ROW_COLUMN = "_latest_row"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. Nulls rank lowest, and null keys group together.

    Ties are broken by the remaining columns in schema order, so task retries are deterministic. Using an aggregate
    instead of a window leaves one row per key per task before the shuffle, even for hot keys.
    ``extra_aggs`` adds named SQL aggregates computed over all rows of each key.
    """
    schema = df.schema
    extra_aggs = extra_aggs or {}
    value_cols = [
        name for name in dict.fromkeys([*order_by, *schema.names]) if name not in keys
    ]
    orderable_cols = [
        name for name in value_cols if is_orderable(schema[name].dataType)
    ]
    row_struct, sort_struct = (
        f"struct({', '.join(map(quoted, names))})"
        for names in (value_cols, orderable_cols)
    )
    latest_row_sql = (
        f"max({row_struct})"
        if row_struct == sort_struct
        else f"max_by({row_struct}, {sort_struct})"
    )
    return (
        df.groupBy(*map(quoted, keys))
        .agg(
            *(
                F.expr(f"{sql} AS {name}")
                for name, sql in {
                    _LATEST_ROW_COLUMN: latest_row_sql,
                    **extra_aggs,
                }.items()
            )
        )
        .selectExpr(
            *(
                quoted(name) if name in keys else quoted(_LATEST_ROW_COLUMN, name)
                for name in schema.names
            ),
            *extra_aggs,
        )
    )


def except_all_skew_safe(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the multiset difference of ``df`` minus ``existing_df``, preserving duplicates.

    Equivalent to ``exceptAll``, but generates a row's duplicates across multiple tasks instead of in a single task.
    """
    columns = [quoted(name) for name in df.columns]
    signed_df = df.withColumn("_copies", F.lit(1)).union(
        existing_df.withColumn("_copies", F.lit(-1))
    )
    net_counts_df = (
        signed_df.groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
    )
    chunks_df = net_counts_df.withColumn(
        "_from", F.expr(f"explode_outer(sequence(1, _copies, {COPIES_PER_CHUNK}))")
    )
    copy_index = F.expr(
        f"explode(sequence(_from, least(_from + {COPIES_PER_CHUNK - 1}, _copies)))"
    )
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.withColumn("_copy", copy_index).select(*columns)


def is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
