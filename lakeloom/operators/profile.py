"""Column profiling, used to choose a contract's keys, required columns and string-cleaning procedures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeloom.errors import DeclarationError
from lakeloom.frames import union_all
from lakeloom.functions.columns import Field, find_field, quoted


def profile(
    df: DataFrame, column_paths: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact row, null and distinct counts, with one row per group and column.

    String columns also get ``padded_count`` (values with a leading or trailing space) and ``max_length`` in code
    points. Each column is scanned separately, because several distinct counts in one aggregate would multiply the rows.
    """
    fields = [find_field(df.schema, path) for path in column_paths]
    if None in fields:
        raise DeclarationError(
            f"there is no column '{column_paths[fields.index(None)]}' to profile"
        )
    return union_all([_profile_column(df, field, by) for field in fields])


def _profile_column(df: DataFrame, field: Field, by: Sequence[str]) -> DataFrame:
    group_columns = [quoted(name) for name in by]
    value_counts_df = df.groupBy(*group_columns, field.column.alias("_value")).agg(
        F.expr("count(*) AS _rows")
    )
    if field.type == StringType():
        padded_count_sql = (
            "sum(IF(startswith(_value, ' ') OR endswith(_value, ' '), _rows, 0))"
        )
        max_length_sql = "max(length(_value))"
    else:
        padded_count_sql = max_length_sql = "NULL"
    return value_counts_df.groupBy(*group_columns).agg(
        F.lit(field.path).alias("column_name"),
        F.expr("sum(_rows) AS row_count"),
        F.expr("sum(IF(_value IS NULL, _rows, 0)) AS null_count"),
        F.expr("count(_value) AS distinct_count"),
        F.expr(f"bigint({padded_count_sql}) AS padded_count"),
        F.expr(f"int({max_length_sql}) AS max_length"),
    )
