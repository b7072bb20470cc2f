"""Range checks whose bounds are learned from data rather than configured."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.columns import column, quoted
from lakeloom.operators.aggregate import QUANTILE_ACCURACY
from lakeloom.operators.lookup import lookup_join


def learn_ranges(
    df: DataFrame, by: Sequence[str], value_column: str, tail_fraction: float = 0.01
) -> DataFrame:
    """Return each group's ``training_rows`` and its ``low`` and ``high`` bounds, excluding ``tail_fraction`` per side.

    The bounds are approximate quantiles from mergeable sketches, so they are robust to outliers and no group is sorted
    in a single task.
    """
    bounds = F.percentile_approx(
        quoted(value_column), [tail_fraction, 1 - tail_fraction], QUANTILE_ACCURACY
    )
    grouped = df.groupBy(*map(quoted, by))
    return grouped.agg(
        F.count(quoted(value_column)).alias("training_rows"),
        bounds[0].alias("low"),
        bounds[1].alias("high"),
    )


def check_ranges(
    df: DataFrame, ranges_df: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Add the group's bounds and an ``out_of_range`` flag to each row. Rows whose group has no range are dropped."""
    joined_df = lookup_join(
        df, ranges_df.select(*map(quoted, by), "low", "high"), by, "inner"
    )
    return joined_df.withColumn(
        "out_of_range", ~column(value_column).between(F.col("low"), F.col("high"))
    )
