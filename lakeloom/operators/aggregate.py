"""Compute a report from its definition over a batch or streaming DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import column, quoted
from lakeloom.operators.dedup import is_orderable
from lakeloom.plans.report import Measure, Report

LEVEL_COLUMN = "level"

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000

_EXACT_AGGREGATES = {
    "count": F.count,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "avg": F.avg,
    "count_distinct": F.count_distinct,
}
# Functions that merge partial aggregates at the finest grain into a subtotal.
_MERGE_AGGREGATES = {
    "count": F.sum,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "approx_distinct": F.hll_union_agg,
}


def aggregate(df: DataFrame, report: Report) -> DataFrame:
    """Return one row per group with the grouping columns, measures and derived columns, in that order.

    With subtotals, a leading ``level`` column distinguishes rolled-up columns from actual nulls. For a rollup it is
    the number of rolled-up columns. For a cube it is a bitmask with the first grouping column as the highest bit.
    """
    input_aliases = {
        sql: f"_input_{index}"
        for index, sql in enumerate(dict.fromkeys(m.input_sql for m in report.measures))
    }
    input_df = select_groups(
        df, report, *(F.expr(sql).alias(name) for sql, name in input_aliases.items())
    )
    input_cols = {
        measure: input_aliases[measure.input_sql] for measure in report.measures
    }
    group_cols = [quoted(name) for name in report.groups]

    grand_total_only = (
        report.subtotals != "none"
        and report.total_if_empty
        and select_groups(df, report).isEmpty()
    )
    non_mergeable = [
        measure.function
        for measure in report.measures
        if measure.function not in _MERGE_AGGREGATES
    ]
    can_pre_aggregate = not non_mergeable or (
        non_mergeable == ["count_distinct"] and is_orderable(input_df.schema)
    )
    if report.subtotals != "none" and can_pre_aggregate and not df.isStreaming:
        input_df, agg_exprs = _pre_aggregate(
            input_df,
            group_cols,
            input_cols,
            F.lit(0) if grand_total_only else F.grouping_id(),
        )
    else:
        agg_exprs = {
            measure: _aggregate_measure(measure, input_cols) for measure in input_cols
        }
    measure_cols = [
        (
            F.hll_sketch_estimate(expr)
            if measure.function == "approx_distinct"
            else expr
        ).alias(measure.name)
        for measure, expr in agg_exprs.items()
    ]
    if grand_total_only:
        level = F.lit(
            2 ** len(group_cols) - 1 if report.subtotals == "cube" else len(group_cols)
        )
        null_group_cols = [F.first(column(name)).alias(name) for name in report.groups]
        result_df = input_df.agg(
            level.alias(LEVEL_COLUMN), *null_group_cols, *measure_cols
        )
    elif report.subtotals == "cube":
        result_df = input_df.cube(*group_cols).agg(
            F.grouping_id().cast("int").alias(LEVEL_COLUMN), *measure_cols
        )
    elif report.subtotals == "rollup":
        result_df = input_df.rollup(*group_cols).agg(
            F.bit_count(F.grouping_id()).alias(LEVEL_COLUMN), *measure_cols
        )
    else:
        result_df = input_df.groupBy(*group_cols).agg(*measure_cols)
    output_cols = map(
        quoted, [*key_columns(report), *(measure.name for measure in report.measures)]
    )
    return result_df.select(*output_cols).withColumns(
        {name: F.expr(sql) for name, sql in report.derived.items()}
    )


def key_columns(report: Report) -> list[str]:
    """Return the columns that uniquely identify a report row."""
    return (
        list(report.groups)
        if report.subtotals == "none"
        else [LEVEL_COLUMN, *report.groups]
    )


def select_groups(df: DataFrame, report: Report, *extra_cols: Column) -> DataFrame:
    """Apply the report's filter and select its grouping columns, followed by ``extra_cols``."""
    filtered_df = df.filter(report.where) if report.where else df
    return filtered_df.select(
        *(F.expr(sql).alias(name) for name, sql in report.groups.items()), *extra_cols
    )


def _aggregate_measure(measure: Measure, input_cols: Mapping[Measure, str]) -> Column:
    input_col = input_cols[measure]
    if measure.function == "approx_distinct":
        return F.hll_sketch_agg(
            F.expr(f"CASE WHEN {input_col} IS NOT NULL THEN xxhash64({input_col}) END"),
            SKETCH_BITS,
        )
    if measure.function == "approx_quantile":
        # Request all quantiles of a column at once so that its measures share one sketch.
        quantiles = [
            other.quantile
            for other in input_cols
            if other.quantile is not None and input_cols[other] == input_col
        ]
        return F.percentile_approx(input_col, quantiles, QUANTILE_ACCURACY)[
            quantiles.index(measure.quantile)
        ]
    return _EXACT_AGGREGATES[measure.function](input_col)


def _pre_aggregate(
    df: DataFrame,
    group_cols: list[str],
    input_cols: Mapping[Measure, str],
    grouping_id: Column,
) -> tuple[DataFrame, dict[Measure, Column]]:
    """Pre-aggregate to the finest grain, so that a rollup or cube expands partial aggregates instead of input rows.

    Returns the partial aggregates and the final aggregate expression for each measure. ``grouping_id`` is a bitmask
    of the columns a subtotal rolls up. A distinct count can also be merged: a value in two finest-grain groups counts
    in both, unless the subtotal rolls up every column in which they differ. Only values in more than two groups are
    carried into the subtotals and deduplicated there.
    """
    partial_cols = {
        measure: f"_part_{index}"
        for index, measure in enumerate(input_cols)
        if measure.function in _MERGE_AGGREGATES
    }
    distinct_measures = [
        measure for measure in input_cols if measure not in partial_cols
    ]
    partial_aggs = [
        _aggregate_measure(measure, input_cols).alias(name)
        for measure, name in partial_cols.items()
    ]
    merge_aggs = {
        measure: _MERGE_AGGREGATES[measure.function](name)
        for measure, name in partial_cols.items()
    }
    if not distinct_measures:
        return df.groupBy(*group_cols).agg(*partial_aggs), merge_aggs

    value_col = column(input_cols[distinct_measures[0]])
    per_value_df = df.groupBy(*group_cols, value_col).agg(F.count("*"), *partial_aggs)
    partial_df = (
        _mark_overlaps(per_value_df, group_cols, value_col)
        .groupBy(*group_cols, "_shared", "_differs_in")
        .agg(
            F.count(F.when(F.isnull("_shared"), value_col)).alias("_unshared"),
            *(
                expr.alias(partial_cols[measure])
                for measure, expr in merge_aggs.items()
            ),
        )
    )
    is_already_counted = F.col("_differs_in").bitwiseOR(grouping_id) == grouping_id
    distinct_count = F.sum(
        F.when(is_already_counted, 0).otherwise(F.col("_unshared"))
    ) + F.count_distinct("_shared")
    return partial_df, {**merge_aggs, distinct_measures[0]: distinct_count}


def _mark_overlaps(
    per_value_df: DataFrame, group_cols: list[str], value_col: Column
) -> DataFrame:
    """Flag values that occur in multiple groups. Expects one row per group and value.

    ``_shared`` holds the value if it occurs in more than two groups. If it occurs in exactly two, ``_differs_in`` on
    the second row is a bitmask of the grouping columns that differ (first column highest). Both are null otherwise.
    """
    value_window = Window.partitionBy(value_col).orderBy(*group_cols, value_col)
    group_count = F.count("*").over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_second_of_two = (group_count == 2) & (F.row_number().over(value_window) == 2)
    diff_mask = sum(
        F.when(F.col(name).eqNullSafe(F.lag(name).over(value_window)), 0).otherwise(
            2**bit
        )
        for bit, name in enumerate(reversed(group_cols))
    )
    overlap_cols = {
        "_shared": F.when(group_count > 2, value_col),
        "_differs_in": F.when(is_second_of_two, diff_mask),
    }
    return per_value_df.withColumns(overlap_cols)
