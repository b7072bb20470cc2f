"""Validate rows against data quality rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.errors import DeclarationError
from lakeloom.functions.columns import column, quoted
from lakeloom.operators.lookup import lookup_join
from lakeloom.plans.rules import CheckRule, Rule

REASONS_COLUMN = "reasons"

ReadTable = Callable[[str], DataFrame]


def with_failure_reasons(
    df: DataFrame, rules: Sequence[Rule], read_table: ReadTable | None = None
) -> DataFrame:
    """Add a ``reasons`` column with the names of the rules each row fails, in rule order."""
    checked_df, conditions = _evaluate_rules(df, rules, read_table)
    reasons = F.array(
        *(F.when(is_failed, rule.name) for rule, is_failed in zip(rules, conditions))
    )
    return checked_df.select(
        *map(quoted, df.columns),
        F.array_compact(reasons.cast("array<string>")).alias(REASONS_COLUMN),
    )


def filter_valid_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows from ``with_failure_reasons`` that pass every rule, without the ``reasons`` column."""
    return flagged_df.filter(F.size(REASONS_COLUMN) == 0).drop(REASONS_COLUMN)


def rejected(flagged_df: DataFrame) -> DataFrame:
    """Return the rows from ``with_failure_reasons`` that fail at least one rule."""
    return flagged_df.filter(F.size(REASONS_COLUMN) > 0)


def count_failures(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str] = (),
    read_table: ReadTable | None = None,
) -> DataFrame:
    """Count checked and failed rows per group and rule, evaluating all rules in a single pass."""
    checked_df, conditions = _evaluate_rules(df, rules, read_table)
    rule_counts = [
        F.struct(
            F.lit(rule.name).alias("rule"), F.count_if(is_failed).alias("failed_rows")
        )
        for rule, is_failed in zip(rules, conditions)
    ]
    group_columns = [quoted(name) for name in by]
    failure_rate = F.try_divide("failed_rows", "checked_rows").alias("failed_share")
    return (
        checked_df.groupBy(*group_columns)
        .agg(F.count("*").alias("checked_rows"), F.array(*rule_counts).alias("_rules"))
        .select(*group_columns, "checked_rows", F.inline("_rules"))
        .select(*group_columns, "rule", "checked_rows", "failed_rows", failure_rate)
    )


def _evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], read_table: ReadTable | None
) -> tuple[DataFrame, list[Column]]:
    """Return ``df`` joined to any lookup tables, and one condition per rule that is true when the rule fails."""
    conditions = []
    for index, rule in enumerate(rules):
        if isinstance(rule, CheckRule):
            conditions.append(~F.expr(rule.condition).eqNullSafe(True))
            continue
        if read_table is None:
            raise DeclarationError(
                f"rule '{rule.name}' needs a way to read table {rule.table}"
            )
        join_key = f"_key_{index}"
        match_flag = f"_found_{index}"
        lookup_df = (
            read_table(rule.table)
            .select(column(rule.key).alias(join_key))
            .distinct()
            .withColumn(match_flag, F.lit(True))
        )
        df = lookup_join(
            df.withColumn(join_key, F.expr(rule.column)), lookup_df, [join_key]
        )
        conditions.append(F.col(match_flag).isNull())
    return df, conditions
