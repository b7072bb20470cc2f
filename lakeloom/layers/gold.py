"""Gold layer: build and incrementally refresh reports, and publish per-consumer tables from access grants."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from lakeloom.errors import DeclarationError, MissingSetting
from lakeloom.frames import union_all
from lakeloom.functions.columns import any_of, column, quoted
from lakeloom.operators.aggregate import aggregate, key_columns, select_groups
from lakeloom.operators.lookup import ROW_COUNT_COLUMN, lookup_join
from lakeloom.plans.access import Grant
from lakeloom.plans.report import Report
from lakeloom.storage.lakehouse import Lakehouse
from lakeloom.storage.table import Snapshot, Table
from lakeloom.storage.upsert import (
    PARTITIONED_BY,
    UpsertResult,
    require_key_derived_partitioning,
    upsert_staged,
)

BUILT_FROM_PROPERTY = "built_from"
# Maximum number of date ranges pushed down to a refresh scan. Merged ranges may include unaffected days.
MAX_DAY_RANGES = 32


def publish(
    lake: Lakehouse, table_name: str, df: DataFrame, description: str | None = None
) -> Table:
    """Atomically overwrite a table with ``df``. Readers see the previous version until the write completes."""
    table = lake.table(table_name)
    table.overwrite(
        df, properties={"description": description, BUILT_FROM_PROPERTY: None}
    )
    return table


def build_report(
    lake: Lakehouse, report: Report, source_df: DataFrame | None = None
) -> Table:
    """Fully rebuild a report from ``source_df`` if given, otherwise from its source table unless already up to date."""
    if source_df is None and not report.source:
        raise MissingSetting(f"report '{report.name}'", "source")
    if source_df is not None or not lake.holds(report.source):
        df = lake.read(report.source) if source_df is None else source_df
        return publish(lake, report.table, aggregate(df, report), report.description)
    silver = lake.table(report.source)
    gold = lake.table(report.table)
    snapshot = silver.snapshot()
    base = gold.snapshot()
    lineage = _build_lineage(report, snapshot)
    if base.properties.get(BUILT_FROM_PROPERTY) != lineage:
        df = aggregate(silver.scan(snapshot.parts, snapshot.schema), report)
        require_key_derived_partitioning(df, key_columns(report), report.partition_by)
        staged = gold.stage(df, partition_by=report.partition_by)
        properties = {
            "description": report.description,
            BUILT_FROM_PROPERTY: lineage,
            PARTITIONED_BY: report.partition_by,
        }
        gold.publish(base, staged.parts, staged.schema, properties)
    return gold


def refresh_report(
    lake: Lakehouse, report: Report, changes: Sequence[UpsertResult | None] = ()
) -> Table:
    """Incrementally refresh a report from its source table, recomputing only the affected groups.

    A group is affected if it contains a loaded or replaced row. Groups left empty are deleted. An incremental refresh
    requires that ``changes`` covers every load since the last build, or that the source has only had appends.
    Otherwise the report is fully rebuilt, as it is when it is new, has a changed definition or has subtotals.
    """
    gold = lake.table(report.table)
    base = gold.snapshot()
    lineage = base.properties.get(BUILT_FROM_PROPERTY) or {}
    if (
        lineage.get("report") != _report_signature(report)
        or not report.groups
        or report.subtotals != "none"
    ):
        return build_report(lake, report)
    silver = lake.table(report.source)
    snapshot = silver.snapshot()
    changed_df = _get_changed_rows(silver, snapshot, lineage, changes)
    if changed_df is None:
        return build_report(lake, report)

    groups_df = (
        select_groups(changed_df, report)
        .groupBy(*map(quoted, report.groups))
        .agg(F.count("*").alias(ROW_COUNT_COLUMN))
    )
    date_cols = [
        field.name for field in groups_df.schema if field.dataType == DateType()
    ]
    stale_groups = gold.stage(
        groups_df,
        [_distinct_days(name).alias(f"days_{name}") for name in date_cols],
        report.partition_by,
    )
    try:
        days_by_col = {name: stale_groups.metrics[f"days_{name}"] for name in date_cols}
        source_df = silver.scan(snapshot.parts, snapshot.schema)
        report_df = gold.scan(base.parts, base.schema)
        affected_df = _filter_to_groups(
            source_df, report, gold.read_staged(stale_groups), days_by_col, report_df
        )
        staged = gold.stage(
            aggregate(affected_df, report), partition_by=report.partition_by
        )
        properties = {BUILT_FROM_PROPERTY: _build_lineage(report, snapshot)}
        upsert_staged(
            gold,
            base,
            staged,
            list(report.groups),
            null_safe=True,
            stale=stale_groups,
            properties=properties,
        )
    finally:
        stale_groups.discard()
    return gold


def publish_grants(
    lake: Lakehouse, grants: Sequence[Grant]
) -> list[tuple[Grant, Table]]:
    """Publish each consumer's granted rows and columns to a dedicated schema.

    This allows storage permissions to be set per schema directory. Tables whose grant was revoked are truncated.
    """
    grants_by_table = {}
    for grant in grants:
        name = (
            f"gold.{_consumer_schema(grant.consumer)}.{grant.table.rsplit('.', 1)[-1]}"
        )
        if grants_by_table.setdefault(name, grant) != grant:
            raise DeclarationError(f"two grants would both publish {name}")
    consumers = {grant.consumer for grant in grants}
    if len({_consumer_schema(consumer) for consumer in consumers}) < len(consumers):
        raise DeclarationError(
            "two consumers have names so alike that they would share a schema"
        )

    for table in map(lake.table, lake.table_names()):
        if (
            table.snapshot().properties.get("consumer")
            and table.name not in grants_by_table
        ):
            table.clear()
    for name, grant in grants_by_table.items():
        lake.table(name).overwrite(
            apply_grant(lake.read(grant.table), grant),
            properties={"consumer": grant.consumer},
        )
    return [(grant, lake.table(name)) for name, grant in grants_by_table.items()]


def apply_grant(df: DataFrame, grant: Grant) -> DataFrame:
    """Apply a grant's row filter, column selection and masks. Rows where the filter evaluates to null are excluded."""
    cols = [
        F.expr(grant.masks[name]).alias(name) if name in grant.masks else column(name)
        for name in grant.columns
    ]
    return df.filter(grant.rows).select(*cols)


def on_days(day_sql: str, epoch_days: Sequence[int | None]) -> Column:
    """Build a predicate covering ``epoch_days`` with a few date ranges, which Spark rewrites as timestamp ranges."""
    date_col = F.expr(day_sql)
    days = sorted(day for day in epoch_days if day is not None)
    widest_gaps = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])[
        : MAX_DAY_RANGES - 1
    ]
    split_indices = sorted(
        {0, len(days), *(i for i in widest_gaps if days[i] > days[i - 1] + 1)}
    )
    bounds = [
        (F.lit(days[start]), F.lit(days[end - 1]))
        for start, end in pairwise(split_indices)
    ]
    in_range = any_of(
        date_col.between(F.date_from_unix_date(low), F.date_from_unix_date(high))
        for low, high in bounds
    )
    # Null-check the source timestamp where possible. Spark cannot infer that the date is null only when the
    # timestamp is, so a null check on the date would block predicate pushdown for all the ranges.
    col_match = re.fullmatch(r"(?i)\s*(?:to_)?date\((\w+)\)\s*", day_sql)
    return (
        in_range | (F.col(col_match[1]) if col_match else date_col).isNull()
        if None in epoch_days
        else in_range
    )


def _get_changed_rows(
    source: Table,
    snapshot: Snapshot,
    lineage: Mapping[str, Any],
    changes: Sequence[UpsertResult | None],
) -> DataFrame | None:
    """Return rows added or removed since the report was built, or None if there are none or they are unknown."""
    versions = range(lineage["version"] + 1, snapshot.version + 1)
    if not versions or snapshot.schema.simpleString() != lineage["schema"]:
        return None
    added_parts = snapshot.parts_after(lineage["version"])
    if snapshot.rows - sum(part.rows for part in added_parts) == lineage["rows"]:
        return source.scan(added_parts, snapshot.schema)
    loads = {
        change.after.version: change
        for change in changes
        if change and change.table.name == source.name
    }
    return (
        union_all([loads[version].touched_rows() for version in versions])
        if loads.keys() >= set(versions)
        else None
    )


def _distinct_days(name: str) -> Column:
    """Collect the distinct values of a date column as epoch days, including null if present."""
    days = F.collect_set(F.unix_date(column(name)))
    return F.when(
        F.bool_or(column(name).isNull()), F.array_append(days, F.lit(None).cast("int"))
    ).otherwise(days)


def _filter_to_groups(
    df: DataFrame,
    report: Report,
    groups_df: DataFrame,
    days_by_col: Mapping[str, Sequence[int | None]],
    report_df: DataFrame,
) -> DataFrame:
    """Filter source rows to the given groups, pruning the scan by the affected days of each date grouping column.

    A group's size is at most its row count in ``report_df`` plus the rows changed since. If the report has a row
    count column, skewed groups can therefore be detected without a second scan of the source.
    """
    join_keys = {
        f"_group_{index}": F.expr(sql)
        for index, sql in enumerate(report.groups.values())
    }
    df = df.withColumns(join_keys)
    groups_df = groups_df.toDF(*join_keys, ROW_COUNT_COLUMN)
    for name, days in days_by_col.items():
        df = df.filter(on_days(report.groups[name], days))
        report_df = report_df.filter(on_days(quoted(name), days))
    count_col = _find_row_count_column(report)
    counts_df = (
        groups_df.union(report_df.select(*map(quoted, [*report.groups, count_col])))
        if count_col
        else None
    )
    return lookup_join(
        df,
        groups_df,
        list(join_keys),
        "left_semi",
        null_safe=True,
        row_counts=counts_df,
    )


def _find_row_count_column(report: Report) -> str | None:
    """Return the report column that counts all source rows per group, or None if there is none."""
    count_cols = (
        m.name for m in report.measures if (m.function, m.input_sql) == ("count", "1")
    )
    return (
        None
        if report.where
        else next((name for name in count_cols if name not in report.derived), None)
    )


def _consumer_schema(consumer: str) -> str:
    return "for_" + re.sub(r"\W+", "_", consumer.lower()).strip("_")


def _report_signature(report: Report) -> str:
    return repr(replace(report, description=None))


def _build_lineage(report: Report, snapshot: Snapshot) -> dict[str, Any]:
    source_metadata = {
        "version": snapshot.version,
        "rows": snapshot.rows,
        "schema": snapshot.schema.simpleString(),
    }
    return {"report": _report_signature(report), **source_metadata}
