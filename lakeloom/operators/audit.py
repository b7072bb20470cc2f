"""Audits that detect dropped rows and ambiguous records in keyed incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.frames import collect_bounded, materialize, create_small_df
from lakeloom.functions.columns import column, all_not_null, quoted
from lakeloom.operators.dedup import is_orderable
from lakeloom.operators.lookup import lookup_join
from lakeloom.operators.skew import has_rare_key


def find_key_conflicts(
    df: DataFrame, keys: Sequence[str], order_by: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose latest rows (tied for the highest ``order_by`` value) differ in ``compare_cols``.

    ``variants`` counts the distinct latest rows, ``top_rows`` all latest rows, and ``all_rows`` every row for the key.
    Rare keys need one shuffle. Frequent keys are aggregated in stages, so no task receives all rows of a hot key.
    """
    key_cols = [quoted(name) for name in keys]
    order_col = quoted(order_by)
    value_cols = [quoted(name) for name in compare_cols]
    if not is_orderable(df.select(*key_cols, *value_cols).schema):
        return _count_top_rows_by_aggregation(
            df, key_cols, order_col, value_cols
        ).filter("variants > 1")
    is_rare = has_rare_key(df, keys)
    rare_counts_df = _count_top_rows_by_window(
        df.filter(is_rare), key_cols, order_col, value_cols
    )
    frequent_counts_df = _count_top_rows_by_aggregation(
        df.filter(~is_rare), key_cols, order_col, value_cols
    )
    return rare_counts_df.unionByName(frequent_counts_df).filter("variants > 1")


def find_cleaned_key_collisions(
    df: DataFrame, other_keys: Sequence[str], text_key: str, cleaned_key: Column
) -> DataFrame:
    """Return the cleaned keys that multiple raw values of ``text_key`` map to. Keys containing a null are ignored."""
    other_key_cols = [quoted(name) for name in other_keys]
    text_col = quoted(text_key)
    raw_keys_df = (
        df.filter(all_not_null([*other_keys, text_key]))
        .groupBy(*other_key_cols, text_col)
        .agg(F.count("*").alias("_rows"))
    )
    return (
        raw_keys_df.select(
            *other_key_cols,
            cleaned_key.alias(text_key),
            F.col(text_col).alias("_spelling"),
            "_rows",
        )
        .groupBy(*other_key_cols, text_col)
        .agg(
            F.count("*").alias("spellings"),
            F.min("_spelling").alias("first_spelling"),
            F.max("_spelling").alias("last_spelling"),
            F.sum("_rows").alias("row_count"),
        )
        .filter("spellings > 1")
    )


def find_rows_missed_by_watermark(
    df: DataFrame, keys: Sequence[str], watermark_col: str, delivery_col: str
) -> DataFrame:
    """Return the rows that a strict high-watermark filter skips, assuming one run after each delivery.

    ``mark`` is the high watermark of all earlier deliveries, and ``reason`` is late, at_mark or no_time.
    ``key_loaded`` indicates whether another row with the same key was loaded.
    """
    delivery_max_df = df.groupBy(quoted(delivery_col)).agg(
        F.max(quoted(watermark_col)).alias("mark")
    )
    watermarks, high_watermark = [], None
    for delivery_id, value in sorted(
        collect_bounded(delivery_max_df, "deliveries"), key=lambda row: row[0]
    ):
        watermarks.append((delivery_id, high_watermark))
        high_watermark = max(
            (
                candidate
                for candidate in (high_watermark, value)
                if candidate is not None
            ),
            default=None,
        )

    value, cutoff = column(watermark_col), F.col("mark")
    reason = (
        F.when(value < cutoff, "late")
        .when(value == cutoff, "at_mark")
        .when(cutoff.isNotNull() & value.isNull(), "no_time")
    )
    with_watermark_df = lookup_join(
        df,
        create_small_df(df.sparkSession, watermarks, delivery_max_df.schema),
        [delivery_col],
    )
    classified_df = with_watermark_df.withColumn("reason", reason)
    key_status_df = classified_df.groupBy(*map(quoted, keys)).agg(
        F.expr("any(reason IS NULL) AS key_loaded"),
        F.expr("any(reason IS NOT NULL) AS _affected"),
    )
    affected_keys_df = materialize(key_status_df.filter("_affected").drop("_affected"))
    return lookup_join(
        classified_df.filter("reason IS NOT NULL"),
        affected_keys_df,
        keys,
        null_safe=True,
    )


def reconcile(
    bronze_df: DataFrame,
    silver_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys whose rows differ between bronze and silver. Expects one row per key in each layer.

    Keys containing a null are ignored. ``finding`` is the first match among missing_in_silver, missing_in_bronze,
    silver_older (earlier or null), silver_newer and values_differ.
    """
    key_cols = [quoted(name) for name in keys]

    def project_layer(df: DataFrame, alias: str) -> DataFrame:
        state = F.struct(
            column(order_by).alias("at"),
            F.struct(*map(quoted, compare_cols)).alias("values"),
        )
        return df.filter(all_not_null(keys)).select(*key_cols, state.alias(alias))

    finding = F.expr("""CASE WHEN _silver IS NULL THEN 'missing_in_silver'
                WHEN _bronze IS NULL THEN 'missing_in_bronze'
                WHEN _silver.at < _bronze.at OR (_silver.at IS NULL AND _bronze.at IS NOT NULL) THEN 'silver_older'
                WHEN NOT _silver.at <=> _bronze.at THEN 'silver_newer'
                WHEN _silver.values != _bronze.values THEN 'values_differ' END""")
    order_cols = [
        F.col(f"_{layer}.at").alias(f"{layer}_{order_by}")
        for layer in ("bronze", "silver")
    ]
    joined_df = project_layer(bronze_df, "_bronze").join(
        project_layer(silver_df, "_silver"), list(keys), "full_outer"
    )
    return joined_df.select(*key_cols, finding.alias("finding"), *order_cols).filter(
        "finding IS NOT NULL"
    )


def _count_top_rows_by_window(
    df: DataFrame, key_cols: list[str], order_col: str, value_cols: list[str]
) -> DataFrame:
    """Count each key's latest rows and their variants, using the row number and dense rank of the last tied row."""
    latest_first_window = Window.partitionBy(*key_cols).orderBy(
        F.desc_nulls_last(order_col), *value_cols
    )
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(latest_first_window)
    row_count = F.count("*").over(unbounded_window)
    is_latest = F.col(order_col).eqNullSafe(F.max(order_col).over(unbounded_window))
    is_last_tied_row = (row_number == row_count) | ~F.col(order_col).eqNullSafe(
        F.lead(order_col).over(latest_first_window)
    )
    ranked_df = df.select(
        *key_cols,
        order_col,
        F.dense_rank().over(latest_first_window).cast("bigint").alias("variants"),
        row_number.cast("bigint").alias("top_rows"),
        row_count.alias("all_rows"),
        (is_latest & is_last_tied_row).alias("_is_last_top_row"),
    )
    return ranked_df.filter("_is_last_top_row").drop("_is_last_top_row")


def _count_top_rows_by_aggregation(
    df: DataFrame, key_cols: list[str], order_col: str, value_cols: list[str]
) -> DataFrame:
    """Count each key's latest rows and their variants in three aggregations, each with a map-side combine."""
    variants_df = df.groupBy(*key_cols, order_col, *value_cols).agg(
        F.count("*").alias("_rows")
    )
    versions_df = variants_df.groupBy(*key_cols, order_col).agg(
        F.count("*").alias("variants"), F.sum("_rows").alias("top_rows")
    )
    # Nulls rank lowest, so a null ordering value is the latest only when the key has no other.
    latest_counts = [
        F.coalesce(F.max_by(name, order_col), F.max(name)).alias(name)
        for name in ("variants", "top_rows")
    ]
    return versions_df.groupBy(*key_cols).agg(
        F.expr(f"max({order_col}) AS {order_col}"),
        *latest_counts,
        F.sum("top_rows").alias("all_rows"),
    )
