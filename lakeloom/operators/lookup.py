"""Skew-safe joins from a large DataFrame to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import fits_broadcast
from lakeloom.functions.columns import all_of, column, quoted

HOT_KEY_FRACTION = 0.001
NUM_SALTS = 1024
ROW_COUNT_COLUMN = "_row_count"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on identically named keys, using a left, inner, left semi or left anti join.

    The lookup table is broadcast if it is small enough. Otherwise, one scan of the join keys finds the hot keys (at
    most ``1 / HOT_KEY_FRACTION``). Rows with hot keys are salted, and only their lookup rows are replicated.
    Pass ``row_counts`` (the keys and an approximate ``ROW_COUNT_COLUMN``) to skip the scan; it never affects the result.
    """
    lookup_keys = [f"_table_key_{index}" for index in range(len(keys))]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    equality_op = "<=>" if null_safe else "="
    join_condition = all_of(
        F.expr(f"{quoted(key)} {equality_op} {lookup_key}")
        for key, lookup_key in zip(keys, lookup_keys)
    )
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_condition, how).drop(*lookup_keys)

    key_hash = F.xxhash64(*map(quoted, keys))
    lookup_key_hash = F.xxhash64(
        *(
            column(name).try_cast(df.schema[key].dataType)
            for key, name in zip(keys, lookup_keys)
        )
    )
    hot_key_hashes = _find_hot_key_hashes(df, row_counts, key_hash)
    salt = F.when(
        key_hash.isin(hot_key_hashes), F.spark_partition_id() % NUM_SALTS
    ).otherwise(0)
    all_salts = F.sequence(
        F.lit(0),
        F.when(lookup_key_hash.isin(hot_key_hashes), NUM_SALTS - 1).otherwise(0),
    )
    salted_df = df.withColumn("_row_salt", salt)
    salted_lookup_df = lookup_df.withColumn("_table_salt", F.explode(all_salts))
    joined_df = salted_df.join(
        salted_lookup_df, join_condition & F.expr("_row_salt = _table_salt"), how
    )
    return joined_df.drop(*lookup_keys, "_row_salt", "_table_salt")


def _find_hot_key_hashes(
    df: DataFrame, row_counts: DataFrame | None, key_hash: Column
) -> list[int]:
    """Return the hashes of the hot keys. The result may include false positives."""
    if row_counts is None:
        return (
            df.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_FRACTION)
            .first()[0]
        )
    top_counts = (
        row_counts.select(key_hash, ROW_COUNT_COLUMN)
        .orderBy(F.desc(ROW_COUNT_COLUMN))
        .take(round(1 / HOT_KEY_FRACTION))
    )
    threshold = HOT_KEY_FRACTION * sum(count for _, count in top_counts)
    return [hash_value for hash_value, count in top_counts if count > threshold]
