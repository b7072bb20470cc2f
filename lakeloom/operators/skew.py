"""Skew detection: decide which rows can be shuffled directly by key and which should be pre-aggregated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.columns import quoted
from lakeloom.operators.lookup import HOT_KEY_FRACTION

# Pre-aggregation shuffles a row per key at least twice, so it saves nothing at or below this many rows per key.
RARE_KEY_THRESHOLD = 2


def has_rare_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows that are cheapest to shuffle directly by key. It is the same for all rows of a key.

    Hot keys are detected in one pass using fixed-size sketches. The remaining keys are rare if their average row count
    is low. Collated keys are never treated as rare, because equal values may hash differently.
    """
    key = F.struct(*map(quoted, keys))
    if " collate " in df.select(key).schema.simpleString():
        return F.lit(False)
    sketches = (
        "count(*)",
        "approx_count_distinct(key)",
        f"approx_top_k(key, {round(1 / HOT_KEY_FRACTION)})",
    )
    row_count, distinct_count, top_keys = (
        df.select(F.xxhash64(key).alias("key")).selectExpr(*sketches).first()
    )
    hot_keys = {
        key_hash: count
        for key_hash, count in top_keys
        if count > max(HOT_KEY_FRACTION * row_count, RARE_KEY_THRESHOLD)
    }
    if row_count - sum(hot_keys.values()) > RARE_KEY_THRESHOLD * distinct_count:
        return F.lit(False)
    return ~F.xxhash64(key).isin(list(hot_keys))
