"""Keyed upsert and its building blocks, implemented as equi-joins.

Keys are unique within a batch and within a table built by upserts, so these joins are not skewed. Spark broadcasts
the batch's keys when they are below the broadcast threshold, and shuffles both sides otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import fits_broadcast
from lakeloom.functions.columns import all_of, column, all_not_null, quoted


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Upsert the batch into the target, replacing matched rows in full. Columns missing on either side become null.

    Keys containing a null never match unless ``null_safe`` is set.
    """
    return anti_join(target_df, batch_df, keys, null_safe).unionByName(
        batch_df, allowMissingColumns=True
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return df.join(
        _alias_other_columns(other_df, keys),
        _join_condition(keys, null_safe),
        "left_semi",
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``.

    Null keys can be heavily skewed. Without ``null_safe`` they never match, so they bypass a shuffle join.
    """
    other_keys_df = _alias_other_columns(other_df, keys)
    condition = _join_condition(keys, null_safe)
    if null_safe or fits_broadcast(other_keys_df):
        return df.join(other_keys_df, condition, "left_anti")
    return (
        df.filter(all_not_null(keys))
        .join(other_keys_df, condition, "left_anti")
        .union(df.filter(~all_not_null(keys)))
    )


def filter_new_or_newer(
    batch_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    ranking: Sequence[str],
    replace_on_tie: bool = False,
) -> DataFrame:
    """Return the batch rows that have a new key or rank above the matching target row. Nulls rank lowest."""
    stale_match = _join_condition(keys, False) & _is_stale(ranking, replace_on_tie)
    return batch_df.join(
        _alias_other_columns(target_df, [*keys, *ranking]), stale_match, "left_anti"
    )


def classify_upsert_actions(
    batch_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    ranking: Sequence[str] = (),
    replace_on_tie: bool = True,
) -> DataFrame:
    """Return the upsert ``action`` for each batch key, plus ``changed_columns`` for keys already in the target.

    ``action`` is insert, update, unchanged, or skip when the batch row is stale.
    """
    value_columns = [name for name in batch_df.columns if name not in keys]
    diff_exprs = [
        F.when(~column(name).eqNullSafe(column(_other_alias(name))), name)
        for name in value_columns
    ]
    changed_columns = F.array_compact(F.array(*diff_exprs).cast("array<string>"))
    is_matched = column(_other_alias(keys[0])).isNotNull()
    action = (
        F.when(~is_matched, "insert")
        .when(_is_stale(ranking, replace_on_tie), "skip")
        .when(F.size(changed_columns) == 0, "unchanged")
        .otherwise("update")
    )
    joined_df = batch_df.join(
        _alias_other_columns(target_df, batch_df.columns),
        _join_condition(keys, False),
        "left",
    )
    result_columns = action.alias("action"), F.when(is_matched, changed_columns).alias(
        "changed_columns"
    )
    return joined_df.select(*map(quoted, keys), *result_columns)


def _is_stale(ranking: Sequence[str], replace_on_tie: bool) -> Column:
    batch_rank = F.struct(*(column(name).alias(_other_alias(name)) for name in ranking))
    target_rank = F.struct(*(quoted(_other_alias(name)) for name in ranking))
    return batch_rank < target_rank if replace_on_tie else batch_rank <= target_rank


def _other_alias(name: str) -> str:
    return f"_other_{name}"


def _alias_other_columns(other_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    return other_df.select(
        *(
            column(name).alias(_other_alias(name))
            for name in dict.fromkeys(column_names)
        )
    )


def _join_condition(keys: Sequence[str], null_safe: bool) -> Column:
    operator = "<=>" if null_safe else "="
    return all_of(
        F.expr(f"{quoted(key)} {operator} {quoted(_other_alias(key))}") for key in keys
    )
