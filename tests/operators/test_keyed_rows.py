"""Tests for deduplication, upserts and lookup joins."""

import random

import pytest

from lakeloom.operators.dedup import latest_per_key
from lakeloom.operators.lookup import lookup_join
from lakeloom.operators.merge import filter_new_or_newer, upsert
from tests.helpers import sort_rows, collect_sorted_rows

SCHEMA = "key int, at int, value string"


def test_dedup_keeps_latest_row_and_ranks_nulls_last(frame):
    df = frame(
        SCHEMA,
        (1, 1, "old"),
        (1, 2, None),
        (1, None, "z"),
        (2, None, "a"),
        (None, 1, "x"),
        (None, 2, "y"),
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["at"])) == [
        (None, 2, "y"),
        (1, 2, None),
        (2, None, "a"),
    ]


def test_tie_breaking_is_independent_of_row_order_and_partitioning(frame):
    rows = [(key % 3, 1, f"value {key}") for key in range(30)]
    expected = [
        (key, 1, max(value for row_key, _, value in rows if row_key == key))
        for key in range(3)
    ]
    for num_partitions in (1, 7):
        random.Random(num_partitions).shuffle(rows)
        assert (
            collect_sorted_rows(
                latest_per_key(
                    frame(SCHEMA, *rows).repartition(num_partitions), ["key"], ["at"]
                )
            )
            == expected
        )


def test_dedup_takes_non_orderable_columns_from_latest_row(frame):
    df = frame(
        "`odd.key` int, at int, tags map<string, int>",
        (1, 1, {"old": 1}),
        (1, 2, {"new": 2}),
    )
    assert collect_sorted_rows(
        latest_per_key(df, ["odd.key"], ["at"], {"n": "count(*)"})
    ) == [(1, 2, {"new": 2}, 2)]


def test_upsert_replaces_whole_rows_and_evolves_schema(frame):
    target_df = frame(SCHEMA, (1, 9, "kept"), (2, 9, "replaced"), (None, 9, "stored"))
    batch_df = frame(
        "key int, at int, added boolean", (2, 1, True), (3, 1, True), (None, 1, True)
    )
    upserted_rows = [(2, 1, None, True), (3, 1, None, True), (None, 1, None, True)]
    unchanged_rows = [(1, 9, "kept", None)]
    assert collect_sorted_rows(upsert(target_df, batch_df, ["key"])) == sort_rows(
        [*upserted_rows, *unchanged_rows, (None, 9, "stored", None)]
    )
    assert collect_sorted_rows(
        upsert(target_df, batch_df, ["key"], null_safe=True)
    ) == sort_rows([*upserted_rows, *unchanged_rows])


@pytest.mark.parametrize(
    ("ties_win", "winners"), [(False, [1, 4, 6]), (True, [1, 2, 4, 6])]
)
def test_filter_keeps_only_new_or_newer_rows(frame, ties_win, winners):
    target_df = frame("key int, at int", (1, 5), (2, 5), (3, 5), (4, None), (5, 5))
    batch_df = frame(
        "key int, at int", (1, 6), (2, 5), (3, 4), (4, 0), (5, None), (6, None)
    )
    assert collect_sorted_rows(
        filter_new_or_newer(batch_df, target_df, ["key"], ["at"], ties_win), "key"
    ) == list(zip(winners))


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(frame, configure, how, null_safe):
    df = frame(
        "key bigint, n int",
        *((key, n) for n, key in enumerate([7] * 40 + [None] * 20 + [*range(12)])),
    )
    lookup_df = frame(
        "key int, name string",
        (None, "nobody"),
        *((key, f"name {key}") for key in range(5, 20)),
    )
    right_df = lookup_df.withColumnRenamed("key", "other")
    join_condition = (
        df["key"].eqNullSafe(right_df["other"])
        if null_safe
        else df["key"] == right_df["other"]
    )
    expected = collect_sorted_rows(df.join(right_df, join_condition, how).drop("other"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        collect_sorted_rows(
            lookup_join(df.repartition(5), lookup_df, ["key"], how, null_safe)
        )
        == expected
    )
