"""Tests for validation rules, learned ranges, profiling and audits."""

import random

import pytest
from pyspark.sql import functions as F

from lakeloom.errors import DeclarationError
from lakeloom.operators.audit import (
    find_key_conflicts,
    find_cleaned_key_collisions,
    reconcile,
    find_rows_missed_by_watermark,
)
from lakeloom.operators.profile import profile
from lakeloom.operators.ranges import check_ranges, learn_ranges
from lakeloom.operators.rules import (
    filter_valid_rows,
    count_failures,
    rejected,
    with_failure_reasons,
)
from lakeloom.plans.rules import CheckRule, LookupRule
from tests.helpers import sort_rows, collect_sorted_rows

NAN = float("nan")
RULES = [
    CheckRule("positive", "value > 0"),
    LookupRule("known", "craft", "register", "id"),
]


@pytest.fixture
def readings(frame):
    return frame("craft int, value int", (1, 5), (1, 5), (1, None), (2, 5), (None, -1))


@pytest.fixture
def read_table(frame):
    return {"register": frame("id int", [1], [1], [None])}.get


def test_rows_are_either_valid_or_rejected_with_all_failure_reasons(
    readings, read_table
):
    checked_df = with_failure_reasons(readings, RULES, read_table)
    assert collect_sorted_rows(filter_valid_rows(checked_df)) == [(1, 5), (1, 5)]
    assert collect_sorted_rows(rejected(checked_df)) == [
        (None, -1, ["positive", "known"]),
        (1, None, ["positive"]),
        (2, 5, ["known"]),
    ]


def test_failures_are_counted_per_rule(readings, read_table):
    assert collect_sorted_rows(count_failures(readings, RULES, (), read_table)) == [
        ("known", 5, 2, 0.4),
        ("positive", 5, 2, 0.4),
    ]


def test_lookup_rule_requires_table_reader(readings):
    with pytest.raises(DeclarationError, match="register"):
        with_failure_reasons(readings, RULES)


def test_learned_range_ignores_outliers_and_generalizes_to_unseen_values(spark):
    df = spark.range(20_000).select(
        F.lit("a").alias("channel"), F.randn(1).alias("value"), "id"
    )
    training_df = df.filter("id < 10000").withColumn(
        "value", F.expr("IF(id < 20, 99999, value)")
    )
    ranges_df = learn_ranges(training_df, ["channel"], "value")
    checked_df = check_ranges(df.filter("id >= 10000"), ranges_df, ["channel"], "value")
    flagged_rate, upper_bound = checked_df.agg(
        F.avg(F.col("out_of_range").cast("int")), F.max("high")
    ).first()
    assert 0.01 < flagged_rate < 0.03
    assert upper_bound < 3


def test_profile_counts_duplicates_nulls_and_padding(frame):
    df = frame(
        "s struct<text: string>, n int",
        *[({"text": " ab"}, 1)] * 2,
        ({"text": ""}, 2),
        (None, 2),
    )
    assert collect_sorted_rows(profile(df, ["s.text", "n"])) == [
        ("n", 4, 0, 2, None, None),
        ("s.text", 4, 1, 2, 2, 3),
    ]
    with pytest.raises(DeclarationError, match="missing"):
        profile(df, ["missing"])


def test_key_conflicts_require_latest_rows_to_differ(frame):
    duplicate_rows = [(1, 5, "a")] * 2
    resolved_rows = [(2, 4, "a"), (2, 4, "b"), (2, 5, "c")]
    conflicting_rows = [
        (3, 5, "a"),
        (3, 5, None),
        (3, 5, None),
        (3, None, "b"),
        (4, None, "a"),
        (4, None, "b"),
    ]
    df = frame(
        "key int, at int, value string",
        *duplicate_rows,
        *resolved_rows,
        *conflicting_rows,
    )
    assert collect_sorted_rows(find_key_conflicts(df, ["key"], "at", ["value"])) == [
        (3, 5, 2, 3, 4),
        (4, None, 2, 2, 2),
    ]


@pytest.mark.parametrize(
    "key_count, row_count", [(1, 0), (9_000, 12_000), (1_500, 12_000)]
)
def test_key_conflicts_match_reference_for_rare_skewed_and_null_keys(
    frame, key_count, row_count
):
    rng, rows_by_key = random.Random(7), {}
    for _ in range(row_count):
        key = rng.choice([None, 0]) if rng.random() < 0.2 else rng.randrange(key_count)
        row = (
            rng.choice([None, 1, 2]),
            rng.choice([None, "", "a", "A"]),
            rng.choice([None, 0.0, -0.0, NAN]),
        )
        rows_by_key.setdefault(
            (key, rng.choice([None, "x"]) if key == 0 else None), []
        ).append(row)
    expected = []
    for key, key_rows in rows_by_key.items():
        latest_time = max(
            (timestamp for timestamp, *_ in key_rows if timestamp is not None),
            default=None,
        )
        latest_rows = [row for row in key_rows if row[0] == latest_time]
        expected += (
            [
                (
                    *key,
                    latest_time,
                    len(set(latest_rows)),
                    len(latest_rows),
                    len(key_rows),
                )
            ]
            if len(set(latest_rows)) > 1
            else []
        )
    schema = "key int, `sub.key` string, `seen at` int, text string, number double"
    df = frame(
        schema,
        *((*key, *row) for key, key_rows in rows_by_key.items() for row in key_rows),
    )
    assert collect_sorted_rows(
        find_key_conflicts(df, ["key", "sub.key"], "seen at", ["text", "number"])
    ) == sort_rows(expected)


def test_key_conflicts_respect_collation_and_compare_maps(frame):
    df = frame("key string, at int, n int", *[("A", 1, 1)] * 3, ("a", 1, 2))
    case_insensitive_df = df.selectExpr("key COLLATE UTF8_LCASE AS key", "at", "n")
    assert collect_sorted_rows(
        find_key_conflicts(case_insensitive_df, ["key"], "at", ["n"]).drop("key")
    ) == [(1, 2, 4, 4)]
    tagged_df = df.selectExpr("0 AS key", "at", "map(key, n) AS tags")
    assert collect_sorted_rows(
        find_key_conflicts(tagged_df, ["key"], "at", ["tags"])
    ) == [(0, 1, 2, 4, 4)]


def test_finds_keys_that_collide_after_cleaning(frame):
    df = frame(
        "craft int, name string",
        (1, "a"),
        (1, "A"),
        (1, "A"),
        (2, "a"),
        (None, "a"),
        (None, "A"),
    )
    assert collect_sorted_rows(
        find_cleaned_key_collisions(df, ["craft"], "name", F.lower("name"))
    ) == [(1, "a", 2, "A", "a", 3)]


def test_rows_at_or_before_watermark_are_reported_as_missed(frame):
    df = frame(
        "key int, at int, load int",
        (1, 5, 1),
        (2, None, 1),
        (1, 5, 2),
        (3, 4, 2),
        (4, None, 3),
        (5, 6, 3),
    )
    missed_df = find_rows_missed_by_watermark(df, ["key"], "at", "load")
    assert collect_sorted_rows(missed_df, "key", "mark", "reason", "key_loaded") == [
        (1, 5, "at_mark", True),
        (3, 5, "late", False),
        (4, 5, "no_time", False),
    ]


def test_reconcile_reports_first_difference_per_key(frame):
    schema = "key int, at int, value int"
    bronze_df = frame(
        schema, (0, 5, None), (1, 5, 1), (3, 5, 1), (4, 5, 1), (5, 5, 1), (None, 5, 1)
    )
    silver_df = frame(
        schema, (0, 5, None), (2, 5, 1), (3, None, 2), (4, 6, 2), (5, 5, None)
    )
    findings = [
        "missing_in_silver",
        "missing_in_bronze",
        "silver_older",
        "silver_newer",
        "values_differ",
    ]
    assert collect_sorted_rows(
        reconcile(bronze_df, silver_df, ["key"], "at", ["value"]), "key", "finding"
    ) == [*enumerate(findings, 1)]
