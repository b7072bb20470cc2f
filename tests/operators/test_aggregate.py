import itertools
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lakeloom import Report
from lakeloom.operators.aggregate import aggregate
from tests.declarations import report
from tests.helpers import assert_same_rows, collect_sorted_rows

REFERENCE_AGGREGATES = {
    "sum": lambda values: sum(values) if values else None,
    "min": lambda values: min(values, default=None),
    "avg": lambda values: sum(values) / len(values) if values else None,
    "count": len,
    "count_distinct": lambda values: len(set(values)),
    "approx_distinct": lambda values: len(set(values)),
}
# For each subtotal mode, map its grouping sets (column indices: a = 0, b = 1) to their grouping IDs.
GROUPING_IDS = {
    "rollup": {(0, 1): 0, (0,): 1, (): 2},
    "cube": {(0, 1): 0, (0,): 1, (1,): 2, (): 3},
}


@pytest.mark.parametrize("subtotals", GROUPING_IDS)
@pytest.mark.parametrize(
    "functions",
    [
        ("count", "sum", "min", "approx_distinct"),
        ("count", "count_distinct", "approx_distinct"),
        ("avg", "count_distinct"),
    ],
)
def test_subtotals_match_aggregating_each_grouping_set_separately(
    frame, subtotals, functions
):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, 1, 2]),
            rng.choice([None, "x"]),
            rng.choice([None, *range(40)]),
        )
        for _ in range(90)
    ]
    rows.append((3, "only nulls", None))
    expected = []
    for grouping_set, level in GROUPING_IDS[subtotals].items():
        groups = {}
        for row in rows:
            values = groups.setdefault(
                tuple(
                    row[index] if index in grouping_set else None for index in (0, 1)
                ),
                [],
            )
            values += [] if row[2] is None else [row[2]]
        for key, values in groups.items():
            expected.append(
                (
                    level,
                    *key,
                    *(REFERENCE_AGGREGATES[name](values) for name in functions),
                )
            )
    report_spec = report(
        ["a", "b"], subtotals, **{f"the_{name}": f"{name} v" for name in functions}
    )
    assert_same_rows(
        collect_sorted_rows(
            aggregate(frame("a int, b string, v int", *rows), report_spec)
        ),
        expected,
    )


@pytest.mark.parametrize("subtotals", GROUPING_IDS)
def test_distinct_subtotals_deduplicate_values_across_groups(frame, subtotals):
    rng = random.Random(5)
    groups = list(itertools.product([None, 1], [None, "", "x"], [None, 2.5]))
    groups_by_value = [
        *itertools.combinations_with_replacement(groups, 2),
        *(rng.sample(groups, size) for size in range(1, 13)),
    ]
    rows = [
        (*group, value)
        for value, value_groups in enumerate(groups_by_value)
        for group in value_groups
    ]
    rows += [(7, "only null", None, None), (1, "x", 2.5, None)]
    source_df = frame("a int, b string, c double, v int", *rows)
    actual_df = aggregate(
        source_df,
        report(["a", "b", "c"], subtotals, rows="count", values="count_distinct v"),
    )
    expected_df = getattr(source_df, subtotals)("a", "b", "c").agg(
        F.count("*"), F.count_distinct("v")
    )
    assert collect_sorted_rows(actual_df.drop("level")) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize(
    "total_if_empty, expected", [(False, []), (True, [(3, None, None, None)])]
)
def test_distinct_subtotals_handle_empty_input(frame, total_if_empty, expected):
    report_spec = replace(
        report(["a", "b"], "cube", values="count_distinct v"),
        total_if_empty=total_if_empty,
    )
    assert (
        collect_sorted_rows(aggregate(frame("a int, b string, v int"), report_spec))
        == expected
    )


def test_distinct_subtotals_do_not_require_orderable_grouping_keys(frame):
    df = frame(
        "tags map<string, int>, v int", ({"a": 1}, 1), ({"a": 2}, 1), ({"a": 2}, 2)
    )
    by_tags_df, total_df = (
        aggregate(df, report(groups, "cube", values="count_distinct v"))
        for groups in (["tags"], [])
    )
    assert collect_sorted_rows(by_tags_df, "level", "values") == [
        (0, 1),
        (0, 2),
        (1, 2),
    ]
    assert collect_sorted_rows(total_df) == [(0, 2)]


def test_filters_quantiles_and_derived_columns(frame):
    report_spec = Report.from_json(
        {
            "name": "halves",
            "where": "v > 0",
            "groups": {"odd": "v % 2 = 1"},
            "measures": {
                "rows": {"function": "count"},
                "large": {"function": "count", "where": "v > 8"},
                "median": {"function": "approx_quantile", "of": "v", "quantile": 0.5},
            },
            "derived": {"share": "large / rows"},
        }
    )
    df = frame("v int", *zip(itertools.chain([None, -5], range(11))))
    assert collect_sorted_rows(aggregate(df, report_spec)) == [
        (False, 5, 1, 6, 0.2),
        (True, 5, 1, 5, 0.2),
    ]
