"""Test helpers for comparing rows, inspecting query plans and simulating job failures."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb


class SimulatedCrash(Exception):
    """Raised to simulate an unexpected job failure."""


def stop(batch):
    raise SimulatedCrash


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def arrow_rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for rounding in floating-point sums."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"left over: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df):
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return counts


@contextmanager
def scanned_rows(spark):
    """Yield a list that is populated on exit with the input row count of each scan stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    counts += filter(
        None,
        (
            store.lastStageAttempt(stage_id).inputRecords()
            for stage_id in sorted(stage_ids)
        ),
    )


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_key(value):
    if value is None or value != value:
        return (0 if value is None else 2, 0)
    return (1, repr(value) if isinstance(value, (list, dict, tuple)) else value)


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
