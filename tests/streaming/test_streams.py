"""Test each stream type over three batches, simulating a crash before the second batch is checkpointed."""

import pytest
from pyspark.sql import functions as F

from lakeloom import SilverJob
from lakeloom.plans.rules import CheckRule
from lakeloom.sources.replay import Replay
from lakeloom.streaming.batches import Trigger
from lakeloom.streaming.deduplication import append_distinct
from lakeloom.streaming.reports import upsert_report_stream
from lakeloom.streaming.upserts import upsert_stream
from lakeloom.streaming.validation import validate_stream
from tests.declarations import contract, report
from tests.helpers import SimulatedCrash, sort_rows, collect_sorted_rows, stop

BATCHES = [
    [(1, 5), (1, 5), (None, 1)],
    [(1, 4), (2, None), (2, None), (None, 1)],
    [(1, 5), (2, None), (1, 4), (3, 7)],
]
ROWS = [row for batch in BATCHES for row in batch]


@pytest.fixture
def run_through_a_stop(frame):
    def run(start_stream):
        rows_with_batch_id = [
            (*row, batch_id) for batch_id, batch in enumerate(BATCHES) for row in batch
        ]
        replay = Replay(
            frame("key int, at int, batch int", *rows_with_batch_id), F.col("batch")
        )
        for batch_id in replay:
            if batch_id == 1:
                with pytest.raises(SimulatedCrash):
                    start_stream(
                        replay.stream().drop("batch"), Trigger(after_batch=stop)
                    ).wait()
            else:
                start_stream(replay.stream().drop("batch"), Trigger()).wait()

    return run


@pytest.fixture
def table(lake):
    return lake.table("silver.test.table")


def test_append_distinct_deduplicates_across_batches(run_through_a_stop, table):
    run_through_a_stop(lambda df, trigger: append_distinct(df, table, trigger))
    assert collect_sorted_rows(table.read()) == sort_rows(set(ROWS))


def test_report_counts_each_row_exactly_once(run_through_a_stop, table):
    report_spec = report(["key"], rows="count", latest="max at")
    run_through_a_stop(
        lambda df, trigger: upsert_report_stream(df, report_spec, table, trigger)
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 2, 1),
        (1, 5, 5),
        (2, 3, None),
        (3, 1, 7),
    ]


def test_late_arriving_row_does_not_overwrite_newer_row(run_through_a_stop, lake):
    job = SilverJob(
        lake,
        contract(
            "key int!", "at int", keys="key", ordering="at", replace="if_ranked_higher"
        ),
    )
    run_through_a_stop(lambda df, trigger: upsert_stream(df, job, trigger))
    assert collect_sorted_rows(job.table.read(), "key", "at") == [
        (1, 5),
        (2, None),
        (3, 7),
    ]


def test_union_of_valid_and_quarantined_rows_equals_input(
    run_through_a_stop, lake, table
):
    quarantine = lake.table("silver.test.quarantine")
    rules = [CheckRule("recent", "at > 4")]
    run_through_a_stop(
        lambda df, trigger: validate_stream(
            df, rules, table, quarantine, trigger=trigger
        )
    )
    assert collect_sorted_rows(table.read()) == [(1, 5), (1, 5), (1, 5), (3, 7)]
    assert collect_sorted_rows(
        table.read().union(quarantine.read().drop("reasons"))
    ) == sort_rows(ROWS)
