import json
import random
from datetime import datetime, timedelta

import pytest

from lakeloom import Metadata, SilverJob, run_jobs
from lakeloom.errors import (
    DeclarationError,
    DuplicateKeys,
    MissingSetting,
    SchemaConflict,
    UnconvertibleValues,
)
from tests.declarations import contract
from tests.helpers import SimulatedCrash, sort_rows, collect_sorted_rows

SOURCE_SCHEMA = "key int, at int, value string"
COLUMNS = ("key", "at", "value")


def make_keyed_contract(*columns, **options):
    columns = columns or ("key int!", "at int", "value string")
    return contract(
        *columns, **{"keys": "key", "ordering": "at", "watermark": "at", **options}
    )


@pytest.fixture
def deliver(lake, frame):
    return lambda *rows, schema=SOURCE_SCHEMA: lake.table("bronze.test.source").append(
        frame(schema, *rows)
    )


def test_incremental_run_loads_rows_after_watermark(lake, deliver):
    job = SilverJob(
        lake, make_keyed_contract(procedures={"upper_case_columns": "value"})
    )
    deliver((1, 1, "old"), (1, 2, "a"), (2, 3, "b"), (3, None, "no time"))
    first = job.run(run_time=datetime(2026, 1, 2, 3, 4, 5))
    deliver((2, 4, None), (4, 5, "d"), (5, 3, "at the mark"), (6, None, "no time"))
    second = job.run(run_time=datetime(2026, 1, 3))

    assert (first.rows_read, first.inserted, first.mark_before, first.mark_after) == (
        4,
        3,
        None,
        "3",
    )
    assert (second.rows_read, second.inserted, second.updated, second.mark_after) == (
        2,
        1,
        1,
        "5",
    )
    assert collect_sorted_rows(job.table.read()) == [
        (1, 2, "A", "2026-01-02 03:04:05"),
        (2, 4, None, "2026-01-03 00:00:00"),
        (3, None, "NO TIME", "2026-01-02 03:04:05"),
        (4, 5, "D", "2026-01-03 00:00:00"),
    ]


def test_run_without_new_rows_leaves_table_and_watermark_unchanged(lake, deliver):
    job = SilverJob(lake, make_keyed_contract())
    deliver((1, 5, "a"))
    job.run()
    state_before = job.table.snapshot().version, lake.control.get("c")
    assert job.run().status == "no_new_data"
    deliver((2, 4, "late"), (None, 9, "dropped by the null rule"))
    assert job.run().status == "no_new_data"
    assert (job.table.snapshot().version, lake.control.get("c")) == state_before


def test_skips_bronze_files_covered_by_watermark(lake, deliver):
    job = SilverJob(lake, make_keyed_contract())
    (old_part,) = deliver((1, 1, "a")).parts
    job.run()
    data_dir = lake.table(job.source_table).location / "data"
    (data_dir / old_part.folder.rsplit("/", 1)[1]).move_to(data_dir / "out of reach")
    deliver((2, 2, "b"))
    assert job.run().inserted == 1


def test_rejects_partition_expression_on_non_key_column(lake, frame):
    with pytest.raises(DeclarationError, match="expression of key"):
        SilverJob(lake, make_keyed_contract(partition_by="at DIV 10")).load(
            frame(SOURCE_SCHEMA, (1, 1, "a"))
        )


@pytest.mark.parametrize("partition_by", [None, "key DIV 5"])
def test_ordered_batches_yield_latest_record_per_key(lake, deliver, partition_by):
    rng = random.Random(2)
    rows = [(rng.randrange(25), i // 3, rng.choice("abc")) for i in range(90)]
    job = SilverJob(lake, make_keyed_contract(partition_by=partition_by))
    for start, end in ((0, 60), (60, 63), (63, 90)):
        deliver(*rows[start:end])
        job.run()
    assert collect_sorted_rows(job.table.read(), *COLUMNS) == sort_rows(
        {row[0]: row for row in sorted(rows)}.values()
    )


def test_deduplication_breaks_ties_by_latest_arrival(lake, deliver):
    deliver((1, 5, "z", 1), (1, 5, "a", 2), schema=f"{SOURCE_SCHEMA}, arrived int")
    job = SilverJob(
        lake,
        make_keyed_contract(
            "key int", "at int", "value string", "arrived int", watermark="arrived"
        ),
    )
    assert job.run().mark_after == "2"
    assert collect_sorted_rows(job.table.read(), "value") == [("a",)]


def test_renamed_string_watermark_is_compared_as_target_type(lake, deliver):
    job = SilverJob(lake, make_keyed_contract("key int", "value at bigint"))
    deliver((1, 0, "9"))
    job.run()
    deliver((2, 0, "10"), (3, 0, "8"))
    assert (job.run().rows_read, lake.control.get("c").watermark_type) == (1, "bigint")


def test_lookback_loads_late_rows_without_rewinding_watermark(lake, deliver):
    job = SilverJob(lake, make_keyed_contract(lookback=3))
    deliver((1, 10, "a"))
    job.run()
    deliver((2, 8, "late"), (3, 7, "too late"))
    assert job.run().mark_after == "10"
    assert collect_sorted_rows(job.table.read(), "key") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("replace", "winners"),
    [
        ("always", "aaaz"),
        ("unless_older", "maaz"),
        ("if_ranked_higher", "mmaz"),
        ("if_newer", "mmam"),
    ],
)
def test_upsert_respects_replace_policy(lake, frame, replace, winners):
    job = SilverJob(lake, make_keyed_contract(replace=replace, tie_breakers="value"))
    job.load(frame(SOURCE_SCHEMA, *((key, 5, "m") for key in range(4))))
    job.load(frame(SOURCE_SCHEMA, (0, 4, "a"), (1, 5, "a"), (2, 6, "a"), (3, 5, "z")))
    assert collect_sorted_rows(job.table.read(), "key", "value") == list(
        enumerate(winners)
    )


@pytest.mark.parametrize(
    ("null_keys", "stored", "set_aside"),
    [("insert", 2, 0), ("drop", 0, 0), ("quarantine", 0, 4)],
)
def test_null_keys_follow_policy_and_never_match(
    lake, frame, null_keys, stored, set_aside
):
    job = SilverJob(lake, make_keyed_contract("key int", "at int", null_keys=null_keys))
    for event_time in (1, 3):
        job.load(
            frame(SOURCE_SCHEMA, (None, event_time, "a"), (None, event_time + 1, "b"))
        )
    assert (job.table.snapshot().rows, job.quarantine.snapshot().rows) == (
        stored,
        set_aside,
    )


def test_cast_error_fails_batch_even_in_superseded_row(lake, deliver):
    job = SilverJob(lake, make_keyed_contract("key int", "at int", "value int"))
    deliver((1, 1, "5"))
    job.run()
    deliver((1, 2, "n/a"), (1, 3, "6"))
    with pytest.raises(UnconvertibleValues, match=r"1 of 2 rows .* value \(1\)"):
        job.run()
    assert (
        collect_sorted_rows(job.table.read(), "value"),
        job.stored_mark().watermark_value,
    ) == ([(5,)], "1")


def test_quarantines_cast_errors_once_and_loads_latest_valid_row(lake, deliver):
    job = SilverJob(
        lake,
        make_keyed_contract(
            "key int", "at int", "value int", on_cast_error="quarantine"
        ),
    )
    deliver((1, 1, "5"), (1, 2, "n/a"), (1, 2, "n/a"))
    assert job.run().rows_rejected == 2
    job.run()
    assert collect_sorted_rows(job.table.read(), *COLUMNS) == [(1, 1, 5)]
    assert (
        collect_sorted_rows(job.quarantine.read())
        == [(1, 2, "n/a", "value", "unconvertible")] * 2
    )


def test_cleaning_that_creates_duplicate_keys_requires_clean_first(lake, deliver):
    deliver((1, 1, "A"), (2, 2, "a"))
    lowercase_contract = make_keyed_contract(
        keys="value", procedures={"lower_case_columns": "value"}
    )
    with pytest.raises(DuplicateKeys, match="clean_first"):
        SilverJob(lake, lowercase_contract).run()
    job = SilverJob(lake, lowercase_contract.with_options(clean_first=True))
    job.run()
    assert collect_sorted_rows(job.table.read(), *COLUMNS) == [(2, 2, "a")]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(lake, frame):
    SilverJob(lake, make_keyed_contract("key int", "at int")).load(
        frame(SOURCE_SCHEMA, (1, 1, "a"))
    )
    with pytest.raises(SchemaConflict):
        SilverJob(lake, make_keyed_contract("key bigint", "at int")).load(
            frame(SOURCE_SCHEMA, (2, 2, "b"))
        )
    evolved_job = SilverJob(lake, make_keyed_contract())
    evolved_job.load(frame(SOURCE_SCHEMA, (2, 2, "b")))
    assert collect_sorted_rows(evolved_job.table.read(), *COLUMNS) == [
        (1, 1, None),
        (2, 2, "b"),
    ]


@pytest.mark.parametrize("step", ["staged", "merged", "marked"])
def test_rerun_after_crash_loads_rows_exactly_once(lake, deliver, step):
    def crash_after_step(completed_step):
        if completed_step == step:
            raise SimulatedCrash

    data_contract = make_keyed_contract("key int", "at int")
    deliver((1, 1, "a"))
    SilverJob(lake, data_contract).run()
    deliver((1, 2, "b"), (None, 3, "inserted by every run that reads it"))
    with pytest.raises(SimulatedCrash):
        SilverJob(lake, data_contract, on_step=crash_after_step).run()
    job = SilverJob(lake, data_contract)
    assert job.table.read().count() == (1 if step == "staged" else 2)
    job.run()
    assert (
        collect_sorted_rows(job.table.read(), "key", "at"),
        lake.control.get("c").watermark_value,
    ) == ([(None, 3), (1, 2)], "3")


def test_watermark_reset_triggers_full_reload(lake, deliver):
    job = SilverJob(lake, make_keyed_contract())
    deliver((1, 5, "a"))
    job.run()
    deliver((2, 4, "late"))
    lake.control.reset("c")
    result = job.run()
    assert (result.inserted, result.updated, result.mark_after) == (1, 1, "5")


def test_backfill_loads_range_without_changing_watermark(lake, deliver):
    job = SilverJob(lake, make_keyed_contract())
    deliver((9, 9, "a"))
    job.run()
    deliver(*((i, i, "skipped") for i in range(5)))
    watermark = lake.control.get("c")
    job.backfill("1", "3")
    assert (collect_sorted_rows(job.table.read(), "key"), lake.control.get("c")) == (
        [(1,), (2,), (9,)],
        watermark,
    )


def test_catch_up_skips_gaps_and_advances_past_batches_without_valid_rows(
    lake, deliver
):
    day_offsets = {1: 0, 2: 1, 3: 2, None: 50, 4: 400}
    rows = [
        (key, datetime(2025, 3, 8) + timedelta(days=offset))
        for key, offset in day_offsets.items()
    ]
    deliver(*rows, (5, None), schema="key int, at timestamp_ntz")
    job = SilverJob(lake, make_keyed_contract("key int!", "at timestamp"))
    batches = [
        (start[:10], run.rows_read, run.table_rows)
        for start, run in job.catch_up(timedelta(days=2))
    ]
    assert batches == [
        ("2025-03-08", 2, 2),
        ("2025-03-10", 1, 3),
        ("2025-04-27", 1, 3),
        ("2026-04-12", 1, 4),
    ]


@pytest.mark.parametrize(
    ("replace", "older"), [("always", "update"), ("unless_older", "skip")]
)
def test_preview_reports_merge_actions_without_writing(lake, frame, replace, older):
    job = SilverJob(lake, make_keyed_contract(watermark=None, replace=replace))
    job.run(frame(SOURCE_SCHEMA, *((key, 5, "m") for key in range(3))))
    source_df = frame(
        SOURCE_SCHEMA,
        (0, 4, "m"),
        (1, 5, "m"),
        (2, 1, "loses"),
        (2, 6, None),
        (3, 1, "new"),
    )
    assert collect_sorted_rows(job.preview(source_df)) == [
        (0, older, ["at"]),
        (1, "unchanged", []),
        (2, "update", ["at", "value"]),
        (3, "insert", None),
    ]
    assert job.table.snapshot().version == 1
    result = job.run(source_df)
    assert (result.inserted, result.updated) == (1, 2 if older == "skip" else 3)


def test_job_requires_primary_key(lake):
    with pytest.raises(MissingSetting, match="pk_columns"):
        SilverJob(lake, contract("a int"))


def test_run_jobs_continues_after_job_failure(lake, deliver):
    deliver((1, 1, "a"))
    columns = {
        "good": "value string",
        "invalid": "missing string",
        "failed": "value int",
    }
    contracts = [
        make_keyed_contract("key int", "at int", column, contract_id=name).to_json()
        for name, column in columns.items()
    ]
    jobs = [
        {
            "name": name,
            "base_parameters": {
                "data_contract_id": name,
                "destination_table": f"silver.test.{name}",
            },
        }
        for name in (*columns, "unknown")
    ]
    files = {
        "silver/contracts.json": {"contract_list": contracts},
        "silver/jobs.json": jobs,
    }
    results = run_jobs(
        lake, Metadata({path: json.dumps(document) for path, document in files.items()})
    )
    assert [result.status for result in results] == [
        "loaded",
        "invalid",
        "failed",
        "no_contract",
    ]
    assert collect_sorted_rows(lake.control.read(), "contract_id") == [("good",)]
