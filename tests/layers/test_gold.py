import random
from dataclasses import replace
from datetime import date

import pytest

from lakeloom import SilverJob, build_report, publish_grants, refresh_report
from lakeloom.errors import DeclarationError
from lakeloom.layers.gold import on_days
from lakeloom.operators.aggregate import aggregate
from lakeloom.plans.access import Grant
from lakeloom.storage.layout import compact
from tests.declarations import contract, report
from tests.helpers import physical_plan, collect_sorted_rows, scanned_rows

TOTALS_REPORT = report(
    ["team"], source="silver.test.destination", rows="count", total="sum value"
)


@pytest.fixture
def load(lake, frame):
    job = SilverJob(
        lake,
        contract(
            "key int", "team string", "value int", keys="key", partition_by="key DIV 20"
        ),
    )
    return lambda *rows: job.load(
        frame("key int, team string, value int", *rows)
    ).change


def test_rebuilds_report_only_when_source_or_declaration_changes(lake, load):
    load((1, "a", 1))
    versions = [build_report(lake, TOTALS_REPORT).snapshot().version for _ in range(2)]
    load((2, "a", 2))
    versions.append(build_report(lake, TOTALS_REPORT).snapshot().version)
    versions.append(
        build_report(lake, report([], source=TOTALS_REPORT.source, rows="count"))
        .snapshot()
        .version
    )
    assert versions == [1, 1, 2, 3]


@pytest.mark.parametrize("partition_by", [None, "left(team, 1)"])
def test_refresh_rewrites_affected_groups_and_deletes_empty_groups(
    lake, load, partition_by
):
    totals_report = replace(TOTALS_REPORT, partition_by=partition_by)
    load((1, "left", 1), (2, None, 2), (3, None, 3), (4, "quiet", 4), (5, "joined", 5))
    refresh_report(lake, totals_report)
    gold_table = refresh_report(
        lake, totals_report, [load((1, "joined", 10), (2, "new", 20))]
    )
    assert collect_sorted_rows(gold_table.read()) == [
        (None, 1, 3),
        ("joined", 2, 15),
        ("new", 1, 20),
        ("quiet", 1, 4),
    ]
    assert collect_sorted_rows(
        gold_table.scan(gold_table.snapshot().parts_after(1)), "team"
    ) == [(None,), ("joined",), ("new",)]


@pytest.mark.parametrize("known", [0, 1, 2])
def test_refresh_applies_all_pending_loads_regardless_of_changes_passed(
    lake, load, known
):
    load((1, "left", 1))
    refresh_report(lake, TOTALS_REPORT)
    changes = [load((2, "missed", 2)), load((1, "a", 3))]
    assert collect_sorted_rows(
        refresh_report(lake, TOTALS_REPORT, changes[:known]).read()
    ) == [("a", 1, 3), ("missed", 1, 2)]


def test_refresh_matches_full_rebuild_across_loads_and_compactions(lake, load):
    rng, changes = random.Random(3), []
    for batch_size, action in (
        (30, "refresh"),
        (2, ""),
        (3, "refresh"),
        (2, "compact"),
        (4, "refresh"),
    ):
        keys = rng.sample(range(35), batch_size)
        changes.append(
            load(
                *(
                    (key, rng.choice([None, *"abcdefghijkl"]), rng.randrange(9))
                    for key in keys
                )
            )
        )
        if action == "compact":
            compact(lake.table(TOTALS_REPORT.source))
        if action == "refresh":
            refreshed_df = refresh_report(lake, TOTALS_REPORT, changes).read()
            assert collect_sorted_rows(refreshed_df) == collect_sorted_rows(
                aggregate(lake.read(TOTALS_REPORT.source), TOTALS_REPORT)
            )


def test_day_filter_is_pushed_down_as_timestamp_ranges(spark, lake):
    table = lake.table(TOTALS_REPORT.source)
    end_of_day_expr = (
        "timestampadd(DAY, nullif(id, 9), TIMESTAMP_NTZ '1970-01-01 23:59') AS at"
    )
    table.append(spark.range(200).selectExpr("id", end_of_day_expr))
    few_days_df, many_days_df = (
        table.read().filter(on_days("date(at)", days))
        for days in ([1, 2, 7, None], range(0, 99, 2))
    )
    assert (
        "And(GreaterThanOrEqual(at,1970-01-02T00:00),LessThan(at,1970-01-04T00:00))"
        in physical_plan(few_days_df)
    )
    assert collect_sorted_rows(few_days_df, "id") == [(1,), (2,), (7,), (9,)]
    assert (
        set(zip(range(0, 99, 2)))
        <= set(collect_sorted_rows(many_days_df, "id"))
        < set(zip(range(99)))
    )


@pytest.mark.parametrize("days", [[2], [None], [1, 1, None, 9]])
def test_refresh_finds_affected_days_without_extra_scan(
    spark, lake, frame, monkeypatch, days
):
    daily_report = report(["day"], source=TOTALS_REPORT.source, rows="count")
    source_table = lake.table(TOTALS_REPORT.source)
    filter_days = []
    monkeypatch.setattr(
        "lakeloom.layers.gold.on_days",
        lambda *args: filter_days.extend(args[1]) or on_days(*args),
    )
    for epoch_days in ([1, 2, 2, 3, None], days):
        source_table.append(
            frame("n int", *zip(epoch_days)).selectExpr("date_from_unix_date(n) AS day")
        )
        with scanned_rows(spark) as scans:
            gold_table = refresh_report(lake, daily_report)
    assert collect_sorted_rows(gold_table.read()) == collect_sorted_rows(
        aggregate(source_table.read(), daily_report)
    )
    assert set(filter_days) == set(days)
    # One scan of the new rows, then two each to join the source and the stored report with the affected groups.
    assert len(scans) == 5


@pytest.mark.parametrize(
    "declared, passes",
    [
        (TOTALS_REPORT, 1),
        (replace(TOTALS_REPORT, where="value > 0"), 2),
        (replace(TOTALS_REPORT, measures=TOTALS_REPORT.measures[1:]), 2),
    ],
    ids=["counted", "filtered", "uncounted"],
)
def test_unfiltered_report_with_row_count_refreshes_in_single_pass(
    spark, lake, configure, declared, passes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_table = lake.table(TOTALS_REPORT.source)
    for batch_size in (900, 5):
        source_table.append(
            spark.range(0, batch_size, 1, 1).selectExpr(
                "string(nullif(id % 9, 1)) AS team", "id % 4 AS value"
            )
        )
        with scanned_rows(spark) as scans:
            gold_table = refresh_report(lake, declared)
    assert scans.count(905) == passes
    assert collect_sorted_rows(gold_table.read()) == collect_sorted_rows(
        aggregate(source_table.read(), declared)
    )


def test_loading_filtered_out_rows_leaves_daily_report_unchanged(lake, frame):
    daily_report = replace(
        report(["day"], source=TOTALS_REPORT.source, rows="count"),
        where="value > 0",
        partition_by="day",
    )
    for rows in (
        [(date(2025, 1, 1), 1), (None, 1)],
        [(date(2025, 1, 1), 0), (None, None)],
    ):
        lake.table(TOTALS_REPORT.source).append(frame("day date, value int", *rows))
        gold_table = refresh_report(lake, daily_report)
    assert collect_sorted_rows(gold_table.read()) == [(None, 1), (date(2025, 1, 1), 1)]


def test_refresh_is_incremental_for_append_only_source(lake, frame):
    for rows in ([("a", 1), ("quiet", 2)], [("a", 3)]):
        lake.table(TOTALS_REPORT.source).append(frame("team string, value int", *rows))
        gold_table = refresh_report(lake, TOTALS_REPORT)
    assert collect_sorted_rows(gold_table.read()) == [("a", 2, 4), ("quiet", 1, 2)]
    assert collect_sorted_rows(
        gold_table.scan(gold_table.snapshot().parts_after(1)), "team"
    ) == [("a",)]


def test_source_overwrite_triggers_full_rebuild(lake, load):
    load((1, "a", 1), (2, "b", 2))
    refresh_report(lake, TOTALS_REPORT)
    source_table = lake.table(TOTALS_REPORT.source)
    source_table.overwrite(source_table.read().filter("key = 2"))
    assert collect_sorted_rows(refresh_report(lake, TOTALS_REPORT).read()) == [
        ("b", 1, 2)
    ]


def test_grant_exposes_permitted_rows_and_columns_until_revoked(lake, load):
    load((1, "Alpha", 1), (2, "Beta", 2), (3, None, 3))
    table_name = build_report(lake, TOTALS_REPORT).name
    grant = Grant(
        "Team Desk",
        table_name,
        ("team", "rows"),
        rows="team != 'Beta'",
        masks={"team": "left(team, 1)"},
    )
    ((_, published_table),) = publish_grants(lake, [grant])
    assert (published_table.name, collect_sorted_rows(published_table.read())) == (
        "gold.for_team_desk.report",
        [("A", 1)],
    )
    publish_grants(lake, [])
    assert collect_sorted_rows(published_table.read()) == []


def test_rejects_consumers_with_conflicting_schema_names(lake):
    with pytest.raises(DeclarationError, match="share a schema"):
        publish_grants(
            lake,
            [Grant("a b", "gold.x.one", ("c",)), Grant("A-B", "gold.x.two", ("c",))],
        )
