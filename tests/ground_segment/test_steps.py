"""Tests for the jobs' side effects on the lakehouse, beyond the rows they return."""

import pytest
from pyspark.sql import functions as F

from lakeloom import Lakehouse, Metadata
from lakeloom.ground_segment.site import METADATA, POSITIONS_CONTRACT_ID
from lakeloom.storage.location import Location
from tests.ground_segment.conftest import JOBS
from tests.helpers import collect_sorted_rows


@pytest.fixture
def given(spark, data_root):
    return lambda name: spark.read.parquet(
        str(data_root / "sf0.001" / f"{name}.parquet")
    )


@pytest.fixture
def run(spark, data_root, monkeypatch):
    """Provide a function that runs a job and returns its output DataFrame and the lakehouse it set up."""
    lakes, original_set_up = [], Lakehouse.set_up
    monkeypatch.setattr(
        Lakehouse, "set_up", lambda lake: lakes.append(lake) or original_set_up(lake)
    )
    return lambda job: (JOBS[job](spark, str(data_root / "sf0.001")), lakes[0])


def test_union_of_accepted_and_quarantined_polls_equals_input(run, given):
    quarantined_df, lake = run("contract_cast_quarantine")
    accepted_df = lake.read("silver.dbo.typed_polls")
    assert (
        dict(accepted_df.dtypes).items()
        >= {"latitude": "double", "ingested_at": "timestamp_ntz"}.items()
    )
    combined_df = accepted_df.select("timestamp", "load_no").union(
        quarantined_df.select("timestamp", "load_no")
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        given("position_polls"), "timestamp", "load_no"
    )


def test_readings_outside_learned_range_are_quarantined(run):
    ranges_df, lake = run("learned_range_checks")
    quarantine_counts = collect_sorted_rows(
        lake.read("bronze.dbo.readings_out_of_range").groupBy("channel").count()
    )
    assert quarantine_counts and quarantine_counts == collect_sorted_rows(
        ranges_df.filter("flagged_rows > 0"), "channel", "flagged_rows"
    )


def test_routed_payloads_are_partitioned_by_schema_id(spark, run):
    routes_df, lake = run("avro_header_routing")
    quarantine, routed = sorted(
        (lake.table(name).snapshot() for name in lake.table_names()),
        key=lambda snapshot: snapshot.rows,
    )
    registered_df = routes_df.filter("route = 'registered'")
    partition_dirs = [
        folder.name for folder in Location(spark, routed.parts[0].folder).folders()
    ]
    assert partition_dirs == sorted(
        {f"schema_id={row.schema_id}" for row in registered_df.collect()}
    )
    counts = [df.agg(F.sum("messages")).first()[0] for df in (registered_df, routes_df)]
    assert counts == [routed.rows, routed.rows + quarantine.rows]


def test_initial_load_stores_max_timestamp_as_watermark(run):
    result_df, lake = run("silver_first_load")
    assert (
        lake.control.get(POSITIONS_CONTRACT_ID).watermark_value
        == result_df.agg(F.max("ingested_at").cast("string")).first()[0]
    )


def test_rerunning_all_layers_writes_nothing(run):
    _, lake = run("parquet_files_to_gold")
    assert [lake.table(name).snapshot().version for name in lake.table_names()] == [
        1,
        1,
        1,
    ]


def test_layout_job_appends_once_per_load_then_compacts(run, given):
    _, lake = run("gold_layout_optimization")
    table = lake.table("gold.telemetry.readings")
    load_count = given("sensor_readings").select("load_no").distinct().count()
    assert (len(table.snapshot(load_count).parts), len(table.snapshot().parts)) == (
        load_count,
        1,
    )


def test_incremental_report_refresh_writes_subset_of_groups(run):
    result_df, lake = run("gold_incremental_refresh")
    snapshot = lake.table(METADATA.report("craft_days").table).snapshot()
    assert (
        0
        < sum(part.rows for part in snapshot.parts_after(snapshot.version - 1))
        < result_df.count()
    )


def test_onboarding_adds_one_spec_contract_job_and_watermark(run, given):
    result_df, lake = run("onboard_feed_by_metadata")
    before, after = map(
        Metadata.from_table,
        (given("metadata_files"), lake.read("silver.control.metadata_files")),
    )
    for get_entries in (Metadata.specs, Metadata.contracts, Metadata.jobs):
        assert len(get_entries(after)) == len(get_entries(before)) + 1 and all(
            entry in get_entries(after) for entry in get_entries(before)
        )
    expected_ids = [
        *collect_sorted_rows(given("load_marks"), "contract_id"),
        (result_df.first().contract_id,),
    ]
    assert collect_sorted_rows(lake.control.read(), "contract_id") == sorted(
        expected_ids
    )
    assert [
        lake.table(f"{layer}.ops.notices").snapshot().version
        for layer in ("bronze", "silver")
    ] == [1, 1]
