"""Tests for the ground segment jobs on sample, edge-case and empty datasets."""

import bisect
import functools
import json

import pyarrow.parquet as pq
import pytest

from lakeloom import Contract
from lakeloom.ground_segment.expected import load_expected_queries
from lakeloom.ground_segment.site import METADATA, POSITIONS_CONTRACT_ID
from tests.ground_segment import brute_force
from tests.ground_segment.conftest import JOBS
from tests.helpers import arrow_rows, assert_same_rows, connect_duckdb

EXPECTED_RESULT_QUERIES = load_expected_queries()
BRUTE_FORCE_JOBS = [job for job in JOBS if hasattr(brute_force, job)]
BOUNDS_CHECKED_JOBS = {
    *(
        "approx_distinct_report",
        "approx_ingest_delay_quantiles",
        "learned_range_checks",
    ),
    *("gold_layout_optimization", "gold_governed_access", "contract_draft_from_data"),
}

parametrize_datasets = pytest.mark.parametrize("data", ["given", "odd"])


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs)


@pytest.fixture
def sql(folders, data):
    return connect_duckdb(folders[data]).sql


@parametrize_datasets
@parametrize_jobs(*BRUTE_FORCE_JOBS)
def test_job_matches_brute_force_reference(result, folders, job, data):
    read_table = functools.cache(
        lambda name: pq.read_table(folders[data] / f"{name}.parquet").to_pylist()
    )
    assert_same_rows(arrow_rows(result), getattr(brute_force, job)(read_table))


@parametrize_datasets
@parametrize_jobs("approx_distinct_report")
def test_distinct_estimates_are_within_five_percent(result, sql):
    exact_counts = sql(
        """SELECT grouping(day), day, count(*), count(DISTINCT craft_id), count(DISTINCT reading_id)
        FROM (SELECT *, CAST(measured_at AS DATE) AS day FROM sensor_readings) GROUP BY ROLLUP (day)"""
    ).fetchall()
    estimates = {row[:3]: row[3:] for row in arrow_rows(result)}
    assert result.num_rows == len(exact_counts)
    for row in exact_counts:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


@parametrize_datasets
@parametrize_jobs("approx_ingest_delay_quantiles")
def test_delay_quantiles_are_within_rank_error_tolerance(result, sql):
    delays = sql(
        """SELECT CAST(ingested_at AS DATE),
            list_sort(list(floor(date_diff('microsecond', measured_at, ingested_at) / 1000)))
        FROM sensor_readings WHERE measured_at IS NOT NULL AND ingested_at IS NOT NULL GROUP BY 1"""
    )
    delays_by_day = dict(delays.fetchall())
    assert result.num_rows == len(delays_by_day)
    for day, count, *quantiles, max_delay in arrow_rows(result):
        assert (count, max_delay) == (len(delays_by_day[day]), delays_by_day[day][-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect.bisect_left(delays_by_day[day], value) + 1,
                bisect.bisect_right(delays_by_day[day], value) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


@parametrize_datasets
@parametrize_jobs("learned_range_checks")
def test_learned_ranges_fit_training_data_and_flag_outliers(result, sql):
    values = sql(
        """SELECT trim(lower(channel), ' '), list(measure.value) FILTER (load_no <= 2) AS training,
            coalesce(list(measure.value) FILTER (load_no > 2), [])
        FROM sensor_readings WHERE channel IS NOT NULL AND isfinite(measure.value)
        GROUP BY 1 HAVING len(training) > 0"""
    )
    splits_by_channel = {channel: splits for channel, *splits in values.fetchall()}
    assert result.num_rows == len(splits_by_channel)
    for channel, training_count, low, high, checked_count, flagged_count in arrow_rows(
        result
    ):
        training, holdout = splits_by_channel[channel]
        assert (training_count, checked_count, flagged_count) == (
            len(training),
            len(holdout),
            sum(not low <= v <= high for v in holdout),
        )
        assert (
            max(sum(v < low for v in training), sum(v > high for v in training))
            <= 0.02 * training_count
        )
        assert (
            min(sum(v <= low for v in training), sum(v >= high for v in training))
            >= 0.005 * training_count
        )


@parametrize_datasets
@parametrize_jobs("gold_layout_optimization")
def test_layout_preserves_rows_and_writes_one_file_per_small_partition(result, sql):
    expected = sql(
        """SELECT CAST(measured_at AS DATE), count(*), count(DISTINCT reading_id), min(craft_id), max(craft_id),
            coalesce(sum(length(note)), 0), 1
        FROM sensor_readings GROUP BY 1"""
    )
    assert_same_rows(arrow_rows(result), expected.fetchall())


@parametrize_datasets
@parametrize_jobs("gold_governed_access")
def test_only_authorized_consumer_receives_granted_rows_and_columns(result, sql):
    expected = sql(
        """SELECT 'Orbit desk', 'gold.for_orbit_desk.craft_health', craft_id, fleet, trim(lower(orbit_class), ' '),
            count(*), count(*) FILTER (trim(lower(status), ' ') = 'fault')
        FROM (
            SELECT * FROM sensor_readings
            QUALIFY 1 = row_number() OVER (
                PARTITION BY reading_id ORDER BY ingested_at DESC, craft_id DESC, status DESC
            )
        ) JOIN spacecraft USING (craft_id)
        WHERE fleet IS NOT NULL GROUP BY ALL"""
    )
    assert_same_rows(arrow_rows(result), expected.fetchall())


@pytest.mark.parametrize("data", ["given"])
@parametrize_jobs("contract_draft_from_data")
def test_draft_matches_handwritten_position_contract(result):
    draft = Contract.from_json(json.loads(result["contract_json"][0].as_py()))
    expected = METADATA.contract(POSITIONS_CONTRACT_ID)
    assert draft.contract_id == "8"
    for attribute in (
        "columns",
        "keys",
        "watermark_column",
        "ordering_column",
        "procedures",
    ):
        assert getattr(draft, attribute) == getattr(expected, attribute)
