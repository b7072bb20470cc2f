"""Test the CLI against a copy of the README example project."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from lakeloom import Contract, cli
from tests.helpers import collect_sorted_rows

EXAMPLE_DIR = Path(__file__).parents[1] / "examples" / "satellite"


@pytest.fixture
def example(tmp_path):
    return shutil.copytree(EXAMPLE_DIR, tmp_path / "example")


@pytest.fixture
def run(spark, lake, example, capsys, monkeypatch):
    """Provide a helper that runs a CLI command, checks its exit status and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    path_args = [
        "--lake",
        str(lake.root),
        "--metadata",
        str(example / "metadata"),
        "--landing",
        str(example / "landing"),
    ]

    def run_command(*args, status=0):
        assert cli.main([*path_args, *args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_run_processes_landing_files_end_to_end(run, lake, example):
    assert "load_positions: loaded, 3 rows written, mark 2026-01-02 12:00:02" in run(
        "run"
    )
    expected_rows = [(date(2026, 1, 1), 2, 2, 12.65), (date(2026, 1, 2), 1, 0, -8.2)]
    assert collect_sorted_rows(lake.read("gold.reports.daily_fixes")) == expected_rows
    assert collect_sorted_rows(
        lake.read("gold.for_press_office.daily_fixes"), "max_latitude"
    ) == [(-8.0,), (13.0,)]
    assert "n/a" in run(
        "sql", "SELECT latitude FROM silver_tracking_positions_quarantine"
    )

    assert "no_new_data" in run("run")
    correction = {
        "epoch": 1767355200,
        "position": {"lat": "-9"},
        "received": "2026-01-03T00:00:00",
    }
    (example / "landing" / "positions" / "correction.json").write_text(
        json.dumps(correction)
    )
    run("run")
    assert collect_sorted_rows(
        lake.read("gold.reports.daily_fixes"), "max_latitude"
    ) == [(-9.0,), (12.65,)]
    assert "2026-01-03 00:00:00" in run("marks")
    assert "bronze.tracking.positions\t6 rows" in run("tables")


def test_load_supports_slices_period_backfill_and_full_reload(run):
    run("bronze", "positions")
    assert run("load", "positions", "--slices", "1 day").count("loaded") == 2
    assert "1 read, 0 inserted, 1 updated" in run(
        "load", "positions", "--period", "2026-01-02", "2026-01-03"
    )
    assert "5 read, 3 inserted" in run(
        "load", "positions", "--from-start", "--destination", "silver.trial.positions"
    )


def test_tables_can_be_previewed_validated_and_profiled(run, lake):
    run("bronze")
    assert "|insert|NULL           |3    |" in run("preview", "positions")
    assert not lake.holds("silver.tracking.positions")
    run("silver")
    output = run("validate", "silver.tracking.positions", "positions", status=1)
    assert output == "on_earth: broken by 0 of 3 rows\nhealthy: broken by 1 of 3 rows\n"
    assert "|position.lat|5 " in run(
        "profile", "bronze.tracking.positions", "status, position.lat"
    )


def test_full_refresh_requires_ingest_names(run):
    run("bronze")
    assert "needs the names" in run("bronze", "--full-refresh", status=1)
    assert "5 new rows" in run("bronze", "positions", "--full-refresh")
    assert "bronze.tracking.positions\t5 rows" in run("tables")


def test_draft_outputs_parsable_contract(run):
    run("bronze")
    draft = Contract.from_json(
        json.loads(run("draft", "bronze.tracking.positions", "new"))
    )
    assert (draft.watermark_column, draft.destination_table) == (
        "received",
        "silver.tracking.positions",
    )


def test_compacted_table_keeps_rows_and_is_readable_by_catalog_name(spark, run):
    run("bronze")
    catalog_args = "--catalog-names", "example_{catalog}_{schema}.{table}"
    run(*catalog_args, "compact", "bronze.tracking.positions", "--sort-by", "received")
    assert spark.read.table("example_bronze_tracking.positions").count() == 5


def test_failed_report_does_not_block_other_reports(run, lake, example):
    measures = {"total": {"function": "sum", "of": "no_such_column"}}
    invalid_report = {
        "name": "broken",
        "source": "silver.tracking.positions",
        "measures": measures,
    }
    (example / "metadata" / "gold" / "report.json").write_text(
        json.dumps(invalid_report)
    )
    assert "broken: failed" in run("run", status=1)
    assert lake.holds("gold.for_press_office.daily_fixes")


def test_failures_print_error_and_exit_with_status_one(run):
    assert "unknown_source_column 'position.lat'" in run("check", status=1)
    assert "does not exist" in run("silver", status=1)
    assert "nothing is declared under the names typo" in run("bronze", "typo", status=1)
    run("bronze")
    assert run("check") == ""
