"""Tests for silver jobs that write to a table in the Spark session catalog."""

import uuid
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from lakeloom import SilverJob
from lakeloom.errors import DeclarationError, SchemaConflict
from tests.declarations import contract
from tests.helpers import collect_sorted_rows

SOURCE_SCHEMA = "key int, at int"


@pytest.fixture
def name():
    return f"spark_catalog.schema_{uuid.uuid4().hex}.destination"


@pytest.fixture
def job(lake, name):
    def make_job(*columns, **options):
        settings = {
            "keys": "key",
            "ordering": "at",
            "watermark": "at",
            "store": "catalog",
            **options,
        }
        return SilverJob(
            lake,
            contract(*(columns or ("key int", "at int")), **settings),
            destination_table=name,
        )

    return make_job


def test_initial_load_creates_schema_and_table_without_extra_copy(
    job, lake, frame, name
):
    result = job().run(frame(SOURCE_SCHEMA, (1, 1), (1, 2)))
    assert (
        result.inserted,
        result.mark_after,
        collect_sorted_rows(lake.read(name), "key", "at"),
    ) == (1, "2", [(1, 2)])
    assert len((lake.table(name).location / "data").folders()) == 1


@pytest.mark.parametrize(
    ("replace", "updated", "first_at"), [("always", 2, 4), ("if_newer", 1, 5)]
)
def test_subsequent_loads_upsert_rows(
    job, lake, frame, name, replace, updated, first_at
):
    job().load(frame(SOURCE_SCHEMA, (1, 5), (2, 5)))
    result = job(replace=replace).load(frame(SOURCE_SCHEMA, (1, 4), (2, 6), (3, 7)))
    assert (result.inserted, result.updated, result.table_rows, result.mark_after) == (
        1,
        updated,
        3,
        "7",
    )
    assert collect_sorted_rows(lake.read(name), "key", "at") == [
        (1, first_at),
        (2, 6),
        (3, 7),
    ]


def test_writes_utc_to_existing_timestamp_ltz_columns(spark, job, lake, frame, name):
    spark.sql(f"CREATE SCHEMA {name.rpartition('.')[0]}")
    spark.sql(
        f"CREATE TABLE {name} (key int, at timestamp_ltz, write_date string) USING parquet"
    )
    timestamp_job = job("key int", "at timestamp", watermark=None)
    source_df = frame(SOURCE_SCHEMA, (1, 3600))
    timestamp_job.run(source_df, datetime(2026, 1, 1))
    assert collect_sorted_rows(lake.read(name).selectExpr("unix_seconds(at)")) == [
        (3600,)
    ]
    assert collect_sorted_rows(timestamp_job.preview(source_df), "action") == [
        ("unchanged",)
    ]


def test_table_uses_declared_format_and_allows_new_columns(
    spark, job, lake, frame, name
):
    job(format="orc").load(frame(SOURCE_SCHEMA, (1, 1), (2, 1)))
    job("key int", "at int", "at again int").load(frame(SOURCE_SCHEMA, (2, 2)))
    assert collect_sorted_rows(spark.read.table(name), "key", "again") == [
        (1, None),
        (2, 2),
    ]
    assert all(path.endswith(".orc") for path in spark.read.table(name).inputFiles())


@pytest.mark.parametrize(
    ("stored_as", "error", "message"),
    [
        ("json", PySparkException, "does not support MERGE INTO"),
        ("orc PARTITIONED BY (at)", DeclarationError, "partitioned"),
    ],
)
def test_rejected_merge_leaves_table_and_watermark_unchanged(
    spark, job, lake, frame, name, stored_as, error, message
):
    """No built-in format supports ``MERGE INTO``, but Spark still resolves the full statement before rejecting it."""
    spark.sql(f"CREATE SCHEMA {name.rpartition('.')[0]}")
    spark.sql(
        f"CREATE TABLE {name} USING {stored_as} AS SELECT 1 AS key, '' AS write_date, 1 AS at"
    )
    with pytest.raises(error, match=message):
        job().run(frame(SOURCE_SCHEMA, (1, 2)))
    with pytest.raises(SchemaConflict):
        job("key bigint", "at int").run(frame(SOURCE_SCHEMA, (1, 2)))
    assert (
        collect_sorted_rows(lake.read(name), "at"),
        job().stored_mark().watermark_value,
    ) == ([(1,)], None)
