import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeloom import Lakehouse
from lakeloom.errors import (
    ConcurrentWrite,
    DeclarationError,
    SchemaConflict,
    TableNotFound,
)
from lakeloom.storage.journal import Journal
from lakeloom.storage.layout import compact, rewrite_layout
from tests.helpers import collect_sorted_rows, scanned_rows


@pytest.fixture
def table(lake):
    return lake.table("silver.test.table")


def test_reading_missing_table_raises_unless_schema_is_given(table):
    with pytest.raises(TableNotFound):
        table.read()
    assert collect_sorted_rows(table.read_as("a int")) == []


def test_schema_evolution_adds_columns_and_rejects_type_changes(table, frame):
    table.append(frame("a int", [1]))
    table.append(frame("b string, a int", ("x", 2)))
    with pytest.raises(SchemaConflict, match="a:bigint"):
        table.append(frame("a bigint", [3]))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "x")]


def test_reads_use_snapshot_isolation(table, frame):
    table.append(frame("a int", [1]))
    original_df = table.read()
    table.overwrite(original_df.select((F.col("a") + 1).alias("a")))
    assert (collect_sorted_rows(original_df), collect_sorted_rows(table.read())) == (
        [(1,)],
        [(2,)],
    )


def test_failed_and_unpublished_writes_are_not_visible(spark, table):
    table.append(spark.range(1))
    table.stage(spark.range(5))
    with pytest.raises(PySparkException):
        table.append(spark.range(0, 8, 1, 4).filter("assert_true(id < 7) IS NULL"))
    assert (table.read().count(), table.snapshot().rows) == (1, 1)


def test_publish_is_rejected_after_concurrent_write(lake, table, frame):
    base_snapshot = table.snapshot()
    staged = table.stage(frame("a int", [1]))
    lake.table(table.name).append(frame("a int", [2]))
    with pytest.raises(ConcurrentWrite):
        table.publish(base_snapshot, staged.parts, staged.schema)
    assert collect_sorted_rows(table.read()) == [(2,)]


def test_lakehouse_path_supports_special_characters(spark, tmp_path, frame):
    lake = Lakehouse(spark, str(tmp_path / "a b%20[1]{x}*é")).set_up()
    lake.table("bronze.test.t").append(frame("a int", [1]))
    assert (lake.table_names(), collect_sorted_rows(lake.read("bronze.test.t"))) == (
        ["bronze.test.t"],
        [(1,)],
    )


@pytest.mark.parametrize("name", ["t", "a.b.c.d", "a.b./etc", "a...", "a.b.c/../d"])
def test_rejects_malformed_table_names_and_path_traversal(lake, name):
    with pytest.raises(DeclarationError):
        lake.table(name)


def test_lakehouse_reads_temp_views_and_exposes_tables_as_views(
    spark, lake, table, frame
):
    frame("a int", [1]).createOrReplaceTempView("outside")
    table.append(lake.read("outside"))
    lake.create_views()
    assert collect_sorted_rows(spark.sql("SELECT * FROM silver_test_table")) == [(1,)]
    with pytest.raises(TableNotFound):
        lake.read("bronze.test.missing")


def test_rewrite_layout_preserves_rows_and_enables_partition_pruning(spark, table):
    for start in range(0, 40, 10):
        table.append(spark.range(start, start + 10, 1, 3))
    rewrite_layout(
        table, partition_by={"day": F.expr("nullif(id % 3, 0)")}, sort_by=["id"]
    )
    assert collect_sorted_rows(table.read()) == [(n, n % 3 or None) for n in range(40)]
    assert len(table.read().inputFiles()) == 3
    assert (
        table.read().filter("day = 1").select("_metadata.file_path").distinct().count()
        == 1
    )


def test_compaction_merges_only_small_files(spark, table):
    (large_part,) = table.append(spark.range(100, 50_000, 1, 1)).parts
    for start in (0, 50):
        table.append(spark.range(start, start + 50, 1, 3))
    compacted = compact(table, small_file_bytes=10_000)
    assert [
        (part.folder == large_part.folder, part.file_count) for part in compacted.parts
    ] == [(True, 1), (False, 1)]
    assert collect_sorted_rows(
        table.read().agg(F.count("*"), F.count_distinct("id"))
    ) == [(50_000, 50_000)]
    assert compacted.parts_after(3) == []
    assert compact(table, small_file_bytes=10_000).version == compacted.version


def test_journal_returns_latest_document_and_skips_unchanged_updates(lake):
    for number in range(11):
        assert Journal.named(lake.system, "A/b").update({"number": number})
    journal = Journal.named(lake.system, "A/b")
    assert not journal.update({"number": 10})
    assert journal.latest() == {"number": 10, "version": 11}
    assert Journal.named(lake.system, "a/B").latest() is None


@pytest.mark.parametrize("size", [0, 1, 90])
@pytest.mark.parametrize(
    "partition_by",
    [
        "nullif(id % 7, 3)",
        "array('', NULL, 'a/b =%', 'A', 'a', ' ')[int(id % 6)]",
        "timestamp_millis(id DIV 40 * 1500)",
        "id % 4 / 3",
    ],
)
def test_write_counts_partition_rows_without_rescanning(
    spark, table, partition_by, size
):
    with scanned_rows(spark) as scans:
        staged = table.stage(spark.range(0, size, 1, 3), partition_by=partition_by)
    assert sum(scans) == sum(part.rows for part in staged.parts) == size
    assert [part.rows for part in staged.parts] == [
        table.scan([part]).count() for part in staged.parts
    ]


@pytest.mark.parametrize("partitions", [6, 7, 20])
def test_row_counts_are_exact_when_partitions_exceed_counter_limit(
    spark, table, monkeypatch, partitions
):
    monkeypatch.setattr("lakeloom.storage.table.COUNTED_PARTITIONS", 6)
    staged = table.stage(spark.range(0, 99, 1, 3), partition_by=f"id % {partitions}")
    expected = {
        str(remainder): len(range(remainder, 99, partitions))
        for remainder in range(partitions)
    }
    assert {part.partition: part.rows for part in staged.parts} == expected
