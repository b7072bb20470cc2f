"""Test efficiency and correctness at scale: predicate pushdown, data skew, single-pass reads and task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakeloom import SilverJob, register_procedure
from lakeloom.frames import repartition_for_parallelism
from lakeloom.operators.aggregate import aggregate
from lakeloom.operators.audit import find_key_conflicts
from lakeloom.operators.dedup import latest_per_key, except_all_skew_safe
from lakeloom.operators.lookup import ROW_COUNT_COLUMN, lookup_join
from lakeloom.operators.merge import anti_join
from lakeloom.operators.profile import profile
from lakeloom.operators.projection import Projection, project
from lakeloom.operators.sequence import gaps
from lakeloom.operators.watermark import after_watermark, within_period
from lakeloom.storage.control import Watermark
from lakeloom.streaming.deduplication import append_distinct
from tests.declarations import contract, report
from tests.helpers import physical_plan, collect_sorted_rows, get_shuffle_row_counts

ROWS, TASKS, KEYS = 60_000, 12, 50


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about a third of the rows have key 0."""
    key = F.expr(f"IF(id % 3 = 0, 0, pmod(xxhash64(id), {KEYS}))")
    return spark.range(0, ROWS, 1, TASKS).select(
        key.alias("key"), F.expr("id % 2").alias("at"), "id"
    )


def test_watermark_filter_and_projection_are_pushed_down_to_parquet(lake, frame):
    table = lake.table("bronze.test.source")
    table.append(
        frame(
            "at bigint, note string, place struct<north: double, east: double>",
            (1, "", None),
        )
    )
    incremental_df = table.read().filter(
        after_watermark(
            F.col("at"), Watermark("c", "", "at", "7", "bigint").as_type(LongType()), 2
        )
    )
    plan = physical_plan(
        project(incremental_df, contract("at bigint", "place.north north double"))
    )
    assert "GreaterThan(at,5)" in plan
    assert "ReadSchema: struct<at:bigint,place:struct<north:double>>" in plan


def test_string_timestamp_bounds_are_pushed_down_without_losing_rows(lake, frame):
    in_period = [
        "  2025-03-09T12:00:01",
        "2025-03-09 12:00:01",
        "2025-03-10T05:59:59.9",
    ]
    after_period = ["2025-03-10 06:00:00"]
    excluded = [" 2025-03-08T23:00:00", "2025-03-09T11:00:00", "n/a", "", None]
    table = lake.table("bronze.test.source")
    table.append(frame("at string", *zip(in_period + after_period + excluded)))
    time_col = Projection(
        contract("at timestamp", plain_text=True), table.read().schema
    ).columns["at"]
    start, end = (
        F.lit(time).cast(time_col.type)
        for time in ("2025-03-09 12:00:00", "2025-03-10 06:00:00")
    )

    incremental_df = table.read().filter(
        after_watermark(time_col.value, start, stored=time_col.stored_time)
    )
    assert (
        "Or(GreaterThanOrEqual(at,2025-03-09),StringStartsWith(at, ))"
        in physical_plan(incremental_df)
    )
    assert collect_sorted_rows(incremental_df) == sorted(zip(in_period + after_period))
    period_df = table.read().filter(
        within_period(time_col.value, start, end, time_col.stored_time)
    )
    assert "LessThan(at,2025-03-10~)" in physical_plan(period_df)
    assert collect_sorted_rows(period_df) == list(zip(in_period))


@pytest.mark.parametrize("stored_as", ["int", "bigint", "timestamp_ltz"])
def test_epoch_second_and_timestamp_bounds_are_pushed_down(spark, lake, stored_as):
    table = lake.table("bronze.test.source")
    table.append(spark.range(58, 64).selectExpr("id", f"CAST(id AS {stored_as}) AS at"))
    time_col = Projection(contract("at timestamp"), table.read().schema).columns["at"]
    start, end = (
        F.lit(time).cast(time_col.type)
        for time in ("1970-01-01 00:01:00", "1970-01-01 00:01:01.5")
    )
    period_df = table.read().filter(
        within_period(time_col.value, start, end, time_col.stored_time)
    )
    assert re.search(
        r"GreaterThanOrEqual\(at,.*LessThanOrEqual\(at,", physical_plan(period_df)
    )
    assert collect_sorted_rows(period_df, "id") == [(60,), (61,)]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: latest_per_key(df, ["key"], ["at"]),
        lambda df: find_key_conflicts(
            df.withColumn("odd", F.col("id") % 4 > 1), ["key"], "at", ["odd"]
        ),
        lambda df: aggregate(
            df, report(["at"], "cube", rows="count", keys="count_distinct key")
        ),
        lambda df: profile(df, ["key"], by=["at"]),
    ],
    ids=["latest", "conflicts", "cube", "profile"],
)
def test_hot_key_is_partially_aggregated_before_shuffle(skewed, operator):
    assert max(get_shuffle_row_counts(operator(skewed))) <= 4 * KEYS * TASKS


def test_find_key_conflicts_shuffles_rare_keys_once_and_preaggregates_hot_key(
    spark, skewed
):
    rare_keys_df = spark.range(0, ROWS, 1, TASKS).selectExpr(
        "id * 2 DIV 3 AS key", "0 AS at", "id"
    )
    assert get_shuffle_row_counts(
        find_key_conflicts(rare_keys_df, ["key"], "at", ["id"])
    ) == [ROWS]
    mixed_keys_df = skewed.selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "at", "id % 5 AS value"
    )
    assert (
        sum(
            get_shuffle_row_counts(
                find_key_conflicts(mixed_keys_df, ["key"], "at", ["value"])
            )
        )
        < 0.7 * ROWS
    )


def test_cube_does_not_shuffle_multi_group_values_per_subtotal(spark):
    df = spark.range(0, ROWS, 1, TASKS).selectExpr(
        "id DIV 2 AS key", "id % 2 AS a", "id % 3 AS b", "0 AS c"
    )
    shuffle_counts = get_shuffle_row_counts(
        aggregate(df, report(["a", "b", "c"], "cube", keys="count_distinct key"))
    )
    assert sum(shuffle_counts) < 2.1 * ROWS


def test_stream_duplicates_are_partially_aggregated_before_shuffle(
    spark, lake, skewed, tmp_path, capsys
):
    skewed.select("key").write.parquet(str(tmp_path / "copies"))
    stream_df = spark.readStream.schema("key bigint").parquet(str(tmp_path / "copies"))
    stream = append_distinct(stream_df, lake.table("silver.test.distinct"))
    stream.wait()
    stream.query.explain()
    assert re.search(
        r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_min",
        capsys.readouterr().out,
    )


def test_lookup_join_broadcasts_small_table_or_salts_hot_key(spark, skewed, configure):
    lookup_df = spark.range(KEYS).toDF("key")
    assert "BroadcastHashJoin" in physical_plan(lookup_join(skewed, lookup_df, ["key"]))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"])
    assert "Broadcast" not in physical_plan(joined_df)
    (max_partition_rows,) = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_rows < ROWS / 4


def test_lookup_join_salts_hot_key_using_precomputed_row_counts(
    spark, frame, skewed, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    counts_df = frame(
        f"key bigint, {ROW_COUNT_COLUMN} bigint",
        (0, ROWS // 3),
        (0, 1),
        (1, 1),
        (None, 1),
    )
    joined_df = lookup_join(
        skewed, spark.range(KEYS).toDF("key"), ["key"], row_counts=counts_df
    )
    max_partition_rows, total_rows = (
        joined_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    assert max_partition_rows < ROWS / 4 and total_rows == ROWS


def test_gap_detection_partitions_window_by_block(spark):
    plan = physical_plan(gaps(spark.range(0, 10**6, 3), "id"))
    assert re.search(r"Window .*\[_block#\d+\]", plan)
    assert plan.count("SinglePartition") == 1


def test_gap_detection_packs_dense_positions_before_shuffle(spark):
    gaps_df = gaps(spark.range(0, ROWS, 1, TASKS).filter("id != 6400"), "id")
    assert max(get_shuffle_row_counts(gaps_df)) < ROWS / 30
    assert [tuple(row) for row in gaps_df.collect()] == [(6400, 6400, 1)]


def test_except_all_distributes_duplicates_across_tasks(spark, frame):
    df = spark.range(200_003).selectExpr("int(nullif(least(id, 3), 3)) AS n")
    difference_df = except_all_skew_safe(df, frame("n int", [None], [1], [1], [9]))
    assert dict(difference_df.groupBy("n").count().collect()) == {
        0: 1,
        2: 1,
        None: 199_999,
    }
    task_count = difference_df.select(F.spark_partition_id()).distinct().count()
    assert task_count >= min(spark.sparkContext.defaultParallelism, 20)


def test_repartitions_only_large_inputs_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df, single_partition_df, many_partitions_df = (
        spark.range(0, n, 1, p) for n, p in ((9, 1), (10**9, 1), (10**9, 999))
    )
    assert repartition_for_parallelism(small_df) is small_df
    assert repartition_for_parallelism(many_partitions_df) is many_partitions_df
    assert cores == 1 or f"RoundRobinPartitioning({cores})" in physical_plan(
        repartition_for_parallelism(single_partition_df)
    )


def test_repartitions_input_with_skewed_partitions(spark):
    balanced_df = spark.range(0, 10**6, 1, 64)
    skewed_df = balanced_df.filter("id < 10000")
    assert repartition_for_parallelism(balanced_df) is balanced_df
    assert (
        spark.sparkContext.defaultParallelism <= 2
        or "RoundRobinPartitioning"
        in physical_plan(repartition_for_parallelism(skewed_df))
    )


def test_upsert_does_not_shuffle_target_rows_with_null_keys(spark, skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target_df = skewed.selectExpr("IF(id % 3 = 0, NULL, id) AS id")
    unmatched_df = anti_join(target_df, spark.range(6), ["id"])
    assert (max(get_shuffle_row_counts(unmatched_df)), unmatched_df.count()) == (
        ROWS * 2 // 3,
        ROWS - 4,
    )


def test_ranked_upsert_writes_one_file_per_small_partition(spark, lake, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    options = {"replace": "if_ranked_higher", "partition_by": "key DIV 100"}
    job = SilverJob(
        lake, contract("key bigint", "at bigint", keys="key", ordering="at", **options)
    )
    job.load(spark.range(200).selectExpr("nullif(id, 0) AS key", "1L AS at"))
    duplicated_df = spark.range(600).selectExpr(
        "nullif(id % 300, 0) AS key", "nullif(id % 3, 0) AS at"
    )
    assert [part.file_count for part in job.load(duplicated_df).change.batch] == [1] * 4
    matched_rows = [(key, max(key % 3, 1)) for key in range(1, 200)]
    inserted_rows = [(n, n % 3 or None) for n in range(200, 300)]
    assert collect_sorted_rows(job.table.read(), "key", "at") == [
        (None, None),
        (None, 1),
        *matched_rows,
        *inserted_rows,
    ]


def test_silver_job_reads_source_once(spark, lake, skewed):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    job = SilverJob(
        lake,
        contract("key bigint", "id bigint", keys="key", ordering="id", watermark="id"),
    )
    job.load(spark.range(1).select("id", F.col("id").alias("key")))
    assert job.run(skewed.mapInArrow(count_rows, skewed.schema)).rows_written == KEYS
    assert rows_read.value == ROWS


def test_task_retries_do_not_affect_row_counts(lake, skewed):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def inject_task_failures(df, columns=()):
        return df.mapInArrow(fail_first_attempt, df.schema)

    register_procedure("unreliable", inject_task_failures)
    columns = "key string", "id bigint"
    contract_spec = contract(
        *columns,
        keys="id",
        ordering="id",
        watermark="id",
        procedures={"unreliable": "key"},
    )
    result = SilverJob(lake, contract_spec).run(inject_task_failures(skewed))
    assert (result.rows_read, result.rows_written, result.mark_after) == (
        ROWS,
        ROWS,
        str(ROWS - 1),
    )
    assert lake.read(contract_spec.destination_table).count() == ROWS
