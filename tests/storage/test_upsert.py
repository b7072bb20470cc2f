import random

import pytest
from pyspark.sql import functions as F

from lakeloom.storage.location import Location
from lakeloom.storage.upsert import upsert_staged
from tests.helpers import sort_rows, collect_sorted_rows


@pytest.fixture
def table(lake):
    return lake.table("silver.test.table")


def upsert(table, df, keys, partition_by, **options):
    return upsert_staged(
        table,
        table.snapshot(),
        table.stage(df, partition_by=partition_by),
        keys,
        **options,
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_partitioned_upsert_matches_reference_dict(table, frame, null_safe):
    rng, expected = random.Random(1), {}
    for run, partition_by in enumerate(
        [None, "n % 5", "n % 5", "concat(s, '/ %=', n DIV 6)", None]
    ):
        keys = {
            (rng.choice([None, *range(12)]), rng.choice("ab"))
            for _ in range(12 - 2 * run)
        }
        batch_df = frame(
            "n int, s string, run int", *((*key, run) for key in keys)
        ).repartition(4)
        change = upsert(table, batch_df, ["n", "s"], partition_by, null_safe=null_safe)
        upserted = {
            key if null_safe or key[0] is not None else (key, run): (*key, run)
            for key in keys
        }
        assert change.replaced_rows == len(upserted.keys() & expected.keys())
        expected |= upserted
    assert collect_sorted_rows(table.read()) == sort_rows(expected.values())
    assert table.snapshot().rows == len(expected)


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(spark, table):
    upsert(table, spark.range(80).withColumn("run", F.lit(1)), ["id"], "id DIV 10")
    untouched = [
        Location(spark, part.folder)
        for part in table.snapshot().parts
        if not part.folder.endswith("=7")
    ]
    for folder in untouched:
        folder.move_to(table.location / folder.name)
    change = upsert(
        table, spark.range(75, 85).withColumn("run", F.lit(2)), ["id"], "id DIV 10"
    )
    assert collect_sorted_rows(change.touched_rows()) == sorted(
        [(n, 1) for n in range(75, 80)] + [(n, 2) for n in range(75, 85)]
    )
    for folder in untouched:
        (table.location / folder.name).move_to(folder)
    assert len(untouched) == 7 and set(map(str, untouched)) < {
        part.folder for part in table.snapshot().parts
    }
    assert collect_sorted_rows(table.read()) == [
        (n, 1 if n < 75 else 2) for n in range(85)
    ]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "100000"])
@pytest.mark.parametrize("partition_by", [None, "pmod(xxhash64(name), 8)"])
def test_upsert_does_not_duplicate_invalid_utf8_key(
    spark, table, configure, broadcast_bytes, partition_by
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    for run in (1, 2):
        upsert(
            table,
            spark.sql(f"SELECT string(X'4DFC6C6C6572') AS name, {run} AS run"),
            ["name"],
            partition_by,
        )
    assert collect_sorted_rows(table.read().select(F.hex("name"), "run")) == [
        ("4DFC6C6C6572", 2)
    ]


def test_upsert_leaves_attached_external_files_unchanged(spark, table, frame, tmp_path):
    external_path = str(tmp_path / "kept elsewhere")
    spark.range(6).withColumn("day", F.expr("int(id % 3)")).write.partitionBy(
        "day"
    ).parquet(external_path)
    table.attach(external_path)
    upsert(table, frame("id bigint, day int", (0, 9)), ["id"], "id % 2")
    assert collect_sorted_rows(table.read()) == [
        (n, n % 3 if n else 9) for n in range(6)
    ]
    assert collect_sorted_rows(spark.read.parquet(external_path)) == [
        (n, n % 3) for n in range(6)
    ]
