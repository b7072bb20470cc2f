import itertools
import random
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.llm.queries import balanced_shards, table
from lakeloom.llm.sharding.flow import plan_min_cost_transfers, minimum_cost_flow
from lakeloom.llm.sharding.resharding import ShardLayout, reshard
from tests.helpers import collect_sorted_rows


@given(st.lists(st.integers(0, 9), min_size=16, max_size=16))
@settings(deadline=None)
def test_minimum_cost_flow_matches_brute_force_assignment(costs):
    arcs = {
        (("from", n // 4), ("to", n % 4)): (1, cost) for n, cost in enumerate(costs)
    }
    arcs |= {
        arc: (1, 0)
        for n in range(4)
        for arc in (("start", ("from", n)), (("to", n), "end"))
    }
    flow = minimum_cost_flow(arcs, "start", "end")
    min_cost = min(
        sum(costs[4 * n + target] for n, target in enumerate(order))
        for order in itertools.permutations(range(4))
    )
    assert (
        sum(flow.values()),
        sum(flow[arc] * cost for arc, (_, cost) in arcs.items()),
    ) == (12, min_cost)


@given(
    st.lists(st.integers(0, 50), max_size=8), st.lists(st.integers(0, 90), max_size=8)
)
@settings(deadline=None)
def test_transfers_move_only_bytes_over_capacity(sizes, capacities):
    if sum(sizes) > sum(capacities):
        with pytest.raises(ValueError, match="do not fit"):
            plan_min_cost_transfers(dict(enumerate(sizes)), capacities)
        return
    shard_sizes = defaultdict(int, enumerate(sizes))
    shard_capacities = defaultdict(int, enumerate(capacities))
    transfers = plan_min_cost_transfers(dict(shard_sizes), capacities)
    assert sum(size for _, _, size in transfers) == sum(
        max(size - shard_capacities[shard], 0) for shard, size in shard_sizes.items()
    )
    for source, target, size in transfers:
        shard_sizes[source], shard_sizes[target] = (
            shard_sizes[source] - size,
            shard_sizes[target] + size,
        )
    assert all(
        0 <= size <= shard_capacities[shard] for shard, size in shard_sizes.items()
    )


def stored(spark, df, path):
    df.write.parquet(str(path))
    return ShardLayout.of_files(spark, str(path))


def assert_contiguous_slots(layout):
    for _, shard_rows in itertools.groupby(
        collect_sorted_rows(layout.read(), "shard", "slot"), key=lambda row: row[0]
    ):
        assert all(slot == index for index, (_, slot) in enumerate(shard_rows))


def test_successive_reshards_reuse_files_of_shards_within_capacity(spark, tmp_path):
    old_layout = stored(
        spark,
        spark.range(0, 4000, 1, 4).selectExpr("id AS doc_id", "'same' AS text"),
        tmp_path / "a b",
    )
    new_layout = reshard(
        old_layout, [20_000, 30_000, 20_000, 5000, 5000], str(tmp_path / "second")
    )
    assert (
        new_layout.files[:3] == old_layout.files[:3]
        and old_layout.files[3] not in new_layout.files
    )
    assert new_layout.sizes == {0: 20_000, 1: 30_000, 2: 20_000, 3: 5000, 4: 5000}
    moved_df = (
        old_layout.read()
        .select("doc_id", "shard")
        .subtract(new_layout.read().select("doc_id", "shard"))
    )
    assert moved_df.count() == 15_000 / 20

    final_layout = reshard(
        ShardLayout.open(spark, str(tmp_path / "second")),
        [27_000, 26_000, 27_000],
        str(tmp_path / "third"),
    )
    assert final_layout.files[:3] == old_layout.files[:3]
    assert final_layout.sizes == pytest.approx(
        {0: 27_000, 1: 26_000, 2: 27_000}, abs=100
    )
    assert (
        collect_sorted_rows(final_layout.read(), "doc_id")
        == collect_sorted_rows(old_layout.read(), "doc_id")
        == list(zip(range(4000)))
    )
    assert_contiguous_slots(final_layout)


def test_reshard_preserves_edge_case_rows_and_all_columns(spark, documents, tmp_path):
    rng = random.Random(0)
    rows = [(1, None), (None, ""), (2, "é" * 300_000), *[(3, "copy")] * 400]
    rows += [(n, "x" * rng.randrange(9000)) for n in range(800)]
    docs_df = documents(rows).withColumnsRenamed(
        {"key": "_metadata", "rank": "to_shard"}
    )
    old_layout = stored(spark, docs_df.repartition(2), tmp_path / "old")
    new_layout = reshard(
        old_layout, old_layout.even_capacities(5), str(tmp_path / "new")
    )
    assert collect_sorted_rows(
        new_layout.read().drop("shard", "slot")
    ) == collect_sorted_rows(docs_df.drop("shard"))
    assert (
        max(new_layout.sizes.values()) < 1.02 * min(new_layout.sizes.values())
        and len(new_layout.sizes) == 5
    )
    assert_contiguous_slots(new_layout)


def test_reshard_handles_empty_input(spark, documents, tmp_path):
    old_layout = stored(spark, documents([]), tmp_path / "old")
    assert (
        reshard(old_layout, old_layout.even_capacities(3), str(tmp_path / "new"))
        .read()
        .collect()
        == []
    )


def test_layout_rejects_hive_partitioned_input(spark, documents, tmp_path):
    documents([(1, "a")]).write.partitionBy("doc_id").parquet(str(tmp_path / "old"))
    with pytest.raises(ValueError, match="folders"):
        ShardLayout.of_files(spark, str(tmp_path / "old"))


def test_balanced_shards_returns_forty_shards_of_similar_size(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report_df = balanced_shards(spark, data_dir)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in collect_sorted_rows(
            table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert collect_sorted_rows(report_df, "doc_id", "size", "text_crc32") == expected
    sizes = dict(report_df.groupBy("shard").sum("size").collect())
    assert sorted(sizes) == list(range(40)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )
