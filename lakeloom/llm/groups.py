"""Skew-resistant group aggregates, joins and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.frames import Materializer, estimate_size_bytes
from lakeloom.llm.runtime import Columns, map_batches

# Approximate number of edges a task contracts at a time. A materialized edge takes about eight bytes.
EDGES_PER_TASK = 500_000

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def compute_salt(df: DataFrame, *columns: str) -> Column:
    """Hash columns that vary within a group into a salt, with several salt buckets per shuffle partition."""
    return F.pmod(
        F.hash(*columns),
        F.lit(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add group aggregates such as ``size=(F.sum, F.lit(1))`` to each row, without shuffling a group to one task.

    Each aggregate must be a sum, minimum or maximum. Groups are salted on ``salt_by`` and partially aggregated
    first. Rows with a null key, and groups whose aggregates fail ``having``, are dropped.
    """
    salted = df.withColumn("salt", compute_salt(df, salt_by))
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(key))
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(
        group_aggs if having is None else group_aggs.filter(having), [key, "salt"]
    ).drop("salt")


def salted_join(df: DataFrame, lookup: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join ``df`` to ``lookup``, salting on ``salt_by`` to spread skewed join keys.

    Each ``lookup`` row is replicated only for the salt values that actually occur with its key.
    """
    salted = df.withColumn("salt", compute_salt(df, salt_by))
    return salted.join(
        salted.select(key, "salt").distinct().join(lookup, key), [key, "salt"]
    ).drop("salt")


def find_connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return edges that link the smallest node of each component (``low``) to each of its other nodes (``high``).

    ``edges`` must be materialized, with ``low`` < ``high``. Each task first contracts its partition locally. Then
    large-star and small-star steps alternate (Kiveris et al., 2014). They never increase the edge count, and the
    number of iterations is roughly logarithmic in the longest path. Each iteration is written with ``materialize``.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edge_buffer = np.zeros((2, 0), np.int64)
        for batch in batches:
            edge_buffer = np.hstack(
                [edge_buffer, [column.to_numpy() for column in batch.columns]]
            )
            if edge_buffer.shape[1] >= edges_per_task:
                yield _contract_to_stars(edge_buffer)
                edge_buffer = edge_buffer[:, :0]
        yield _contract_to_stars(edge_buffer)

    coalesced = edges.coalesce(
        min(1 + estimate_size_bytes(edges) // (8 * edges_per_task), 2**30)
    )
    edges = materialize(
        map_batches(coalesced, contract_partition, "high long, low long")
    )
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("low", "high")).toDF("node", "other")
        neighbors = with_group_aggregates(
            symmetric_edges, "node", "other", least=(F.min, F.least("node", "other"))
        )
        large_star_edges = neighbors.filter("other > node").select(
            F.col("other").alias("high"), F.col("least").alias("low")
        )
        smaller_neighbors = with_group_aggregates(
            large_star_edges, "high", "low", least=(F.min, "low")
        )
        relinked_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = materialize(
            smaller_neighbors.select(
                relinked_node.alias("high"), F.col("least").alias("low")
            ).distinct()
        )
    return edges


def _contract_to_stars(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while np.ptp(roots := parent[endpoints], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = nodes[parent] != nodes
    return {"high": nodes[is_leaf], "low": nodes[parent[is_leaf]]}


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.select("high", F.lit(True).alias("is_leaf")).union(
        edges.select("low", F.lit(False))
    )
    return (
        endpoints.groupBy("high")
        .agg((F.max("is_leaf") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
