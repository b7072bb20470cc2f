"""Cluster near-duplicate documents as connected components of candidate pairs verified by alignment.

The result is identical to aligning every candidate pair, but most pairs are never generated:

1. Documents with identical word sequences are deduplicated into a single text.
2. Texts are bucketed by sketch sample. Candidate pairs share several buckets, so each text can skip its few
   largest buckets (typically boilerplate) without losing any candidates.
3. Each text is aligned with the leader of each of its buckets, which connects large clusters in linear time.
4. Only buckets that still span multiple components are searched further, in tiles of bounded size. An upper bound
   on shared k-mers prunes most of these pairs, such as texts that have only one passage in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import column
from lakeloom.llm.groups import (
    find_connected_components,
    salted_join,
    with_group_aggregates,
)
from lakeloom.llm.near_duplicates.alignment import are_similar
from lakeloom.llm.near_duplicates.order_minhash import OrderMinHash, hash_words
from lakeloom.llm.runtime import (
    Columns,
    map_batches,
    row_key,
    unique_column_name,
    valid_utf8_text,
    working_tables,
    written,
)
from lakeloom.llm.texts import slice_ranges

SIMILARITY_THRESHOLD = 0.8
TILE_SIZE = 512


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: OrderMinHash = OrderMinHash(),
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document: ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size`` and ``kept``.

    Two texts are linked if both the Jaccard similarity of their labelled k-mers and their full-text edit similarity
    are at least ``threshold``; ``minhash`` determines the false negative rate. Words are split on whitespace and
    lowercased before comparison.

    Texts with identical word sequences always share a cluster, as do all empty and blank texts; a text too short to
    sketch has no other links. A null text forms its own cluster. Duplicate rows get the same cluster and ``kept``
    value. Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_documents(docs, threshold, minhash, tile).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep one row per cluster, preserving all columns. Ties on id and text are broken by the other columns."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "rank")
    duplicate_keys = (
        _cluster_documents(docs, threshold, minhash, TILE_SIZE)
        .filter("NOT kept")
        .select(F.col("key").alias(key_col))
    )
    tiebreaker = F.struct(
        *(column(name) for name in docs.columns if name != "text")
    ).cast("string")
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    ranked = docs.withColumn(key_col, row_key()).withColumn(rank_col, row_number)
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col, rank_col)
    )


def _cluster_documents(
    docs: DataFrame, threshold: float, minhash: OrderMinHash, tile: int
) -> DataFrame:
    with working_tables() as materialize:
        sketched = docs.select(
            row_key().alias("key"), "doc_id", minhash.of_text().alias("found")
        )
        doc_sketches = materialize(sketched.select("key", "doc_id", "found.*"))
        deduplicated = doc_sketches.filter("size(sketch) > 0").dropDuplicates(
            ["digest"]
        )
        nodes = materialize(
            deduplicated.select(
                F.monotonically_increasing_id().alias("node"), "digest", "key", "sketch"
            )
        )
        members = materialize(_find_candidate_buckets(nodes, minhash))
        texts = docs.select(
            row_key().alias("key"), valid_utf8_text().alias("text")
        ).dropDuplicates(["key"])
        candidate_nodes = nodes.join(members.select("node").distinct(), "node").join(
            texts, "key"
        )
        candidate_nodes = materialize(
            candidate_nodes.select(
                "node", "sketch", "text", minhash.parities_of_text().alias("parity")
            )
        )

        edges = find_connected_components(
            materialize(
                _verify_pairs(
                    materialize(_generate_leader_pairs(members)),
                    candidate_nodes,
                    threshold,
                    minhash,
                )
            ),
            materialize,
        )
        remaining_pairs = materialize(
            _generate_cross_component_pairs(
                _with_component(members, edges),
                candidate_nodes,
                threshold,
                minhash,
                tile,
            )
        )
        if not remaining_pairs.isEmpty():
            edges = find_connected_components(
                edges.union(
                    materialize(
                        _verify_pairs(
                            remaining_pairs, candidate_nodes, threshold, minhash
                        )
                    )
                ),
                materialize,
            )

        connected_nodes = nodes.join(
            edges.select(
                F.explode(F.array("high", "low")).alias("node"), "low"
            ).distinct(),
            "node",
        )
        return written(
            _assign_cluster_ids(
                doc_sketches,
                connected_nodes.select("digest", F.col("low").alias("component")),
            )
        )


def _find_candidate_buckets(nodes: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return the buckets to search for each text, skipping singletons and its ``agreeing - 1`` largest buckets.

    No candidate pair is lost: its smallest shared bucket ranks after at least ``agreeing - 1`` others for both texts.
    """
    members = nodes.select("node", F.explode("sketch").alias("bucket"))
    shared_buckets = with_group_aggregates(
        members, "bucket", "node", having=F.col("size") > 1, size=(F.sum, F.lit(1))
    )
    node_window = Window.partitionBy("node")
    size_rank = F.row_number().over(node_window.orderBy(F.desc("size"), "bucket"))
    ranked = shared_buckets.withColumns(
        {"rank": size_rank, "company": F.sum("size").over(node_window)}
    )
    return ranked.filter(F.col("rank") >= minhash.agreeing).select(
        "bucket", "node", "company"
    )


def _generate_leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with its bucket leaders (``other``), along with the candidate edge (``high``, ``low``).

    The leader is the member with the largest total bucket size (``company``), which tends to be central to its cluster.
    """
    with_leader = with_group_aggregates(
        members, "bucket", "node", leader=(F.max, F.struct("company", "node"))
    )
    pairs = (
        with_leader.selectExpr("node", "leader.node AS other")
        .filter("node != other")
        .distinct()
    )
    return pairs.selectExpr(
        "*", "greatest(node, other) AS high", "least(node, other) AS low"
    )


def _with_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    joined = members.join(edges.withColumnRenamed("high", "node"), "node", "left")
    return joined.select("bucket", "node", F.coalesce("low", "node").alias("component"))


def _generate_cross_component_pairs(
    members: DataFrame,
    candidate_nodes: DataFrame,
    threshold: float,
    minhash: OrderMinHash,
    tile: int,
) -> DataFrame:
    """Return candidate pairs that span two components.

    At least one node of each such pair is outside its bucket's largest component.
    """
    component_counts = members.groupBy("bucket", "component").count()
    largest_component = F.max(F.struct("count", "component")).alias("main")
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.sum("count").alias("size"), largest_component
    )
    mixed_buckets = salted_join(
        members, bucket_stats.filter("size > main.count"), "bucket", "node"
    )
    num_rows = F.ceil(F.expr("size - main.count") / tile)
    num_cols = F.ceil(F.col("size") / tile)
    node_row, node_col = (
        F.pmod(F.xxhash64("node"), count) for count in (num_rows, num_cols)
    )

    def assign_tile(row: Column, col: Column, is_minority: bool) -> Column:
        return F.struct(
            row.alias("row"), col.alias("column"), F.lit(is_minority).alias("outsider")
        )

    column_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: assign_tile(row, node_col, False),
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), num_cols - 1), lambda col: assign_tile(node_row, col, True)
    )
    assignments = F.when(F.expr("component = main.component"), column_tiles).otherwise(
        F.concat(column_tiles, row_tiles)
    )
    member = F.struct(
        "node", "component", "sketch", "parity.kmers", "parity.bits"
    ).alias("member")
    tiled_members = mixed_buckets.join(candidate_nodes.drop("text"), "node").select(
        "bucket", member, F.inline(assignments)
    )
    tiles = tiled_members.groupBy("bucket", "row", "column").agg(
        F.collect_list(F.when(F.col("outsider"), F.col("member"))).alias("outsiders"),
        F.collect_list(F.when(~F.col("outsider"), F.col("member"))).alias("others"),
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tile_pairs = [
                _prefilter_candidates(left.values, right.values, threshold, minhash)
                for left, right in zip(*batch.columns)
            ]
            yield dict(
                zip(
                    ("node", "other", "high", "low"),
                    np.unique(np.concatenate(tile_pairs), axis=0).T.copy(),
                )
            )

    pairs = map_batches(
        tiles.select("outsiders", "others"),
        search_tiles,
        "node long, other long, high long, low long",
    )
    return pairs.distinct()


def _prefilter_candidates(
    left: pa.StructArray, right: pa.StructArray, threshold: float, minhash: OrderMinHash
) -> np.ndarray:
    """Return the candidate pairs in a tile that could meet the threshold.

    Each row holds two node ids followed by two component ids, each pair in descending order.
    """
    sketches = [
        side.field("sketch").flatten().to_numpy().reshape(-1, minhash.samples)
        for side in (left, right)
    ]
    pair_indices = np.nonzero(
        (sketches[0][:, None] == sketches[1]).sum(axis=2, dtype=np.uint16)
        >= minhash.agreeing
    )
    nodes, components, kmer_counts = (
        np.column_stack(
            [
                side.field(name).to_numpy()[indices]
                for side, indices in zip((left, right), pair_indices)
            ]
        )
        for name in ("node", "component", "kmers")
    )
    bits = [_to_bit_matrix(side.field("bits")) for side in (left, right)]
    max_distance = kmer_counts.sum(axis=1) * (1 - threshold) / (1 + threshold) + 1e-6
    is_candidate = (components[:, 0] != components[:, 1]) & (
        np.ptp(kmer_counts, axis=1) <= max_distance
    )
    for chunk in np.array_split(
        np.flatnonzero(is_candidate), 1 + is_candidate.sum() // TILE_SIZE
    ):
        hamming_distance = np.bitwise_count(
            bits[0][pair_indices[0][chunk]] ^ bits[1][pair_indices[1][chunk]]
        ).sum(axis=1)
        is_candidate[chunk] = hamming_distance <= max_distance[chunk]
    return -np.hstack(
        [np.sort(-nodes[is_candidate]), np.sort(-components[is_candidate])]
    )


def _to_bit_matrix(bits: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(bits.to_pylist()), np.uint64).reshape(len(bits), -1)


def _verify_pairs(
    pairs: DataFrame,
    candidate_nodes: DataFrame,
    threshold: float,
    minhash: OrderMinHash,
) -> DataFrame:
    """Return the edges of pairs that pass the sketch, Jaccard similarity and edit similarity checks."""
    other_nodes = candidate_nodes.selectExpr(
        "node AS other", "sketch AS other_sketch", "text AS other_text"
    )
    text_pairs = salted_join(
        pairs.join(candidate_nodes.select("node", "sketch", "text"), "node"),
        other_nodes,
        "other",
        "node",
    )
    candidates = text_pairs.filter(
        F.size(F.array_intersect("sketch", "other_sketch")) >= minhash.agreeing
    )

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in slice_ranges(batch["text"]):
                left, right = (
                    _words_and_kmers(batch[name][rows], minhash)
                    for name in ("text", "other_text")
                )
                yield batch[rows].filter(
                    [
                        _jaccard(left_kmers, right_kmers) >= threshold
                        and are_similar(left_words, right_words, threshold)
                        for (left_words, left_kmers), (right_words, right_kmers) in zip(
                            left, right
                        )
                    ]
                )

    return map_batches(
        candidates.select("high", "low", "text", "other_text"),
        filter_similar,
        "high long, low long",
    ).distinct()


def _words_and_kmers(
    texts: pa.Array, minhash: OrderMinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = hash_words(texts)
    return zip(
        *(
            np.split(hashes, offsets[1:-1])
            for hashes, offsets in (words, minhash.labelled_kmers(*words))
        )
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def _assign_cluster_ids(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Label each row with its cluster's smallest document id, aggregating first by digest and then by component."""
    docs = docs.select("key", "doc_id", F.coalesce("digest", "key").alias("digest"))
    first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias(
        "own_first"
    )
    digest_stats = (
        docs.groupBy("digest")
        .agg(first_doc, F.count("*").alias("copies"))
        .join(components, "digest", "left")
    )
    with_cluster_key = digest_stats.withColumn(
        "class", F.coalesce(F.col("component").cast("string"), "digest")
    )
    clusters = with_group_aggregates(
        with_cluster_key,
        "class",
        "digest",
        first=(F.min, "own_first"),
        class_size=(F.sum, "copies"),
    )
    clustered_docs = salted_join(
        docs, clusters.select("digest", "first", "class_size"), "digest", "key"
    )
    return clustered_docs.selectExpr(
        "key",
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "key = first.key AS kept",
    )
