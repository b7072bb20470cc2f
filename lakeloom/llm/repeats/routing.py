"""Co-locate candidate duplicate substrings so that independent suffix arrays can find every repeat in a corpus.

A window's anchor is its minimizer, the minimum hash of its shorter n-grams, so identical windows have the same
anchor. A window whose anchor occurs in no other document cannot be a repeat and is filtered out. Every other anchor
gets a routing key (``home``) derived from one of its occurrences. Adjacent anchors in a duplicated passage usually
get the same key, so the passage is routed in one piece.

Anchors are pre-aggregated per block of documents, so a frequent anchor is shuffled once per block, not per document.
Hash collisions only cause extra text to be shuffled; they never cause a repeat to be missed.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.runtime import (
    Columns,
    repartition_by_group,
    map_groups,
    make_arrow_table_function,
)
from lakeloom.llm.texts import (
    LOW_32_MASK,
    HASH_MULTIPLIER,
    TextBuffer,
    mix64,
    owners,
    concat_ranges,
    run_starts,
    slice_ranges,
    sliding_minimum,
)

# Routing keys are derived from chunks of this many windows. Segments never cross a chunk boundary.
STRETCH = 4096
HASHED_SLICE_BYTES = 48 * 1024

# A bucket-local anchor and a routing key whose lowest bit is set if the sender saw the anchor in multiple documents.
_ENTRY_DTYPE = np.dtype([("anchor", "<u4"), ("home", "<u4")])


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with each run's row index, start offset and window count."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def route_segments(texts_df: DataFrame, length: int, num_blocks: int) -> DataFrame:
    """Extract segments covering every window that may repeat, from rows of ``key``, ``doc_id`` and binary ``text``.

    Returns ``key``, ``doc_id``, ``start``, ``bytes`` and ``home``. Segments sharing a window have the same ``home``.
    """
    block = F.pmod(F.xxhash64("key"), F.lit(num_blocks)).cast("int")
    blocks_df = repartition_by_group(
        texts_df.withColumn("block", block), "block", num_blocks
    ).dropDuplicates(["block", "key"])
    message_schema = "block int, bucket int, entries binary"
    anchors_df = map_groups(
        blocks_df,
        "block",
        functools.partial(_emit_anchors, length=length, buckets=num_blocks),
        message_schema,
    )
    shared_anchors_df = map_groups(
        repartition_by_group(anchors_df, "bucket", num_blocks),
        "bucket",
        _resolve_shared_anchors,
        message_schema,
    )
    segment_schema = "key string, doc_id long, start long, bytes binary, home long"
    extract = make_arrow_table_function(
        lambda tables: _extract_segments(*tables, length, num_blocks), segment_schema
    )
    cogrouped = blocks_df.groupBy("block").cogroup(
        repartition_by_group(shared_anchors_df, "block", num_blocks).groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda docs, shared_anchors: extract((docs, shared_anchors)), segment_schema
    )


def find_anchor_runs(column: pa.Array, length: int, buckets: int) -> AnchorRuns:
    """Find runs of windows sharing an anchor. An anchor's high 32 bits are its bucket; the low 32 are hash bits."""
    num_words = max(1, 2 * length // 3 // 8)
    parts = []
    for rows in slice_ranges(column, HASHED_SLICE_BYTES):
        texts = TextBuffer(column[rows])
        min_hashes = sliding_minimum(
            _hash_byte_ngrams(texts, num_words), length - 8 * num_words + 1
        )
        window_counts = np.maximum(np.diff(texts.bounds) - length, 0)
        chunk_counts = -(-window_counts // STRETCH)
        is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
        is_run_start[
            texts.bounds[owners(chunk_counts)]
            + STRETCH * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        ] = True
        is_run_start[texts.bounds[:-1] + window_counts] = True
        starts = np.flatnonzero(is_run_start)
        first_runs = np.searchsorted(starts, texts.bounds[:-1])
        run_counts = (
            np.searchsorted(starts, texts.bounds[:-1] + window_counts) - first_runs
        )
        valid_runs = concat_ranges(first_runs, run_counts)
        row_indices = owners(run_counts)
        hashes = mix64(min_hashes[starts[valid_runs]])
        anchors = ((hashes >> np.uint64(32)) * np.uint64(buckets) & ~LOW_32_MASK) | (
            hashes & LOW_32_MASK
        )
        locations = (
            rows.start + row_indices,
            starts[valid_runs] - texts.bounds[row_indices],
            starts[valid_runs + 1] - starts[valid_runs],
        )
        parts.append(
            (anchors.view(np.int64), *(values.astype(np.int32) for values in locations))
        )
    return AnchorRuns(*map(np.concatenate, zip(*parts)))


def _hash_byte_ngrams(texts: TextBuffer, num_words: int) -> np.ndarray:
    """Hash the ``8 * num_words`` bytes starting at each offset. This runs twice per byte, so the hash is kept cheap."""
    word_hashes = texts.eights() * HASH_MULTIPLIER
    word_hashes ^= word_hashes >> np.uint64(29)
    hashes = word_hashes * HASH_MULTIPLIER
    for offset in range(8, 8 * num_words, 8):
        hashes[:-offset] += word_hashes[offset:]
        hashes *= HASH_MULTIPLIER
    return hashes


def _emit_anchors(block: pa.Table, length: int, buckets: int) -> Columns:
    runs = find_anchor_runs(block["text"].combine_chunks(), length, buckets)
    order = np.argsort(runs.anchors)
    anchors = runs.anchors[order]
    doc_ids = block["doc_id"].to_numpy()[runs.rows[order]]
    chunk_hashes = mix64(
        doc_ids.view(np.uint64) * HASH_MULTIPLIER
        + (runs.starts[order] // STRETCH).astype(np.uint64)
    )
    group_starts = run_starts(anchors)
    in_multiple_docs = np.minimum.reduceat(
        doc_ids, group_starts
    ) != np.maximum.reduceat(doc_ids, group_starts)
    routing_keys = (
        np.minimum.reduceat(chunk_hashes.astype(np.uint32), group_starts) >> 1 << 1
        | in_multiple_docs
    )
    target_buckets, payloads = _pack_entries(
        anchors[group_starts] >> 32, anchors[group_starts], routing_keys
    )
    return {
        "block": np.full(len(payloads), block["block"][0].as_py()),
        "bucket": target_buckets,
        "entries": payloads,
    }


def _resolve_shared_anchors(mail: pa.Table) -> Columns:
    """Return each block's anchors in this bucket that occur in multiple documents, with their minimum routing key."""
    source_blocks, entries = _unpack_entries(mail, "block")
    order = np.argsort(
        entries["anchor"].astype(np.uint64) << np.uint64(32) | entries["home"]
    )
    group_starts = run_starts(entries["anchor"][order])
    counts = np.diff(group_starts, append=len(order))
    min_keys = entries["home"][order[group_starts]]
    routing_keys = np.empty(len(order), np.uint32)
    routing_keys[order] = np.repeat(min_keys | (counts > 1), counts)
    shared = np.flatnonzero(routing_keys & 1)
    target_blocks, payloads = _pack_entries(
        source_blocks[shared], entries["anchor"][shared], routing_keys[shared]
    )
    return {
        "block": target_blocks,
        "bucket": np.full(len(payloads), mail["bucket"][0].as_py()),
        "entries": payloads,
    }


def _extract_segments(
    block: pa.Table, shared_anchors: pa.Table, length: int, buckets: int
) -> Columns:
    texts = block["text"].combine_chunks()
    runs = find_anchor_runs(texts, length, buckets)
    source_buckets, entries = _unpack_entries(shared_anchors, "bucket")
    entry_indices = pd.Index(source_buckets << 32 | entries["anchor"]).get_indexer(
        runs.anchors
    )
    shared = np.flatnonzero(entry_indices >= 0)
    routing_keys, rows, starts = (
        entries["home"][entry_indices[shared]],
        runs.rows[shared],
        runs.starts[shared],
    )
    first_runs = run_starts(
        shared - np.arange(len(shared)), rows, starts // STRETCH, routing_keys
    )
    sizes = np.add.reduceat(runs.counts[shared], first_runs) + length - 1
    rows, starts = rows[first_runs], starts[first_runs]
    views = {
        row: memoryview(texts[row].as_buffer()) for row in np.unique(rows).tolist()
    }
    extents = zip(rows.tolist(), starts.tolist(), sizes.tolist())
    segments = [bytes(views[row][start : start + size]) for row, start, size in extents]
    id_columns = {
        name: block[name].combine_chunks().take(rows) for name in ("key", "doc_id")
    }
    return id_columns | {
        "start": starts,
        "bytes": segments,
        "home": routing_keys[first_runs],
    }


def _pack_entries(
    targets: np.ndarray, anchors: np.ndarray, routing_keys: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack consecutive entries with the same target into one binary value, which is far cheaper than a row each."""
    entries = np.empty(len(anchors), _ENTRY_DTYPE)
    entries["anchor"], entries["home"] = anchors, routing_keys
    group_starts = run_starts(targets)
    offsets = (np.append(group_starts, len(entries)) * _ENTRY_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
    return targets[group_starts], pa.Array.from_buffers(
        pa.binary(), len(group_starts), buffers
    )


def _unpack_entries(
    mail: pa.Table, source_column: str
) -> tuple[np.ndarray, np.ndarray]:
    payloads = mail["entries"].to_pylist()
    counts = (
        np.fromiter(map(len, payloads), np.int64, len(payloads))
        // _ENTRY_DTYPE.itemsize
    )
    return np.repeat(
        mail[source_column].to_numpy().astype(np.int64), counts
    ), np.frombuffer(b"".join(payloads), _ENTRY_DTYPE)
