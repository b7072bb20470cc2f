"""Best-fit decreasing bin packing: assign chunks, longest first, to the fullest sequence with enough free space."""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.packing.tokens import encoder_for
from lakeloom.llm.runtime import (
    MOST_TASKS,
    Columns,
    map_batches,
    prepare_workers,
    valid_utf8_text,
)
from lakeloom.llm.texts import counts_to_offsets, owners, concat_ranges, slice_ranges

MAX_SEQUENCE_TOKENS = 2048
# Each pool (an independently packed partition) wastes about one sequence, or one in several thousand at this size.
DOCUMENTS_PER_POOL = 16_384
# Each distinct word is encoded once per slice, so larger slices avoid more repeated work.
ENCODED_SLICE_BYTES = 4 * 1024 * 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, splitting only oversized documents.

    Returns the columns of ``chunk_documents`` and ``assign_chunks_to_sequences``; use ``assemble_sequences`` to get
    one row per sequence. ``tokenizer_file`` only needs to exist on the driver.
    """
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_file, capacity, eos_token_id),
        docs.count(),
        capacity,
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the result into chunks of ``capacity`` tokens.

    Only a document's first chunk may be shorter. Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian uint32 token ids).

    A null or empty text produces one chunk containing only ``eos_token_id``. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in slice_ranges(batch["text"], ENCODED_SLICE_BYTES):
                token_ids, offsets = encoder_for(definition.value).encode(
                    batch["text"][rows]
                )
                yield _chunk_token_ids(
                    batch["doc_id"][rows],
                    np.insert(token_ids, offsets[1:], eos_token_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame,
    num_documents: int,
    capacity: int = MAX_SEQUENCE_TOKENS,
    pool_documents: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``. Chunks are contiguous from offset 0 in each sequence.

    Chunks are hash-partitioned into pools, so neither a large source nor a large group of duplicates causes skew.
    The pool count is derived from ``num_documents``. Spark sorts each pool, and a task tracks only the free space in
    its open sequences. Ties on length are broken by the other columns.
    """
    prepare_workers(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    num_pools = min(max(1, math.ceil(num_documents / pool_documents)), MOST_TASKS)
    pool_id = F.pmod(F.xxhash64("*"), F.lit(num_pools))
    pooled_chunks = chunks.withColumns(
        {"sequence_id": pool_id, "offset": F.lit(0).cast("long")}
    )
    sorted_chunks = pooled_chunks.repartitionById(
        num_pools, F.col("sequence_id").cast("int")
    ).sortWithinPartitions(F.desc("length"), *range(1, len(chunks.columns) + 1))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity)
        for batch in batches:
            bin_ids, offsets = (
                np.array([bins.place(n) for n in batch["length"].to_pylist()], np.int64)
                .reshape(-1, 2)
                .T
            )
            sequence_ids = bin_ids * num_pools + batch["sequence_id"].to_numpy()
            yield pa.record_batch(
                [*batch.columns[:-2], sequence_ids, offsets.copy()], schema=batch.schema
            )

    return sorted_chunks.mapInArrow(pack_partition, sorted_chunks.schema)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


class OpenBins:
    """Partially filled bins indexed by free space, with a segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the best-fitting bin, opening a new one if needed. Return the bin id and chunk offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {self.capacity}"
            )
        free_space = self._least_room(length)
        if free_space is None:
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        else:
            bin_id = self._bins[free_space].pop()
            self._update(free_space)
        if free_space > length:
            self._bins[free_space - length].append(bin_id)
            self._update(free_space - length)
        return bin_id, self.capacity - free_space

    def _least_room(self, length: int) -> int | None:
        """Return the smallest free space among bins that fit ``length`` tokens, or None if no bin fits.

        Walks up the tree until a subtree to the right is non-empty, then descends to its leftmost occupied leaf.
        """
        occupied = self._occupied
        node = self._leaves + length
        while not occupied[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if occupied[2 * node] else 2 * node + 1
        return node - self._leaves

    def _update(self, free_space: int) -> None:
        occupied = self._occupied
        node = self._leaves + free_space
        has_bins = bool(self._bins[free_space])
        while node and occupied[node] != has_bins:
            occupied[node] = has_bins
            has_bins = has_bins or occupied[node ^ 1]
            node >>= 1


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> Columns:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = owners(chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    byte_offsets = (4 * counts_to_offsets(ends - starts)).astype(np.int32)
    serialized_ids = pa.Array.from_buffers(
        pa.binary(),
        len(chunk_indices),
        [None, *map(pa.py_buffer, (byte_offsets, token_ids.astype("<u4")))],
    )
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": chunk_indices,
        "start": starts,
        "length": ends - starts,
        "ids": serialized_ids,
    }
