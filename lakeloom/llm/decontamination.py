"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of word k-grams, the k-gram with the minimum hash is selected as a fingerprint, so two texts that
share a window also share its fingerprint. Documents are joined to benchmark items on fingerprint, and each match is
extended word by word in both directions. No shared window is missed and no shorter match is reported.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import fits_broadcast
from lakeloom.llm.groups import salted_join
from lakeloom.llm.runtime import (
    Columns,
    map_text_slices,
    row_key,
    unique_column_name,
    working_tables,
    written,
)
from lakeloom.llm.texts import (
    LOW_32_MASK,
    TextBuffer,
    byte_class,
    ngram_hashes,
    to_list_array,
    matrix_to_list_array,
    run_starts,
    sliding_minimum,
    window_starts,
)

WINDOW_WORDS = 10
# The Bloom filter of benchmark fingerprints is broadcast, so cap its size at 32 MiB.
MAX_BLOOM_BITS = 2**28
BLOOM_BITS_PER_FINGERPRINT = 4096

_WORD_BYTE = byte_class(lambda byte: bytes([byte]).isalnum() or byte >= 0x80)
# Each fingerprint carries its context as word hashes: `behind` (nearest first) and `ahead` (from its first word on).
_FINGERPRINTS_SCHEMA = "prints array<struct<fingerprint: long, window: int, at: long, behind: array<long>, ahead: array<long>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions) and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A word is a hit if it
    is part of a span matching ``window_size`` consecutive words of a benchmark item (``item_id``, ``text``), or all
    of a shorter item.

    Null and empty texts have no words, so they never match. Duplicate documents and documents with a null ID each
    get their own row. Duplicate items count once, and an item with a null ID produces hits but is omitted from
    ``item_ids``. Other columns are ignored. An empty benchmark produces no hits.
    """
    scanned, hits = _find_benchmark_hits(docs, benchmark, window_size)
    hit_columns = {
        name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")
    }
    return (
        scanned.join(hits, "key", "left")
        .withColumns(hit_columns)
        .select("doc_id", "n_words", *hit_columns)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a hit, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    contaminated = written(
        _find_benchmark_hits(docs, benchmark, window_size)[1].select(
            F.col("key").alias(key_col)
        )
    )
    return docs.join(contaminated, row_key() == F.col(key_col), "left_anti")


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents' word counts and their hits by row key. Texts are read once and never shuffled."""
    items = benchmark.select(
        "item_id",
        map_text_slices(
            lambda texts: _fingerprint_items(texts, window_size), _FINGERPRINTS_SCHEMA
        ).alias("found"),
    )
    with working_tables() as materialize:
        item_fingerprints = materialize(
            items.select("item_id", F.inline("found.prints")).distinct()
        )
        window_sizes, n_fingerprints = item_fingerprints.agg(
            F.collect_set("window"), F.count("*")
        ).first()
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_fingerprints, n_fingerprints)
        )
        schema = f"n_words long, {_FINGERPRINTS_SCHEMA}"
        scan_expr = map_text_slices(
            lambda texts: _fingerprint_and_filter_docs(
                texts, window_sizes or [window_size], bloom_filter.value
            ),
            schema,
        )
        keyed = docs.select(row_key().alias("key"), "doc_id", scan_expr.alias("found"))
        scanned = written(keyed.select("key", "doc_id", "found.*"))
        return scanned, written(
            _extend_hits(scanned.select("key", F.inline("prints")), item_fingerprints)
        )


def _extend_hits(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    items = item_fingerprints.select(
        "fingerprint", F.struct("item_id", "window", "behind", "ahead").alias("item")
    )
    if fits_broadcast(item_fingerprints):
        joined = doc_fingerprints.join(F.broadcast(items), "fingerprint")
    else:
        joined = salted_join(doc_fingerprints, items, "fingerprint", "key")
    extended = joined.withColumns(
        {
            "start": F.col("at") - _match_length("behind"),
            "end": F.col("at") + _match_length("ahead"),
        }
    )
    hits = extended.filter("window = item.window AND end - start >= window")
    hit_positions = F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    return hits.groupBy("key").agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit_words"),
        F.sort_array(F.collect_set("item.item_id")).alias("item_ids"),
    )


def _match_length(side: str) -> Column:
    """Count the consecutive words that a document and an item share on one side of a fingerprint."""
    matches = F.zip_with(
        side,
        f"item.{side}",
        lambda doc_hash, item_hash: (doc_hash == item_hash) & (doc_hash != 0),
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def _build_bloom_filter(
    item_fingerprints: DataFrame, n_fingerprints: int
) -> np.ndarray:
    """Build a single-hash Bloom filter. A huge benchmark adds false positives to the join, never false negatives."""
    n_blocks = (
        min(MAX_BLOOM_BITS, BLOOM_BITS_PER_FINGERPRINT << n_fingerprints.bit_length())
        // 64
    )
    block_index = (
        F.shiftrightunsigned("fingerprint", 6).bitwiseAND(n_blocks - 1).alias("cell")
    )
    block_bits = (
        item_fingerprints.groupBy(block_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_blocks, np.int64)
    bloom_filter[block_bits["cell"].to_numpy()] = block_bits["bits"].to_numpy()
    return bloom_filter


def _fingerprint_items(column: pa.Array, window_size: int) -> Columns:
    words = _WordHashes(column)
    item_window_sizes = np.minimum(words.counts, window_size)
    selected = []
    for size in sorted({window_size, *item_window_sizes.tolist()} - {0}):
        positions, fingerprints = words.winnow(size)
        size_mask = item_window_sizes[words.owner[positions]] == size
        selected.append((size, positions[size_mask], fingerprints[size_mask]))
    return {"prints": words.with_surroundings(selected)}


def _fingerprint_and_filter_docs(
    column: pa.Array, window_sizes: Sequence[int], bloom_filter: np.ndarray
) -> Columns:
    words = _WordHashes(column)
    candidates = []
    for size in window_sizes:
        positions, fingerprints = words.winnow(size)
        is_candidate = (
            bloom_filter[(fingerprints >> 6) & (len(bloom_filter) - 1)]
            >> (fingerprints & 63)
        ) & 1 == 1
        candidates.append((size, positions[is_candidate], fingerprints[is_candidate]))
    return {"n_words": words.counts, "prints": words.with_surroundings(candidates)}


def _window_slack(window_size: int) -> int:
    """Return the window size minus the k-gram length, in words."""
    return window_size // 3


class _WordHashes:
    """The word hashes of a slice of texts."""

    def __init__(self, column: pa.Array):
        texts = TextBuffer(pc.ascii_lower(column))
        spans = texts.words(_WORD_BYTE)
        self.hashes = texts.hashes(spans)
        self.bounds = spans.bounds
        self.counts = spans.counts
        self.owner = spans.owners

    def winnow(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of each window's minimum-hash k-gram, taking the leftmost on ties."""
        kgram_hashes = ngram_hashes(
            self.hashes, window_size - _window_slack(window_size)
        )
        sort_keys = (kgram_hashes & ~LOW_32_MASK) | np.arange(
            len(kgram_hashes), dtype=np.uint64
        )
        min_keys = sliding_minimum(sort_keys, _window_slack(window_size) + 1)[
            window_starts(self.bounds, window_size)
        ]
        positions = (min_keys[run_starts(min_keys)] & LOW_32_MASK).view(np.int64)
        return positions, kgram_hashes[positions].view(np.int64)

    def with_surroundings(
        self, selected: Sequence[tuple[int, np.ndarray, np.ndarray]]
    ) -> pa.Array:
        """Return each text's fingerprints with enough context words to cover any window that contains them."""
        struct_arrays = []
        for window_size, positions, fingerprints in selected:
            fields = {
                "fingerprint": fingerprints,
                "window": np.full(len(positions), window_size, np.int32),
                "at": positions - self.bounds[self.owner[positions]],
                "behind": self._around(
                    positions, -1 - np.arange(_window_slack(window_size))
                ),
                "ahead": self._around(positions, np.arange(window_size)),
            }
            struct_arrays.append(pa.record_batch(fields).to_struct_array())
        positions = np.concatenate([positions for _, positions, _ in selected])
        order = np.argsort(positions, kind="stable")
        return to_list_array(
            np.searchsorted(positions[order], self.bounds),
            pa.concat_arrays(struct_arrays).take(order),
        )

    def _around(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the word hashes at ``offsets`` from each position, or 0 outside the bounds of its text."""
        word_indices = positions[:, None] + offsets
        text_indices = self.owner[positions, None]
        in_bounds = (word_indices >= self.bounds[text_indices]) & (
            word_indices < self.bounds[text_indices + 1]
        )
        return matrix_to_list_array(
            np.where(in_bounds, self.hashes[word_indices * in_bounds], np.uint64(0))
        )
