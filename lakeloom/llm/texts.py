"""Vectorized tokenization, hashing and windowing of text batches with NumPy. Runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Small enough that arrays using eight bytes per input byte still fit in the CPU cache.
SLICE_BYTES = 512 * 1024

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_32_MASK = np.uint64(0xFFFFFFFF)

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(predicate: Callable[[int], bool]) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``predicate`` to 1 and all others to 0."""
    return bytes(map(predicate, range(256)))


NON_WHITESPACE = byte_class(lambda byte: byte not in b" \t\n\v\f\r")
UTF8_START_BYTE = byte_class(lambda byte: not 0x80 <= byte < 0xC0)


class Spans(NamedTuple):
    """Byte ranges in text order. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return owners(self.counts)


class TextBuffer:
    """A contiguous buffer of UTF-8 texts, each terminated by a newline. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.raw = b"\n".join([*texts, b""])
        self.bounds = counts_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int32).astype(np.int64)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self, class_table: bytes = NON_WHITESPACE) -> Spans:
        """Tokenize into maximal runs of bytes in a byte class. The class must not include the newline."""
        boundaries = np.flatnonzero(np.diff(self.marks(class_table), prepend=False))
        return self.spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def strings(self, spans: Spans) -> pa.Array:
        """Extract the text of each span. Spans must not overlap."""
        offsets = np.append(np.column_stack([spans.starts, spans.ends]), len(self.raw))
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.raw)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def eights(self) -> np.ndarray:
        """Return the eight bytes starting at each offset as a little-endian uint64."""
        return np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, based only on its bytes."""
        words64 = self.eights()
        lengths = spans.ends - spans.starts
        hashes = mix64(
            words64[spans.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining = lengths[pending] - offset
            next_words = (
                words64[spans.starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending]) ^ next_words
            pending = pending[remaining > 8]
        ranges = zip(spans.starts[pending].tolist(), spans.ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.raw[start:end]) for start, end in ranges),
            np.uint64,
        )
        return mix64(hashes)


def slice_ranges(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row ranges of about ``slice_bytes`` bytes. Texts are never split, so a slice may exceed that size."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [*run_starts(ends // slice_bytes).tolist(), len(column)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    return (column[rows] for rows in slice_ranges(column, slice_bytes))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine the ``ngram_size`` hashes starting at each position into one. N-grams near the end are truncated."""
    ngrams = hashes.copy()
    for offset in range(1, ngram_size):
        ngrams *= HASH_MULTIPLIER
        ngrams[:-offset] += hashes[offset:]
    return mix64(ngrams)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the window starting at each position. Windows near the end are truncated."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minimums = np.empty_like(values)
        np.minimum(values[:-step], values[step:], out=minimums[:-step])
        minimums[-step:] = values[-step:]
        values, covered = minimums, covered + step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start index of every window of ``window_size`` items that fits within a single group."""
    return concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: the first index and every index where any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def to_list_array(offsets: np.ndarray, items: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a hash matrix to a list of signed integers, since Spark has no unsigned types."""
    return to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
    )
