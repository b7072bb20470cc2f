"""Banded alignment of two sequences of words (Ukkonen, 1985)."""

from __future__ import annotations

import numpy as np

# Most candidate pairs are similar, so only check the bag-distance lower bound if unresolved after this many edits.
LOWER_BOUND_CHECK_EDITS = 24

_UNREACHED = np.full(2, -(2**60))


def are_similar(first: np.ndarray, second: np.ndarray, min_similarity: float) -> bool:
    """Return whether the edit similarity (1 - edit distance / longer length) is at least ``min_similarity``."""
    max_distance = int((1 - min_similarity) * max(len(first), len(second)) + 1e-9)
    return banded_edit_distance(first, second, max_distance) is not None


def banded_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> int | None:
    """Return the Levenshtein distance between two arrays of hashes, or None if it exceeds ``max_distance``.

    After each edit, only the furthest row reached on each diagonal of the band is kept. Memory is O(max_distance)
    and time scales with the length plus the squared distance, so very long near-duplicates are cheap to compare.
    """
    n_rows, n_columns = len(first), len(second)
    target_diagonal = n_columns - n_rows
    if abs(target_diagonal) > max_distance:
        return None
    first_padded = np.append(first, ~np.uint64(0))
    second_padded = np.append(second, ~np.uint64(1))
    diagonals = np.zeros(1, np.int64)
    furthest_rows = np.zeros(1, np.int64)
    for edits in range(max_distance + 1):
        for index in np.flatnonzero(
            first_padded[furthest_rows] == second_padded[furthest_rows + diagonals]
        ).tolist():
            furthest_rows[index] += _common_prefix_length(
                first_padded[furthest_rows[index] :],
                second_padded[furthest_rows[index] + diagonals[index] :],
            )
        low, high = int(diagonals[0]), int(diagonals[-1])
        if (
            low <= target_diagonal <= high
            and furthest_rows[target_diagonal - low] == n_rows
        ):
            return edits
        if edits == max_distance or (
            edits == LOWER_BOUND_CHECK_EDITS
            and _bag_distance(first, second) > max_distance
        ):
            break
        padded_rows = np.concatenate([_UNREACHED, furthest_rows, _UNREACHED])
        next_rows = np.maximum(
            np.maximum(padded_rows[1:-1], padded_rows[2:]) + 1, padded_rows[:-2]
        )
        remaining_edits = max_distance - edits - 1
        diagonals = np.arange(
            max(low - 1, -n_rows, target_diagonal - remaining_edits),
            min(high + 1, n_columns, target_diagonal + remaining_edits) + 1,
        )
        furthest_rows = np.minimum(
            next_rows[diagonals - low + 1], np.minimum(n_rows, n_columns - diagonals)
        )
    return None


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    """Return the common prefix length of two arrays, which must differ at some shared index.

    Compares exponentially growing chunks, so short matches are cheap.
    """
    start = 0
    chunk_size = 128
    max_length = min(len(first), len(second))
    while True:
        end = min(start + chunk_size, max_length)
        mismatches = first[start:end] != second[start:end]
        mismatch_index = int(mismatches.argmax())
        if mismatches[mismatch_index]:
            return start + mismatch_index
        start, chunk_size = end, 4 * chunk_size


def _bag_distance(first: np.ndarray, second: np.ndarray) -> int:
    """Return a lower bound on the edit distance that ignores word order."""
    vocabulary, word_indices = np.unique(
        np.concatenate([first, second]), return_inverse=True
    )
    counts = [
        np.bincount(indices, minlength=len(vocabulary))
        for indices in np.split(word_indices, [len(first)])
    ]
    return max(len(first), len(second)) - int(np.minimum(*counts).sum())
