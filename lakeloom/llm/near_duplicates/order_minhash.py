"""Order MinHash (Marcais et al., 2019): a locality-sensitive sketch for edit similarity.

Each word k-mer is labelled with its occurrence number, making the sketch sensitive to repetition. Each sample
combines the labelled k-mers with the smallest hashes in text order, making it sensitive to reordering as well.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from lakeloom.llm.runtime import Columns, map_text_slices
from lakeloom.llm.texts import (
    LOW_32_MASK,
    HASH_MULTIPLIER,
    TextBuffer,
    counts_to_offsets,
    ngram_hashes,
    to_list_array,
    mix64,
    owners,
    concat_ranges,
)

PARITY_BITS = 8192


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch builder. Two texts are a candidate pair if at least ``agreeing`` of their ``samples`` match.

    A sample matches with probability roughly J ** ``kmers``, where J is the Jaccard similarity of the labelled k-mers.
    With the defaults, a pair becomes a candidate with probability 0.99996 at J = 0.8, 0.99 at 0.7 and 0.02 at 0.4.
    """

    words: int = 5
    kmers: int = 2
    samples: int = 32
    agreeing: int = 10

    def of_text(self) -> Column:
        """Return a struct of the word ``digest`` (null for null text) and ``sketch`` (empty if too few k-mers)."""
        return map_text_slices(self.sketch, "digest string, sketch array<long>")

    def parities_of_text(self) -> Column:
        """Return a struct of the labelled k-mer count (``kmers``) and a parity bitmap (``bits``).

        A bit is set if an odd number of k-mers hash to it. The Hamming distance between two bitmaps is a lower bound
        on the number of differing k-mers, so filtering on it introduces no false negatives.
        """

        def compute_parities(column: pa.Array) -> Columns:
            kmer_hashes, offsets = self.labelled_kmers(*hash_words(column))
            bitmaps = np.zeros((len(column), PARITY_BITS // 64), np.uint64)
            block_index, bit_index = np.divmod(
                kmer_hashes % np.uint64(PARITY_BITS), np.uint64(64)
            )
            np.bitwise_xor.at(
                bitmaps,
                (owners(np.diff(offsets)), block_index.view(np.int64)),
                np.uint64(1) << bit_index,
            )
            return {
                "kmers": np.diff(offsets),
                "bits": [bitmap.tobytes() for bitmap in bitmaps],
            }

        return map_text_slices(compute_parities, "kmers long, bits binary")

    def sketch(self, column: pa.Array) -> Columns:
        word_hashes, offsets = hash_words(column)
        digests = [
            xxhash.xxh3_128_hexdigest(word_hashes[start:end].tobytes())
            for start, end in pairwise(offsets.tolist())
        ]
        kmer_hashes, kmer_offsets = self.labelled_kmers(word_hashes, offsets)
        has_sketch = np.diff(kmer_offsets) > 0
        samples = self._sample(kmer_hashes, kmer_offsets[:-1][has_sketch])
        return {
            "digest": pc.if_else(column.is_valid(), digests, None),
            "sketch": to_list_array(
                counts_to_offsets(has_sketch * self.samples),
                samples.ravel().view(np.int64),
            ),
        }

    def labelled_kmers(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return occurrence-labelled k-mer hashes, unique within each text, and per-text offsets.

        Texts with too few k-mers for one sample produce none.
        """
        counts = np.diff(offsets) - self.words + 1
        counts[counts < self.kmers] = 0
        kmers = ngram_hashes(word_hashes, self.words)[
            concat_ranges(offsets[:-1], counts)
        ]
        return _label_occurrences(kmers, owners(counts)), counts_to_offsets(counts)

    def _sample(self, kmer_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of samples per text. The low 32 bits of each rank store the k-mer's position."""
        positions = np.arange(len(kmer_hashes), dtype=np.uint64)
        permutations = mix64(
            np.arange(1, self.samples + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_positions = np.empty((len(starts), self.samples, self.kmers), np.int64)
        for sample, permutation in enumerate(permutations):
            ranks = kmer_hashes * permutation
            ranks &= ~LOW_32_MASK
            ranks |= positions
            for kmer in range(self.kmers):
                min_positions[:, sample, kmer] = (
                    np.minimum.reduceat(ranks, starts) & LOW_32_MASK
                )
                ranks[min_positions[:, sample, kmer]] = np.iinfo(np.uint64).max
        min_positions.sort(axis=2)
        samples = permutations
        for kmer in range(self.kmers):
            samples = mix64(samples + kmer_hashes[min_positions[:, :, kmer]])
        return samples


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, split on whitespace, and return the flattened word hashes and per-text offsets."""
    texts = TextBuffer(pc.utf8_lower(column))
    words = texts.words()
    return texts.hashes(words), words.bounds


def _label_occurrences(kmers: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    keys = pd.Series(kmers + text_indices.view(np.uint64) * HASH_MULTIPLIER)
    duplicates = keys[keys.duplicated()]
    labelled = kmers.copy()
    labelled[duplicates.index] = mix64(
        kmers[duplicates.index]
        + duplicates.groupby(duplicates).cumcount().to_numpy(np.uint64)
        + np.uint64(1)
    )
    return labelled
