"""Per-document text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from lakeloom.llm.runtime import Columns, map_text_slices
from lakeloom.llm.texts import (
    HASH_MULTIPLIER,
    Spans,
    TextBuffer,
    byte_class,
    ngram_hashes,
    window_starts,
)

REPEAT_WINDOW_WORDS = 8

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that the text has twice or more, its first occurrence included",
    "n_distinct_words": "different words",
    "n_doubled_words": "words that equal the word before them",
    "n_letters": "ASCII letters and all characters beyond ASCII",
    "n_capitals": "ASCII capitals",
    "n_bare_words": "words that end in a letter",
    "n_sentence_ends": "words that end in a full stop, a question mark or an exclamation mark",
}

_WORD_CHARACTER = byte_class(
    lambda byte: byte not in b" \t\n\v\f\r" and not 0x80 <= byte < 0xC0
)
_SYMBOL = byte_class(lambda byte: byte in b"#*$%&|<>")
_LETTER = byte_class(lambda byte: bytes([byte]).isalpha() or byte >= 0xC0)
_LETTER_END = byte_class(lambda byte: bytes([byte]).isalpha() or byte >= 0x80)
_UPPERCASE = byte_class(lambda byte: bytes([byte]).isupper())
_SENTENCE_END = byte_class(lambda byte: byte in b".?!")
_NON_NEWLINE = byte_class(lambda byte: byte != ord("\n"))


def text_statistics() -> Column:
    """Return a struct of all ``STATISTICS`` for the ``text`` column. All counts are 0 for null or empty text."""
    return map_text_slices(_measure, ", ".join(f"{name} long" for name in STATISTICS))


def _measure(column: pa.Array) -> Columns:
    texts = TextBuffer(column)
    words = texts.words()
    word_hashes = texts.hashes(words)
    text_indices = words.owners
    scoped_hashes = _scope_hashes_by_text(word_hashes, text_indices)
    lines = _non_blank_lines(texts, words)
    is_duplicate_line = _scope_hashes_by_text(
        texts.hashes(lines), lines.owners
    ).duplicated()

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    return {
        "n_words": words.counts,
        "word_chars": texts.count(texts.marks(_WORD_CHARACTER)),
        "n_symbols": texts.count(texts.marks(_SYMBOL)),
        "n_lines": lines.counts,
        "n_dup_lines": count_per_text(lines.owners[is_duplicate_line]),
        "n_repeat_words": count_per_text(
            text_indices[_repeated_window_mask(words, word_hashes, text_indices)]
        ),
        "n_distinct_words": count_per_text(text_indices[~scoped_hashes.duplicated()]),
        "n_doubled_words": count_per_text(
            text_indices[1:][scoped_hashes[1:] == scoped_hashes[:-1]]
        ),
        "n_letters": texts.count(texts.marks(_LETTER)),
        "n_capitals": texts.count(texts.marks(_UPPERCASE)),
        "n_bare_words": count_per_text(
            text_indices[texts.marks(_LETTER_END)[words.ends - 1]]
        ),
        "n_sentence_ends": count_per_text(
            text_indices[texts.marks(_SENTENCE_END)[words.ends - 1]]
        ),
    }


def _scope_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> pd.Index:
    """Salt each hash with its text index so that equal values match only within the same text."""
    return pd.Index(hashes + text_indices.view(np.uint64) * HASH_MULTIPLIER)


def _non_blank_lines(texts: TextBuffer, words: Spans) -> Spans:
    lines = texts.words(_NON_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    return texts.spans(lines.starts[has_words], lines.ends[has_words])


def _repeated_window_mask(
    words: Spans, word_hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    starts = window_starts(words.bounds, REPEAT_WINDOW_WORDS)
    window_hashes = _scope_hashes_by_text(
        ngram_hashes(word_hashes, REPEAT_WINDOW_WORDS)[starts], text_indices[starts]
    )
    repeated_starts = starts[window_hashes.duplicated(keep=False)]
    mask = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        mask[repeated_starts + offset] = True
    return mask
