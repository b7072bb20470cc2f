"""Character 4-gram extraction.

A symbol is a 16-bit code for a lowercased letter or combining mark, or 0 for a run of any other characters. An n-gram
is packed into a 64-bit integer with its first symbol in the lowest bits, so a shift gives the next lower order and a
mask gives the context.
"""

from __future__ import annotations

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakeloom.llm.texts import UTF8_START_BYTE, TextBuffer, counts_to_offsets

NGRAM_ORDER = 4
SYMBOL_BITS = 16

# Characters outside the Basic Multilingual Plane are hashed into the surrogate range, which valid text never uses.
_SURROGATES = range(0xD800, 0xE000)
_LETTER_FLAG = 1 << SYMBOL_BITS
_NOT_CACHED = -1

# Lazily populated lookup table from code point to symbol. The bit above the symbol flags letters.
_symbol_cache = np.full(sys.maxunicode + 1, _NOT_CACHED, np.int32)


class NGrams(NamedTuple):
    """The n-gram ending at each symbol, the symbol count of each text, and whether each text contains a letter."""

    grams: np.ndarray
    counts: np.ndarray
    has_letter: np.ndarray


def extract_char_ngrams(column: pa.Array) -> NGrams:
    texts = TextBuffer(column)
    char_offsets = counts_to_offsets(texts.count(texts.marks(UTF8_START_BYTE)))[:-1]
    symbols = _lookup_symbols(
        np.frombuffer(texts.raw.decode().encode("utf-32-le"), "<u4")
    )
    keep_mask = symbols != 0
    keep_mask[1:] |= symbols[:-1] != 0
    counts = np.add.reduceat(keep_mask, char_offsets, dtype=np.int32).astype(np.int64)
    padded = np.concatenate(
        [
            np.zeros(NGRAM_ORDER - 1, "<u2"),
            symbols.astype("<u2")[keep_mask],
            np.zeros(1, "<u2"),
        ]
    )
    ngrams = np.ndarray(counts.sum(), "<u8", padded, strides=(2,)).copy()
    ngram_offsets = counts_to_offsets(counts)[:-1]
    for position in range(NGRAM_ORDER - 1):
        previous_text_bits = np.uint64(SYMBOL_BITS * (NGRAM_ORDER - 1 - position))
        boundary_indices = ngram_offsets[counts > position] + position
        ngrams[boundary_indices] = (
            ngrams[boundary_indices] >> previous_text_bits << previous_text_bits
        )
    return NGrams(
        ngrams, counts, np.maximum.reduceat(symbols, char_offsets) >= _LETTER_FLAG
    )


def _lookup_symbols(code_points: np.ndarray) -> np.ndarray:
    symbols = _symbol_cache.take(code_points)
    if symbols.min() != _NOT_CACHED:
        return symbols
    for code_point in np.unique(code_points[symbols == _NOT_CACHED]).tolist():
        _symbol_cache[code_point] = _encode_character(chr(code_point))
    return _symbol_cache.take(code_points)


def _encode_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    lower_code_point = ord(character.lower()[0])
    if category not in "LM":
        return 0
    symbol = (
        lower_code_point
        if lower_code_point < 1 << SYMBOL_BITS
        else _SURROGATES[lower_code_point % len(_SURROGATES)]
    )
    return symbol | _LETTER_FLAG if category == "L" else symbol
