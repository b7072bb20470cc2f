"""Extract the clauses of a text that match the toxicity grammar."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lakeloom.llm.runtime import Columns, map_text_slices
from lakeloom.llm.texts import TextBuffer, byte_class, to_list_array, concat_ranges
from lakeloom.llm.toxicity.grammar import (
    ABUSE_CUES,
    CLAUSE_ENDS,
    CompiledTransducer,
    Symbol,
    clause_machine,
)
from lakeloom.llm.toxicity.lexicon import STEM_LENGTHS, Lexicon

# Each distinct word is looked up once per slice, so larger slices need fewer lookups overall.
CLAUSE_SLICE_BYTES = 2 * 1024 * 1024

_PUNCTUATION = {
    '"': Symbol.QUOTE,
    ",": Symbol.PAUSE,
    "\n": Symbol.LINE_END,
} | dict.fromkeys(".!?;", Symbol.CLAUSE_END)
_PUNCTUATION_SYMBOLS = bytes(_PUNCTUATION.get(chr(byte), 0) for byte in range(256))
_WORD_BYTE = byte_class(lambda byte: bytes([byte]).isalnum() or byte >= 0x80)
# Expand "n't", normalize quotation marks, and replace other non-ASCII symbols with spaces.
_NORMALIZATION_RULES = (
    (r"n['’]t\b", " not"),
    ("[“”„«»]", '"'),
    (r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "),
)


def match_clauses(lexicon: Lexicon) -> Column:
    """Return the abusive clauses in the ``text`` column, each with its ``terms`` bitmask and lowercased text."""
    transducer = clause_machine()
    output_schema = "clauses array<struct<terms: int, clause: string>>"
    return map_text_slices(
        lambda texts: find_clauses(texts, lexicon, transducer),
        output_schema,
        CLAUSE_SLICE_BYTES,
    )["clauses"]


def find_clauses(
    column: pa.Array, lexicon: Lexicon, transducer: CompiledTransducer
) -> Columns:
    column = pc.utf8_lower(column)
    for pattern, replacement in _NORMALIZATION_RULES:
        column = pc.replace_substring_regex(column, pattern, replacement)
    texts = TextBuffer(column)
    words = texts.words(_WORD_BYTE)
    byte_symbols = np.frombuffer(
        texts.raw.translate(_PUNCTUATION_SYMBOLS), np.uint8
    ).copy()
    byte_symbols[words.starts] = _classify_words(texts.strings(words), lexicon)
    offsets = np.flatnonzero(byte_symbols != 0)
    offsets = offsets[_abusive_line_positions(byte_symbols[offsets])]
    symbols = byte_symbols[offsets]
    symbol_spans = texts.spans(offsets, offsets)
    symbols[symbol_spans.bounds[1:][symbol_spans.counts > 0] - 1] = Symbol.TEXT_END

    clause_ends = np.flatnonzero(np.isin(symbols, CLAUSE_ENDS))
    clause_starts = np.append(0, clause_ends + 1)[:-1]
    terms = np.bitwise_or.reduceat(transducer.run(symbols), clause_starts)
    matched_spans = texts.spans(
        offsets[clause_starts[terms != 0]], offsets[clause_ends[terms != 0]]
    )
    fields = {
        "terms": terms[terms != 0],
        "clause": texts.strings(matched_spans).cast(pa.string()),
    }
    clauses = pa.record_batch(fields).to_struct_array()
    return {"clauses": to_list_array(matched_spans.bounds, clauses)}


def _classify_words(words: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Map each word to its symbol. An exact match takes precedence, followed by the longest matching stem."""
    encoded = words.cast(pa.string()).dictionary_encode()
    stems = {
        entry.removesuffix("*"): symbol
        for entry, symbol in lexicon.items()
        if entry.endswith("*")
    }
    stem_lookups = [
        (pc.utf8_slice_codeunits(encoded.dictionary, 0, length), stems)
        for length in STEM_LENGTHS
    ]
    symbols = np.full(len(encoded.dictionary), Symbol.WORD, np.uint8)
    for lookup_keys, entries in [*stem_lookups, (encoded.dictionary, lexicon)]:
        entry_indices = (
            pc.index_in(lookup_keys, pa.array(list(entries), pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        symbols[entry_indices >= 0] = np.array(list(entries.values()), np.uint8)[
            entry_indices[entry_indices >= 0]
        ]
    return symbols[encoded.indices.to_numpy()]


def _abusive_line_positions(symbols: np.ndarray) -> np.ndarray:
    """Return the indices of all symbols in lines with an insult or harm cue. Other lines cannot emit any terms."""
    line_bounds = np.append(0, np.flatnonzero(symbols == Symbol.LINE_END) + 1)
    cue_indices = np.flatnonzero(np.isin(symbols, ABUSE_CUES))
    line_indices = np.unique(
        np.searchsorted(line_bounds, cue_indices, side="right") - 1
    )
    return concat_ranges(line_bounds[line_indices], np.diff(line_bounds)[line_indices])
