"""Batch tokenization using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from lakeloom.llm.texts import Spans, TextBuffer, counts_to_offsets, to_list_array

# Pre-tokenization pattern for byte-level BPE.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A plain word is a space followed by a short run of Latin, Greek or Cyrillic text with no trailing whitespace.
# These characters are stable across Unicode versions, so tiktoken and tokenizers split such words identically.
_LETTERS = r"!-~\x{C0}-\x{24F}\x{391}-\x{3C9}\x{400}-\x{4FF}"
_PLAIN_WORD = rf"\A [\n{_LETTERS}]{{0,80}}[{_LETTERS}]\z"


class Encoder:
    """Batch encoder that produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the space before a word, so each distinct word in a slice is encoded only
    once. Plain words are encoded by tiktoken with the same vocabulary, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = None
        if _is_plain_byte_level_bpe(config):
            ranks = _build_merge_ranks(config["model"]["vocab"], self._added)
            self._fast = tiktoken.Encoding(
                "own",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        if self._fast is None:
            encoded = self._encode_any(column.fill_null(""))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        texts = TextBuffer(column)
        words = _pretokenize(texts)
        dict_array = texts.strings(words).dictionary_encode()
        is_plain = self._is_plain(dict_array.dictionary)
        token_lookup = pa.concat_arrays(
            [
                self._encode_plain(dict_array.dictionary.filter(is_plain)),
                self._encode_any(dict_array.dictionary.filter(~is_plain)),
            ]
        )
        lookup_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        encoded = token_lookup.take(lookup_indices[dict_array.indices.to_numpy()])
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        return is_plain.to_numpy(zero_copy_only=False)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        token_ids = self._fast.encode_to_numpy(
            "".join(words.to_numpy(zero_copy_only=False)), disallowed_special=()
        )
        word_offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            np.searchsorted(
                counts_to_offsets(self._token_bytes[token_ids]), word_offsets
            ),
            token_ids,
        )

    def _encode_any(self, texts: pa.Array) -> pa.Array:
        token_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.uint32()))


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer definition, cached per Python worker."""
    return Encoder(definition)


def _pretokenize(texts: TextBuffer) -> Spans:
    """Split texts before each space that follows a one- or two-byte non-whitespace character."""
    data = np.frombuffer(texts.raw, np.uint8)
    spaces = np.flatnonzero(data == ord(" "))
    prev_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    split_points = spaces[
        ((prev_byte > 0x20) & (prev_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF) & (spaces > 1))
    ]
    insert_indices = np.searchsorted(split_points, texts.bounds)
    starts = np.insert(split_points, insert_indices[:-1], texts.bounds[:-1])
    return texts.spans(
        starts, np.insert(split_points, insert_indices[1:], texts.bounds[1:] - 1)
    )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with no extra options and with token ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or definition["normalizer"]
    ):
        return False
    unsupported_options = [
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in definition["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            " " in token["content"],
        ]
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    return not any(unsupported_options) and merge_ids == sorted(set(merge_ids))


def _build_merge_ranks(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> dict[bytes, int]:
    """Map token bytes to ids. The tokenizer file encodes non-printable bytes as characters starting at U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte_decoder = dict(enumerate(sorted(set(range(256)) - printable), start=0x100))
    return {
        token.translate(byte_decoder).encode("latin-1"): i
        for token, i in vocabulary.items()
        if token not in added_tokens
    }
