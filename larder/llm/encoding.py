"""Text encoding with a tokenizer file, cached so that cost scales with the distinct word count."""

from __future__ import annotations

import json
import string
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from larder.llm.batches import WordCache, strings_from_utf8_bytes, utf8_bytes

_IDS = pa.list_(pa.uint32())


class TextEncoder:
    """Encode texts to the same ids as the `tokenizers` library, without special tokens.

    A byte-level tokenizer never merges across words, so texts are split at its pre-tokenizer
    boundaries and each distinct piece is encoded once. For any other tokenizer, texts are encoded
    whole.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._splits_at_words = _splits_at_words(json.loads(definition))
        self.vocabulary_size = Tokenizer.from_str(definition).get_vocab_size()

    def __call__(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` after each text, and per-text counts."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_boundary[:-1] = _word_starts(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = strings_from_utf8_bytes(data, piece_offsets).dictionary_encode()
        ids = self._memo(pieces.dictionary).take(pieces.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets[1:])]
        return (
            np.insert(ids.values.to_numpy(), ends, eos_id),
            np.diff(ends, prepend=0) + 1,
        )

    @cached_property
    def _memo(self) -> WordCache:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return WordCache(partial(_encode, tokenizer), _IDS)


def _encode(tokenizer: Tokenizer, pieces: pa.Array) -> pa.Array:
    encoded = tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encoded], _IDS)


def _splits_at_words(definition: dict) -> bool:
    """Check whether the pre-tokenizer is plain byte-level and no added token spans a boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens") or []
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(set(token["content"]) & set(" \n.,") for token in added)
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark the bytes where the byte-level pre-tokenizer splits regardless of the wider context."""

    def is_in(characters: str) -> np.ndarray:
        lookup = np.zeros(256, bool)
        lookup[list(characters.encode())] = True
        return lookup.take(data)

    is_space = data == ord(" ")
    is_letter = is_in(string.ascii_letters)
    is_visible = (data > ord(" ")) & (data < 0x7F)
    starts = np.zeros(len(data), bool)
    starts[1:] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    starts[1:] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    # Lead bytes 0xC3-0xDF start two-byte UTF-8 characters, none of which are whitespace.
    starts[:-1] |= is_space[:-1] & (is_letter | ((data >= 0xC3) & (data <= 0xDF)))[1:]
    return starts
