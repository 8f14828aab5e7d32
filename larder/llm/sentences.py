"""Sentence splitting and word tokenization that undoes common word obfuscations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.batches import strings_from_utf8_bytes, utf8_bytes

# Words and sentences that exceed these limits are split rather than truncated.
MAX_WORD_CHARS = 40
MAX_SENTENCE_WORDS = 32


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences, each stored as distinct `vocabulary` indices and a source text index."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts into sentences at newlines and sentence-ending punctuation.

        Words are lowercased and reduced to letters and digits. Runs of three or more single
        characters are merged into one word, so "I.d.i.o.t" and "i d i o t" both become "idiot".
        """
        wrapped = pc.replace_substring_regex(texts, rf"\S{{{MAX_WORD_CHARS}}}", r"\0 ")
        token_lists = pc.utf8_split_whitespace(
            pc.replace_substring(wrapped, "\n", ". ")
        )
        tokens = token_lists.flatten().dictionary_encode()
        unique_tokens = tokens.dictionary
        token_ids = tokens.indices.to_numpy()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()

        is_sentence_end = pc.match_substring_regex(unique_tokens, r"[.!?。][^\pL\pN]*$")
        is_sentence_start = np.diff(text_indices, prepend=-1) != 0
        is_sentence_start[1:] |= is_sentence_end.to_numpy(zero_copy_only=False)[
            token_ids[:-1]
        ]
        clean_tokens = pc.replace_substring_regex(
            pc.utf8_lower(unique_tokens), r"[^\pL\pM\pN]+", ""
        )
        lengths = pc.utf8_length(clean_tokens).to_numpy()[token_ids]

        word_starts = np.flatnonzero(
            (lengths > 0) & ~_continues_spelling(lengths == 1, is_sentence_start)
        )
        data, offsets = utf8_bytes(clean_tokens.take(token_ids))
        words = strings_from_utf8_bytes(
            data, np.append(offsets[word_starts], len(data))
        ).dictionary_encode()
        is_sentence_start = (
            np.diff(np.cumsum(is_sentence_start)[word_starts], prepend=0) != 0
        )
        is_sentence_start = (
            _position_in_run(is_sentence_start) % MAX_SENTENCE_WORDS == 0
        )

        packed_pairs = np.sort(
            np.cumsum(is_sentence_start) << 32 | words.indices.to_numpy()
        )
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=0) != 0]
        sentence_starts = np.flatnonzero(np.diff(packed_pairs >> 32, prepend=0))
        return cls(
            words.dictionary,
            packed_pairs.astype(np.int32),
            sentence_starts,
            text_indices[word_starts[is_sentence_start]],
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, one value per vocabulary entry, over each sentence's distinct words."""
        return np.add.reduceat(word_values[self.words], self.starts)

    def spelled(self, sentence_indices: pa.Array) -> pa.Array:
        """Return the list of distinct words for each sentence in `sentence_indices`."""
        offsets = np.append(self.starts, len(self.words)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.vocabulary.take(self.words)).take(
            sentence_indices
        )


def _continues_spelling(
    is_single_char: np.ndarray, is_sentence_start: np.ndarray
) -> np.ndarray:
    """Flag tokens after the first in a run of three or more single characters within a sentence."""
    is_continuation = is_single_char & np.roll(is_single_char, 1) & ~is_sentence_start
    is_continuation &= np.roll(is_continuation, 1) | np.roll(is_continuation, -1)
    return _position_in_run(~is_continuation) % MAX_WORD_CHARS != 0


def _position_in_run(is_run_start: np.ndarray) -> np.ndarray:
    indices = np.arange(len(is_run_start), dtype=np.int32)
    return indices - np.maximum.accumulate(indices * is_run_start)
