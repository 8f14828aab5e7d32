"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a set of landmarks.

Two words are similar if they share three-character subsequences, including word boundaries. Each
subsequence is counted once, at its occurrence with the fewest gaps, and its weight decays with each
skipped character. This keeps misspellings such as "idixot" and "idiiiot" close to "idiot".
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from larder.llm.batches import code_points, expand_ranges

_BUCKET_BITS = 20
_GAP_BITS = 3
# Arbitrary odd multipliers that hash the first, second and third character of a subsequence.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64
)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalised subsequence kernel, raised to `degree` so that unrelated words score near zero.

    A subsequence may skip up to `max_gaps` characters (at most 7). Each skipped character
    multiplies its weight by `decay`.
    """

    landmarks: Sequence[str]
    decay: float = 0.85
    max_gaps: int = 4
    degree: int = 3

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        """Return the word-by-landmark similarity matrix, with values in [0, 1]."""
        offsets, landmark_ids, landmark_weights = self._postings
        word_ids, buckets, weights = self._subsequences(words)
        starts = offsets[buckets]
        features, hits = expand_ranges(starts, offsets[buckets + 1] - starts)
        shape = len(words), len(self.landmarks)
        indices = word_ids[features] * shape[1] + landmark_ids[hits]
        sums = np.bincount(
            indices, weights[features] * landmark_weights[hits], shape[0] * shape[1]
        )
        return sums.astype(np.float32).reshape(shape) ** self.degree

    def nystrom_basis(self) -> np.ndarray:
        """Return the projection from kernel rows to Nystroem features.

        Dot products of these features approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self(self.landmarks).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-5
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        landmark_ids, buckets, weights = self._subsequences(self.landmarks)
        order = np.argsort(buckets, kind="stable")
        counts = np.bincount(buckets + 1, minlength=(1 << _BUCKET_BITS) + 1)
        return np.cumsum(counts, dtype=np.int32), landmark_ids[order], weights[order]

    def _subsequences(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words as sparse unit vectors in COO form: word index, subsequence hash, weight."""
        chars = code_points("".join(f" {word} " for word in words))
        char_to_word = np.repeat(
            np.arange(len(words)), [len(word) + 2 for word in words]
        )
        first, second, third = (chars * multiplier for multiplier in _MULTIPLIERS)
        keys = []
        for gaps in range(self.max_gaps + 1):
            span = gaps + 2
            starts = np.flatnonzero(char_to_word[:-span] == char_to_word[span:])
            endpoint_hashes = first[starts] ^ third[starts + span]
            base_keys = char_to_word[starts] << (_BUCKET_BITS + _GAP_BITS) | gaps
            for middle in range(1, span):
                hashes = (endpoint_hashes + second[starts + middle]) >> (
                    64 - _BUCKET_BITS
                )
                keys.append(base_keys | hashes.view(np.int64) << _GAP_BITS)
        keys = np.sort(np.concatenate(keys))
        min_gap_keys = keys[np.diff(keys >> _GAP_BITS, prepend=-1) != 0]
        weights = (self.decay ** np.arange(1 << _GAP_BITS))[
            min_gap_keys & ((1 << _GAP_BITS) - 1)
        ]
        word_ids = min_gap_keys >> (_BUCKET_BITS + _GAP_BITS)
        buckets = min_gap_keys >> _GAP_BITS & ((1 << _BUCKET_BITS) - 1)
        return (
            word_ids,
            buckets,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )
