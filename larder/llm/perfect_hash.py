"""A minimal perfect hash function over 64-bit keys (Limasset et al., 2017).

Keys are hashed into a bit array, and each collision-free key sets its bit. Colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit (the number of
set bits before it), so n keys map exactly to slots 0 to n - 1. A lookup probes fewer than two
levels on average.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS_PER_KEY = 2
_WORD_BITS = 64


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function stored as one bit array per level.

    `words` holds the concatenated bit arrays, `level_starts` their word offsets, and `ranks` the
    number of set bits before each word.
    """

    level_starts: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function over the distinct values of the unsigned `keys`."""
        keys = np.unique(keys)
        levels = [np.zeros(0, "<u8")]
        while len(keys):
            num_bits = -(-len(keys) * _BITS_PER_KEY // _WORD_BITS) * _WORD_BITS
            positions = _hash_position(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        words = np.concatenate(levels)
        popcounts = np.bitwise_count(words)
        level_starts = np.cumsum([len(level) for level in levels], dtype="<u8")
        return cls(level_starts, words, np.cumsum(popcounts, dtype="<u8") - popcounts)

    @classmethod
    def from_buffer(cls, buffer: bytes) -> PerfectHash:
        """Deserialize `to_bytes` output from the start of `buffer` as a zero-copy view."""
        fields = np.frombuffer(buffer, "<u8", len(buffer) // 8)
        level_starts, payload = np.split(fields[1:], [int(fields[0])])
        num_words = int(level_starts[-1])
        return cls(
            level_starts, payload[:num_words], payload[num_words : 2 * num_words]
        )

    @property
    def nbytes(self) -> int:
        """The serialized size in bytes."""
        return 8 * (1 + len(self.level_starts) + 2 * len(self.words))

    def to_bytes(self) -> bytes:
        """Serialize the length of `level_starts`, then the three arrays, as little-endian uint64."""
        header = np.array([len(self.level_starts)], "<u8")
        return np.concatenate(
            [header, self.level_starts, self.words, self.ranks]
        ).tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key.

        An unknown key maps to -1 or to another key's slot, so callers must verify the match.
        """
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level in range(1, len(self.level_starts)):
            if not len(pending):
                break
            start, stop = (
                self.level_starts[level - 1 : level + 1] * _WORD_BITS
            ).tolist()
            word, bit = np.divmod(
                start + _hash_position(keys[pending], level, stop - start), _WORD_BITS
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            found = self.words[word] & mask != 0
            ranks = self.ranks[word] + np.bitwise_count(self.words[word] & (mask - 1))
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
        return slots


def _hash_position(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    """Hash keys to bit positions with SplitMix64, independently for each level."""
    hashes = keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return ((hashes ^ hashes >> 31) % num_bits).astype(np.int64)
