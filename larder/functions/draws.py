"""Deterministic sampling based only on a seed and the row key.

`DataFrame.sample` and `randomSplit` depend on partitioning, so a task retry can change the result.
Hashing the key gives the same value on every run and in every table that has the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TRAIN_FRACTION = 0.8
TRAIN, TEST, UNUSED = "train", "test", "unused"

_MANTISSA_BITS = 53


def uniform(keys: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) per key. Different salts give independent values."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def assign_split(
    keys: Sequence[str], fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign the given fraction of keys to 'train' and the rest to 'test'."""
    return F.when(uniform(keys, "split", seed) < fraction, TRAIN).otherwise(TEST)
