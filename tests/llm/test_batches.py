"""Tests for the helpers that bound the memory usage of Python tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from larder.llm import batches
from larder.llm.batches import WordCache, batch_by_size, map_texts


def test_batches_cover_all_items_and_isolate_oversized_items():
    slices = batch_by_size(np.array([4, 0, 6, 25, 1, 9, 1]), 10)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_word_cache_computes_each_word_once_and_stays_correct_when_full(monkeypatch):
    computed = []

    def compute_lengths(words):
        computed.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, pa.int32())
    assert cache(pa.array(["a", "bb"])).to_pylist() == [1, 2]
    assert cache(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    assert computed == ["a", "bb", "ccc"]
    monkeypatch.setattr(batches, "MEMO_BYTES", 1)
    for _ in range(3):
        assert cache(pa.array(["dddd", "ccc", "a"])).to_pylist() == [4, 3, 1]


def test_map_texts_repairs_invalid_utf8(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert invalid_df.select(map_texts(pc.utf8_length, "text", "int")).first()[0] == 3
