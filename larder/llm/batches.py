"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from larder.workspace import ship_library

TEXT_BYTES_PER_BATCH = 2 << 20
WORDS_PER_BATCH = 4096
MEMO_BYTES = 24 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for Python: fill nulls with an empty string and replace invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(func: ArrayFunction, text: Column | str, return_type: str) -> Column:
    """Apply `func` to a text column as an Arrow UDF. It must return one result per input text.

    Only the text is sent to Python, and no shuffle is needed. `func` is broadcast, so it must be
    bounded in size, and any state it caches persists across tasks on the same worker.
    """
    spark = SparkSession.active()
    ship_library(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_text_batches(texts):
                yield broadcast_func.value(texts[batch_slice])

    return map_batches(sanitize_text(text))


def iter_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that batch `texts` by byte size, with `TEXT_BYTES_PER_BATCH` as the limit."""
    return batch_by_size(pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_BATCH)


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        max_offset = end_offsets[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: each element's range index and its position."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text` as an array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def unicode_categories() -> np.ndarray:
    """Return the two-letter general category of every code point, as bytes."""
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    return np.frombuffer(categories.encode(), "S2")


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the string offsets into it."""
    _, offset_buf, data = strings.cast(pa.string()).buffers()
    offsets = np.frombuffer(offset_buf, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. This is the inverse of `utf8_bytes`."""
    offset_buf = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(len(offsets) - 1, offset_buf, pa.py_buffer(data))


class WordCache:
    """Memoizes an expensive per-word function.

    When full, the cache retains the words it saw first, which tend to be the most frequent.
    """

    def __init__(self, func: ArrayFunction, value_type: pa.DataType):
        self._compute = func
        self._words = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each word. The input must not contain duplicates."""
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        batch_starts = range(0, len(misses), WORDS_PER_BATCH)
        computed = [
            self._compute(misses.slice(start, WORDS_PER_BATCH))
            for start in batch_starts
        ]
        words = pa.concat_arrays([self._words, misses])
        values = pa.concat_arrays([self._values, *computed])
        num_retained = len(words) if words.nbytes <= MEMO_BYTES else len(words) // 2
        self._words, self._values = words[:num_retained], values[:num_retained]
        return values.take(cache_indices)
