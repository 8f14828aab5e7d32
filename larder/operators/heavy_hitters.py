"""Approximate heavy-hitter counts for high-cardinality data, without shuffling rare values."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_PER_WINDOW = 1_000_000


def lossy_counts(
    df: DataFrame, error_rate: float, window: int = ROWS_PER_WINDOW
) -> DataFrame:
    """Estimate each distinct row's `count`, undercounting by at most `error_rate` * total rows.

    Uses lossy counting (Manku and Motwani, 2002), with no sampling. After each window, a task
    decrements all its counters by that window's share of the error and prunes those that reach
    zero. The per-task errors add up to the bound regardless of partitioning.
    """
    keys = df.columns

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, rows_seen, rows_at_last_prune = [], 0, 0

        def merge_and_prune() -> pa.Table:
            window_rows = pa.concat_tables(buffer, promote_options="default")
            counters = window_rows.group_by(keys, use_threads=False).aggregate(
                [("count", "sum")]
            )
            decrement = int(rows_seen * error_rate) - int(
                rows_at_last_prune * error_rate
            )
            counts = pc.subtract(counters["count_sum"], decrement)
            return (
                counters.select(keys)
                .append_column("count", counts)
                .filter(pc.greater(counts, 0))
            )

        for batch in batches:
            buffer.append(
                pa.table(batch).append_column("count", pa.repeat(1, len(batch)))
            )
            rows_seen += len(batch)
            if rows_seen - rows_at_last_prune >= window:
                buffer, rows_at_last_prune = [merge_and_prune()], rows_seen
        if buffer:
            yield from merge_and_prune().to_batches()

    partial_counts = df.mapInArrow(
        count_partition, StructType(list(df.schema)).add("count", "long")
    )
    return partial_counts.groupBy(*keys).agg(F.sum("count").alias("count"))
