"""Helpers for reading corpus tables and joining per-document decisions back to the documents.

Operators work on narrow rows so that the text is shuffled at most once. Each row identifies its
document by `doc_id` and a `row_hash` of the content, which distinguishes documents even when an id
is null or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = ("doc_id", "row_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to the given fold out of `num_folds`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key(content_cols: Sequence[str] = ("text",)) -> list[Column]:
    """Return the `doc_id` and `row_hash` columns that identify a document."""
    return [F.col("doc_id"), F.xxhash64(*content_cols).alias("row_hash")]


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    how: str,
    content_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Join on the row key. Qualify ambiguous column names as `docs.x` and `decisions.x`."""
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("decisions.doc_id"))
    same_hash = F.xxhash64(*(f"docs.{col}" for col in content_cols)) == F.col(
        "decisions.row_hash"
    )
    return docs.alias("docs").join(
        decisions.alias("decisions"), same_id & same_hash, how
    )
