"""Deduplication, top-k, row numbers and running totals that avoid sending a group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.workspace import materialize

SortOrder = Sequence[Column | str]


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, sorting the other columns left to right, ascending, nulls last.

    Unlike `dropDuplicates`, the result does not depend on row order. Duplicates are reduced before
    the shuffle, so heavily repeated keys do not cause skew.
    """
    order_by = [F.asc_nulls_last(name) for name in df.columns if name not in keys]
    return top_k(df, order_by, 1, "_copy_no", by=keys).drop("_copy_no")


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1 in `rank_col`.

    Spark turns the rank filter into a limit on both sides of the shuffle, so each input task
    shuffles at most `k` rows per group.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def with_running_total(
    df: DataFrame,
    value: Column,
    output_col: str,
    order_by: SortOrder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including the current row.

    Rows are evenly range-partitioned, so a large group spans many partitions. Each partition
    computes a local running total, which is then offset by the group's total in the preceding
    partitions; the offset window sees only one row per partition. `order_by` must be unique within
    a group, and the `by` columns must be non-null.
    """
    range_partitioned = df.repartitionByRange(*by, *order_by)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*by, "_slice"]
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(value).alias("_total"))
        .select(*partition_keys, F.sum("_total").over(offset_window).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumn(output_col, F.sum(value).over(running_window))
        .join(offsets, partition_keys, "left")
        .select(
            *df.columns,
            (F.col(output_col) + F.coalesce("_carried", F.lit(0))).alias(output_col),
        )
    )


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number as an int column. `order_by` must be unique."""
    return with_running_total(df, F.lit(1), output_col, order_by).withColumn(
        output_col, F.col(output_col).cast("int")
    )
