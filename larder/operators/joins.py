"""Skew-resistant join helpers.

Spark broadcasts a side when its estimated or measured size is below
`spark.sql.autoBroadcastJoinThreshold`, and shuffles it otherwise. These helpers only force a
broadcast after checking the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    *join_keys: str,
    how: str = "inner",
    prune: bool = False,
) -> DataFrame:
    """Join `facts` to a dimension with unique integer keys, keeping the fact columns first.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no later step relies on the join's partitioning. A dimension that was just
    aggregated by the key breaks the first condition, and grouping by the key afterwards breaks the
    second. Joining on the keys' bitwise complements matches the same rows and restores both.

    When every fact has a match, prefer `how="left"` so that Spark never broadcasts the facts.
    `prune` also compares the keys directly, so key filters push down to a large dimension's scan.
    """
    key_aliases = {key: f"_matched_{key}" for key in join_keys}
    condition = [
        F.bitwise_not(key) == F.bitwise_not(alias) for key, alias in key_aliases.items()
    ]
    if prune:
        condition += [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    return facts.join(dimension.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def hint_merge_join(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a table that grows with the order history.

    Tables of ids compress so well that Spark would otherwise broadcast millions of rows based on
    their size on disk. At that scale a sort-merge join is faster, and it spills instead of failing.
    """
    return table.hint("merge")


def broadcast_if_small(table: DataFrame, values_per_row: int = 1) -> DataFrame:
    """Hint a broadcast join if the row count is small enough, and a sort-merge join otherwise.

    Expects a materialized table of narrow rows. A row with an array counts as `values_per_row` rows.
    """
    is_small = table.count() * values_per_row <= MAX_BROADCAST_ROWS
    return F.broadcast(table) if is_small else hint_merge_join(table)


def with_totals(df: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the columns of `totals`, which has one row per `by` group, or one row if `by` is empty."""
    if by:
        return df.join(totals, list(by))
    return df.withColumns(
        {name: totals.select(name).scalar() for name in totals.columns}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
