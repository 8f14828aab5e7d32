"""Skew-tolerant pairwise comparison of the rows in each cell, and grouping of the matches.

An oversized cell is hash-partitioned into blocks, and each pair of blocks forms a tile processed by
one task. A tile emits a spanning forest of its matches, so it returns fewer edges than it has rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.graph import connected_components
from larder.operators.joins import broadcast_if_small, join_dimension
from larder.workspace import materialize, ship_library, shuffle_partition_count

# Takes a tile and the row indices of its two blocks, which are identical for a diagonal tile.
TileFunction = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]

_TILE = ("cell", "low_block", "high_block")


def map_tiles(
    df: DataFrame, compare_fn: TileFunction, schema: str, block_rows: int
) -> DataFrame:
    """Apply `compare_fn` to each tile, covering every pair of rows in a `cell` exactly once.

    `node` must be unique within a cell. Its hash assigns rows to blocks of about `block_rows` rows.
    """
    spark = df.sparkSession
    ship_library(spark)
    block_counts = df.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    oversized_cells = broadcast_if_small(
        materialize(block_counts.filter(F.col("blocks") > 1))
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    tiled = (
        join_dimension(df, oversized_cells, "cell", how="left")
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            *df.columns,
            "block",
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
        )
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        block, low, high = (tile[name].to_numpy() for name in ("block", *_TILE[1:]))
        return compare_fn(
            tile, np.flatnonzero(block == low), np.flatnonzero(block == high)
        )

    repartitioned = tiled.repartition(shuffle_partition_count(spark), *_TILE)
    return repartitioned.groupBy(*_TILE).applyInArrow(compare_blocks, schema)


class UnionFind:
    """Disjoint sets over a tile's rows. `roots` maps each row to the lowest index in its set."""

    def __init__(self, num_rows: int):
        self.roots = np.arange(num_rows)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]`, for every i."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def add_component_min(nodes: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Add `smallest`, the minimum of `column` in each `node`'s component under `edges` (a, b)."""
    components = connected_components(edges)
    node_values = components.join(nodes.select("node", column), "node")
    component_mins = node_values.groupBy("component").agg(
        F.min(column).alias("smallest")
    )
    minima = join_dimension(components, component_mins, "component", how="left").drop(
        "component"
    )
    return nodes.join(minima, "node", "left").withColumn(
        "smallest", F.coalesce("smallest", column)
    )
