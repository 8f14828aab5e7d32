"""Co-occurrence counts for item pairs in baskets.

To avoid a self-join, baskets are shuffled as short arrays and each task partially aggregates the
pairs it generates. Work is quadratic in basket size, so large baskets are first split into tiles
of bounded size that are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.ratios import Ratio, as_fraction, min_count_for_fraction, wide
from larder.operators.baskets import count_items, item_support, filter_basket_items
from larder.operators.heavy_hitters import lossy_counts
from larder.workspace import materialize, shuffle_partition_count

MIN_PAIR_SUPPORT = 0.001
SUPPORT_ERROR = 0.0002
TILE_SIZE = 256


def count_pairs(
    baskets: DataFrame,
    by: Sequence[str] = (),
    leading: Column | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Compute `pair_count` for each pair `item_a` < `item_b` over arrays of distinct `items`.

    With `leading`, only pairs involving one of a basket's first `leading` items are counted. This
    gives the incremental counts when those items have just been added to the basket.

    The arrays must be sorted or materialized so that tiling is deterministic across task retries.
    """
    pairs = _explode_pairs(baskets, by, leading, tile_side)
    return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("pair_count"))


def _explode_pairs(
    baskets: DataFrame, by: Sequence[str], leading: Column | None, tile_side: int
) -> DataFrame:
    basket_size = F.size("items")
    row_start = F.col("top")
    tile_size = F.lit(tile_side)
    num_rows = (
        basket_size - 1
        if leading is None
        else F.least(leading.cast("int"), basket_size - 1)
    )
    tiles = (
        baskets.select(*by, "items", num_rows.alias("rows"))
        .filter(F.col("rows") > 0)
        .withColumn("top", F.explode(F.sequence(F.lit(1), "rows", tile_size)))
        .withColumn("left", F.explode(F.sequence(row_start, basket_size, tile_size)))
        .select(
            *by,
            F.slice(
                "items", row_start, F.least(tile_size, F.col("rows") - row_start + 1)
            ).alias("row_items"),
            # In a diagonal tile, each item is paired only with the items after it.
            (F.col("left") == row_start).alias("diagonal"),
            F.slice("items", F.col("left"), tile_size).alias("column_items"),
        )
        .repartition(shuffle_partition_count(baskets.sparkSession))
    )
    later_items = F.slice("column_items", F.col("position") + 2, tile_size)
    paired_items = F.when(F.col("diagonal"), later_items).otherwise(
        F.col("column_items")
    )
    item_a = F.least("item", "partner")
    item_b = F.greatest("item", "partner")
    return (
        tiles.select("*", F.posexplode("row_items").alias("position", "item"))
        .select(*by, "item", F.explode(paired_items).alias("partner"))
        .select(*by, item_a.alias("item_a"), item_b.alias("item_b"))
    )


def frequent_pairs(
    baskets: DataFrame, min_support: float = MIN_PAIR_SUPPORT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs that occur in at least `min_support` of the `item_sets` in each `by` group.

    Columns: `item_a`, `item_b`, `pair_count`, the item counts `count_a` and `count_b`, and the
    group's basket count `baskets`. A pair is no more frequent than either item, so infrequent items
    are pruned before pairing; at most (mean basket size / `min_support`) items can remain.
    """
    baskets = materialize(baskets)
    support = as_fraction(min_support)
    ceil_numerator = wide("baskets") * support.numerator + (support.denominator - 1)
    item_counts = item_support(baskets, by).withColumn(
        "needed", Ratio(ceil_numerator, support.denominator).floor()
    )
    frequent_items = materialize(
        item_counts.filter(F.col("item_count") >= F.col("needed"))
    )
    counts_a = frequent_items.withColumnsRenamed(
        {"item": "item_a", "item_count": "count_a"}
    )
    counts_b = frequent_items.select(
        *by, F.col("item").alias("item_b"), F.col("item_count").alias("count_b")
    )
    return (
        count_pairs(filter_basket_items(baskets, frequent_items, by), by)
        .join(counts_a, [*by, "item_a"])
        .filter(F.col("pair_count") >= F.col("needed"))
        .join(counts_b, [*by, "item_b"])
        .select(*by, "item_a", "item_b", "pair_count", "count_a", "count_b", "baskets")
    )


def estimate_frequent_pairs(
    baskets: DataFrame,
    min_support: float = MIN_PAIR_SUPPORT,
    max_error: float = SUPPORT_ERROR,
) -> DataFrame:
    """Return frequent pairs with an `approx_support` that underestimates by at most `max_error`.

    Uses lossy counting: every basket is expanded into pairs, but each task prunes its locally rare
    pairs, so memory and shuffle size scale with the frequent pairs only. The threshold is lowered
    by `max_error` to avoid false negatives. The bound is guaranteed regardless of row order.
    """
    baskets = materialize(baskets)
    basket_size = F.size("items").cast("long")
    total_baskets, total_pairs = baskets.agg(
        F.count("*"), F.sum(basket_size * (basket_size - 1) / 2)
    ).first()
    frequent_items = count_items(baskets).filter(
        F.col("item_count") >= min_count_for_fraction(min_support, total_baskets)
    )
    pairs = _explode_pairs(
        filter_basket_items(baskets, materialize(frequent_items)), (), None, TILE_SIZE
    )
    min_count = min_count_for_fraction(
        as_fraction(min_support) - as_fraction(max_error), total_baskets
    )
    return (
        lossy_counts(pairs, max_error * total_baskets / (total_pairs or 1))
        .filter(F.col("count") >= min_count)
        .select(
            "item_a",
            "item_b",
            (F.col("count") / total_baskets).alias("approx_support"),
            F.lit(total_baskets).cast("long").alias("total_baskets"),
        )
    )
