"""Basket contents, basket sizes and item support.

For itemset mining, a basket is the set of an order's distinct items. Regardless of the order's line
count, the set is bounded by the catalogue size, and it is partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.ratios import percent
from larder.operators.joins import join_dimension, with_totals

# Maximum number of item ids to inline in an IN filter; longer lists use a semi join.
MAX_LISTED_ITEMS = 10_000


def list_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Collect the product ids and names of each order's lines into arrays sorted by id.

    Duplicate lines are shuffled as counts, so no task receives more rows for an order than there
    are products. They are expanded again only in the output row.
    """

    def expand_duplicates(field: str) -> Column:
        expanded = F.transform(
            "entries", lambda entry: F.array_repeat(entry[field], entry["lines"])
        )
        has_duplicates = F.col("basket_size") > F.size("entries")
        return F.when(has_duplicates, F.flatten(expanded)).otherwise(
            F.col("entries")[field]
        )

    line_counts = lines.groupBy("order_id", "product_id").agg(
        F.count("*").cast("int").alias("lines")
    )
    product_names = products.select("product_id", "product_name")
    entries = F.sort_array(
        F.collect_list(F.struct("product_id", "product_name", "lines"))
    )
    return (
        join_dimension(
            line_counts.repartition("order_id"), product_names, "product_id", how="left"
        )
        .groupBy("order_id")
        .agg(entries.alias("entries"), F.sum("lines").cast("int").alias("basket_size"))
        .select(
            "order_id",
            expand_duplicates("product_id").alias("products"),
            expand_duplicates("product_name").alias("product_names"),
            "basket_size",
        )
    )


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Count lines per order, including duplicates."""
    return lines.groupBy("order_id").agg(F.count("*").cast("int").alias("basket_size"))


def size_distribution(sizes: DataFrame) -> DataFrame:
    """Count orders per basket size, with the percentages of exactly and at least that size."""
    # These unpartitioned windows stay small: n lines produce at most sqrt(2n) distinct sizes.
    cumulative_window = Window.orderBy(F.desc("basket_size"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_orders = F.sum("order_count").over(total_window)
    counts = sizes.groupBy("basket_size").agg(F.count("*").alias("order_count"))
    return counts.withColumns(
        {
            "order_pct": percent("order_count", total_orders),
            "at_least_pct": percent(
                F.sum("order_count").over(cumulative_window), total_orders
            ),
        }
    )


def multi_line_share(sizes: DataFrame, min_size: int = 2) -> DataFrame:
    """Return a one-row summary of how many orders have at least `min_size` lines."""
    multi_item_count = F.count_if(F.col("basket_size") >= min_size)
    return sizes.agg(
        F.count("*").alias("baskets"),
        multi_item_count.alias("multi_item_baskets"),
        percent(multi_item_count, F.count("*")).alias("multi_item_pct"),
        percent(F.count("*") - multi_item_count, F.count("*")).alias("single_item_pct"),
    )


def distinct_items(item: str = "product_id") -> Column:
    """Return the aggregate expression that `item_sets` uses to collect sorted, distinct items."""
    return F.sort_array(F.collect_set(item)).alias("items")


def item_sets(lines: DataFrame, item: str = "product_id") -> DataFrame:
    """Collect each order's distinct non-null values of `item` into the sorted array `items`."""
    return lines.groupBy("order_id").agg(distinct_items(item))


def count_items(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the baskets that contain each `item`, as `item_count`."""
    basket_items = baskets.select(*by, F.explode("items").alias("item"))
    return basket_items.groupBy(*by, "item").agg(F.count("*").alias("item_count"))


def item_support(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `count_items` with the total number of `baskets` in each item's group."""
    totals = baskets.groupBy(*by).agg(F.count("*").alias("baskets"))
    return with_totals(count_items(baskets, by), totals, by)


def filter_basket_items(
    baskets: DataFrame, allowed_items: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Filter each basket to the `allowed_items` for its group; empty baskets may be dropped.

    A short, ungrouped item list is applied as an array filter. Otherwise the baskets are exploded,
    semi-joined to the list and re-aggregated, which requires a shuffle.
    """
    item_rows = [] if by else allowed_items.select("item").take(MAX_LISTED_ITEMS + 1)
    if 0 < len(item_rows) <= MAX_LISTED_ITEMS:
        # Build a SQL string, since `isin` would make a JVM call for every id.
        ids_sql = ", ".join(f"{item:d}L" for (item,) in item_rows)
        filtered_items = F.expr(f"filter(items, item -> item IN ({ids_sql}))")
        return baskets.select("order_id", filtered_items.alias("items"))
    basket_items = baskets.select(*by, "order_id", F.explode("items").alias("item"))
    return (
        basket_items.join(allowed_items, [*by, "item"], "left_semi")
        .groupBy(*by, "order_id")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
