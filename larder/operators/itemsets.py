"""Frequent itemsets of any size, and association rules with multi-item antecedents.

Itemsets grow by one item per pass, as in Apriori (Agrawal and Srikant, 1994). MLlib's FP-growth
would collect all of an item's conditional transactions into one in-memory tree; here every step is
an aggregation or a join that combines map-side before the shuffle and can spill to disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.ratios import Ratio, min_count_for_fraction, wide
from larder.operators.baskets import count_items, filter_basket_items
from larder.operators.joins import union_all
from larder.operators.pairs import MIN_PAIR_SUPPORT
from larder.operators.rules import ACTIONABLE_BOUNDS, RuleBounds
from larder.workspace import IterationCheckpointer, materialize

MIN_ITEMSET_BASKETS = 20


def mine_itemsets(
    baskets: DataFrame,
    min_support: float = MIN_PAIR_SUPPORT,
    min_baskets: int = MIN_ITEMSET_BASKETS,
) -> DataFrame:
    """Return frequent itemsets as ascending `items` arrays with `basket_count` and total `baskets`.

    Each intermediate row represents `weight` baskets containing the frequent itemset `prefix` and
    the larger item ids in `tail`. Counting tail items gives the itemsets of the next size. Items
    that do not form a frequent itemset with a prefix are pruned from its tails, so the rows shrink
    with every pass.
    """
    baskets = materialize(baskets)
    total = baskets.count()
    min_count = max(min_baskets, min_count_for_fraction(min_support, total))
    frequent_items = materialize(
        count_items(baskets).filter(F.col("item_count") >= min_count)
    )
    levels = [
        frequent_items.select(
            F.array("item").alias("items"), F.col("item_count").alias("count")
        )
    ]
    candidates = filter_basket_items(baskets, frequent_items).select(
        F.array().cast("array<bigint>").alias("prefix"),
        F.col("items").alias("tail"),
        F.lit(1).alias("weight"),
    )
    checkpointer = IterationCheckpointer()
    while True:
        candidates = checkpointer.advance(_extend_prefixes(candidates))
        counts = (
            candidates.select("prefix", "weight", F.explode("tail").alias("item"))
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("count"))
        )
        frequent_itemsets = materialize(counts.filter(F.col("count") >= min_count))
        if frequent_itemsets.isEmpty():
            break
        levels.append(
            frequent_itemsets.select(
                F.array_append("prefix", F.col("item")).alias("items"), "count"
            )
        )
        extensions = frequent_itemsets.groupBy("prefix").agg(
            F.collect_list("item").alias("useful")
        )
        candidates = candidates.join(
            extensions.filter(F.size("useful") > 1), "prefix"
        ).select("prefix", F.array_intersect("tail", "useful").alias("tail"), "weight")
    return union_all(levels).select(
        "items",
        F.col("count").alias("basket_count"),
        F.lit(total).cast("long").alias("baskets"),
    )


def describe_itemsets(itemsets: DataFrame) -> DataFrame:
    """Format each itemset from `mine_itemsets` as a string, with its size, count and support."""
    return itemsets.select(
        _format_itemset("items").alias("itemset"),
        F.size("items").alias("itemset_size"),
        "basket_count",
        (F.col("basket_count") / F.col("baskets")).alias("support"),
    )


def generate_multi_item_rules(
    itemsets: DataFrame, bounds: RuleBounds = ACTIONABLE_BOUNDS
) -> DataFrame:
    """Generate association rules with two or more antecedent items and a single consequent.

    All required counts come from `itemsets`.
    """
    candidates = (
        itemsets.filter(F.size("items") >= 3)
        .withColumn("consequent_id", F.explode("items"))
        .withColumn("given", F.array_remove("items", F.col("consequent_id")))
    )
    antecedents = itemsets.select("items", "basket_count").toDF("given", "given_count")
    consequents = itemsets.filter(F.size("items") == 1).select(
        F.get("items", 0).alias("consequent_id"),
        F.col("basket_count").alias("own_count"),
    )
    within_bounds = bounds.admits(
        Ratio("basket_count", "given_count"),
        Ratio(
            wide("basket_count") * F.col("baskets"),
            wide("given_count") * F.col("own_count"),
        ),
    )
    confidence = F.col("basket_count") / F.col("given_count")
    rules = (
        candidates.join(antecedents, "given")
        .join(consequents, "consequent_id")
        .filter(within_bounds)
    )
    return rules.select(
        _format_itemset("given").alias("antecedent"),
        "consequent_id",
        "basket_count",
        (F.col("basket_count") / F.col("baskets")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("own_count") / F.col("baskets"))).alias("lift"),
    )


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Extend each prefix with each of its tail items, and sum the weights of duplicate rows."""
    suffix = F.slice("tail", F.col("position") + 2, F.size("tail"))
    return (
        candidates.withColumn("tail", F.sort_array("tail"))
        .select("*", F.posexplode("tail").alias("position", "item"))
        .filter(F.col("position") + 1 < F.size("tail"))
        .groupBy(
            F.array_append("prefix", F.col("item")).alias("prefix"),
            suffix.alias("tail"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _format_itemset(items_col: str) -> Column:
    return F.array_join(F.col(items_col).cast("array<string>"), ",")
