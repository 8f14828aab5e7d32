"""Market basket analysis: basket contents and product and aisle co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import baskets, itemsets, pairs, rules
from larder.operators.cleaning import category_names, join_aggregates_to_orders
from larder.operators.ranking import top_k
from larder.plans.views import Views
from larder.workspace import materialize

TOP_PAIRS = 20


def rank_top_pairs(pair_counts_df: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """Return the top `k` product pairs by basket count, ranked in `pair_rank`."""
    sort_keys = [F.desc("pair_count"), *rules.PRODUCT_IDS.values()]
    return top_k(pair_counts_df, sort_keys, k, "pair_rank")


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with its products and their names as aligned arrays."""
    views = Views(spark, data_dir)
    baskets_df = baskets.list_baskets(views.catalogued_lines(), views.products())
    return join_aggregates_to_orders(baskets_df, views.orders())


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count per basket size and the share of orders of at least that size."""
    return baskets.size_distribution(Views(spark, data_dir).basket_sizes())


def multi_item_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with two or more lines, the only ones that can produce product pairs."""
    return baskets.multi_line_share(Views(spark, data_dir).basket_sizes())


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share (support) of baskets containing each product."""
    counts = baskets.item_support(materialize(Views(spark, data_dir).baskets()))
    return counts.select(
        F.col("item").alias("product_id"),
        F.col("item_count").alias("product_count"),
        (F.col("item_count") / F.col("baskets")).alias("product_support"),
    )


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full co-purchase graph: every co-purchased pair with its basket count."""
    counts = pairs.count_pairs(Views(spark, data_dir).baskets())
    return counts.withColumnsRenamed(rules.PRODUCT_IDS)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with support of at least 0.1%."""
    views = Views(spark, data_dir)
    pair_metrics = rules.compute_rule_metrics(pairs.frequent_pairs(views.baskets()))
    return rules.with_names(pair_metrics, views.products()).select(*rules.PAIR_COLUMNS)


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 product pairs by basket count, with no minimum support."""
    views = Views(spark, data_dir)
    item_sets = materialize(views.baskets())
    ranked = rank_top_pairs(
        pairs.count_pairs(item_sets).withColumnsRenamed(rules.PRODUCT_IDS)
    )
    pair_metrics = ranked.withColumn("support", F.col("pair_count") / item_sets.count())
    return rules.with_names(pair_metrics, views.products()).select(
        *rules.PAIR_COLUMNS, "pair_rank"
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent pairs within a stated error bound, without keeping rare pairs' counts."""
    estimates = pairs.estimate_frequent_pairs(Views(spark, data_dir).baskets())
    return estimates.withColumnsRenamed(rules.PRODUCT_IDS)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size as candidates for product bundles.

    An itemset is frequent if it appears in at least 20 baskets and has support of at least 0.1%.
    Each is returned as comma-separated product ids in ascending order.
    """
    return itemsets.describe_itemsets(
        itemsets.mine_itemsets(Views(spark, data_dir).baskets())
    )


def aisle_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for frequent aisle pairs, to guide store layout."""
    views = Views(spark, data_dir)
    aisle_sets = baskets.item_sets(views.catalogued_lines_with("aisle_id"), "aisle_id")
    pair_count = F.col("pair_count")
    support = pair_count / F.col("baskets")
    expected_support = (F.col("count_a") / F.col("baskets")) * (
        F.col("count_b") / F.col("baskets")
    )
    affinity = pairs.frequent_pairs(
        join_aggregates_to_orders(aisle_sets, views.orders())
    ).select(
        F.col("item_a").alias("aisle_a_id"),
        F.col("item_b").alias("aisle_b_id"),
        pair_count,
        support.alias("support"),
        (pair_count / F.col("count_a")).alias("confidence_a_to_b"),
        (pair_count / F.col("count_b")).alias("confidence_b_to_a"),
        (support / expected_support).alias("lift"),
    )
    return rules.with_names(
        affinity, category_names(views.raw("aisles"), "aisle"), "aisle"
    )
