"""Product recommendations using item-based collaborative filtering.

The model is a ranked list of neighbours for each product, from exact pair counts over all baskets.
Scoring only the nearest neighbours and best sellers keeps the cost proportional to the number of
purchases; more distant neighbours are read for customers who have bought nearly all of the nearest.
Counts are partially aggregated before each shuffle, so a product in every basket causes no skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.baskets import count_items
from larder.operators.features import USER_PRODUCT_KEYS
from larder.operators.joins import (
    broadcast_if_small,
    join_dimension,
    union_all,
    with_totals,
)
from larder.operators.pairs import count_pairs
from larder.operators.ranking import with_row_number, top_k
from larder.workspace import materialize, shuffle_partition_count

RECOMMENDATIONS = 10
NEIGHBOURS = 20
# Added to each anchor's basket count to shrink affinities that are based on few baskets.
SHRINKAGE_BASKETS = 10
POPULARITY_WEIGHT = 0.1
VOTES_PER_TASK = 2_000_000

_POINTS_PER_VOTE = 10**7


def count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Return the `pair_count` of each co-occurring `anchor_id` and `product_id`, in both directions."""
    directed_pairs = [
        F.struct(
            F.col(anchor_col).alias("anchor_id"), F.col(product_col).alias("product_id")
        )
        for anchor_col, product_col in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    return count_pairs(baskets).select(F.inline(F.array(*directed_pairs)), "pair_count")


def purchase_counts(baskets: DataFrame) -> DataFrame:
    """Count `baskets` per `user_id` and `product_id`."""
    purchases = baskets.select("user_id", F.explode("items").alias("product_id"))
    return purchases.groupBy(*USER_PRODUCT_KEYS).agg(F.count("*").alias("baskets"))


def rank_by_buyers(purchases: DataFrame) -> DataFrame:
    """Return each product's number of `buyers`, share of all customers (`reach`) and `reach_rank`."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = with_row_number(
        buyer_counts, [F.desc("buyers"), "product_id"], "reach_rank"
    )
    customer_count = purchases.agg(F.count_distinct("user_id").alias("customers"))
    reach = (F.col("buyers") / F.col("customers")).alias("reach")
    return with_totals(ranked, customer_count).select(*ranked.columns, reach)


def find_neighbours(baskets: DataFrame, popularity: DataFrame) -> DataFrame:
    """Rank the products bought with each `anchor_id` by `affinity`.

    Affinity estimates the share of the anchor's baskets in which the product is a first purchase.
    It assumes that the product's overall first-purchase rate also applies to those baskets.
    """
    item_counts = materialize(count_items(baskets))
    novelty = item_counts.withColumnRenamed("item", "product_id").join(
        popularity, "product_id"
    )
    novelty = novelty.select(
        "product_id", (F.col("buyers") / F.col("item_count")).alias("novelty")
    )
    pairs = join_dimension(
        count_cooccurrences(baskets),
        item_counts.toDF("anchor_id", "anchor_count"),
        "anchor_id",
    )
    affinity = (
        F.col("pair_count")
        / (F.col("anchor_count") + SHRINKAGE_BASKETS)
        * F.col("novelty")
    )
    scored = join_dimension(pairs, novelty, "product_id").select(
        "anchor_id", "product_id", affinity.alias("affinity")
    )
    affinity_window = Window.partitionBy("anchor_id").orderBy(
        F.desc("affinity"), "product_id"
    )
    return scored.withColumn("rank", F.row_number().over(affinity_window))


def recommend_new_products(
    purchases: DataFrame,
    neighbours: DataFrame,
    popular_products: DataFrame,
    k: int = RECOMMENDATIONS,
) -> DataFrame:
    """Recommend the top `k` products that each customer has not yet bought.

    Each purchased product contributes to the scores of its `NEIGHBOURS` nearest neighbours: their
    affinity times the number of the customer's baskets that contain it. If fewer than `k` of those
    candidates are new to the customer, all remaining neighbours are scored too. `popular_products`
    get a small boost for their reach, which also fills the list when there are too few neighbours.
    """
    candidates = _score_neighbour_candidates(
        purchases, neighbours.filter(F.col("rank") <= NEIGHBOURS), popular_products
    )
    # Only the top k neighbour candidates and top k popularity-only candidates can be recommended.
    top_candidates = top_k(
        candidates,
        [F.desc("points"), "product_id"],
        k,
        "place",
        by=["user_id", "voted"],
    )
    top_candidates = materialize(top_candidates)
    covered_users = top_candidates.filter(
        F.col("voted") & (F.col("place") == k)
    ).select("user_id")
    users = purchases.select("user_id").distinct()
    fallback_users = broadcast_if_small(
        materialize(join_dimension(users, covered_users, "user_id", how="left_anti"))
    )

    fallback_purchases = materialize(
        join_dimension(purchases, fallback_users, "user_id", how="left_semi")
    )
    fallback_scores = (
        join_dimension(
            fallback_purchases.withColumnRenamed("product_id", "anchor_id"),
            neighbours,
            "anchor_id",
        )
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.sum(_to_fixed_point(F.col("baskets") * F.col("affinity"))).alias("points")
        )
    )
    partial_scores = [
        join_dimension(
            top_candidates, fallback_users, "user_id", how="left_anti"
        ).select(*USER_PRODUCT_KEYS, "points"),
        fallback_scores.join(fallback_purchases, list(USER_PRODUCT_KEYS), "left_anti"),
        join_dimension(
            _popularity_points(popular_products),
            fallback_users,
            "user_id",
            how="left_semi",
        ),
    ]
    score = (F.sum("points") / _POINTS_PER_VOTE).alias("score")
    scored = (
        union_all(partial_scores)
        .repartition("user_id")
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(score)
    )
    ranked = top_k(
        scored, [F.desc("score"), "product_id"], k, "rec_rank", by=["user_id"]
    )
    return ranked.select("user_id", "rec_rank", "product_id", "score")


def recommend_popular_products(
    purchases: DataFrame, popularity: DataFrame, k: int = RECOMMENDATIONS
) -> DataFrame:
    """Recommend the `k` most popular products that each customer has not bought, as a baseline."""
    # There is one row per customer and product, so the list is bounded by the catalogue size.
    histories = (
        join_dimension(purchases, popularity, "product_id", how="left")
        .groupBy("user_id")
        .agg(F.collect_list("reach_rank").alias("bought"))
    )
    candidate_ranks = F.sequence(F.lit(1), F.size("bought") + k)
    top_ranks = F.explode(
        F.slice(F.array_except(candidate_ranks, "bought"), 1, k)
    ).alias("reach_rank")
    recommendations = histories.select("user_id", top_ranks)
    return join_dimension(recommendations, popularity, "reach_rank").select(
        *USER_PRODUCT_KEYS, "reach"
    )


def _score_neighbour_candidates(
    purchases: DataFrame, neighbours: DataFrame, popular_products: DataFrame
) -> DataFrame:
    """Score each customer's unpurchased candidates as `points`; `voted` flags the neighbours.

    Purchases are repartitioned by customer before being exploded into neighbours. The catalogue
    size bounds the rows per customer in a task, and if the neighbours can be broadcast, the
    exploded rows are never shuffled.
    """
    neighbour_lists = materialize(
        neighbours.groupBy("anchor_id").agg(
            F.collect_list(F.struct("product_id", "affinity")).alias("offers")
        )
    )
    neighbour_lists = broadcast_if_small(neighbour_lists, values_per_row=NEIGHBOURS)
    num_partitions = math.ceil(purchases.count() * NEIGHBOURS / VOTES_PER_TASK)
    user_products = (
        purchases.withColumn("anchor_id", F.col("product_id"))
        .unionByName(_popularity_points(popular_products), allowMissingColumns=True)
        .repartition(
            max(num_partitions, shuffle_partition_count(purchases.sparkSession)),
            "user_id",
        )
        .sortWithinPartitions("user_id")
    )
    # Each row also emits its own product, to flag it as bought or to carry its popularity score.
    self_entry = F.array(
        F.struct("product_id", F.lit(None).cast("double").alias("affinity"))
    )
    is_neighbour = F.isnotnull("affinity")
    neighbour_score = F.when(
        is_neighbour, _to_fixed_point(F.col("baskets") * F.col("affinity"))
    )
    exploded_entries = F.inline_outer(
        F.coalesce(F.concat(self_entry, "offers"), self_entry)
    )
    return (
        join_dimension(user_products, neighbour_lists, "anchor_id", how="left")
        .select("user_id", "baskets", "points", exploded_entries)
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.sum(neighbour_score.otherwise(F.col("points"))).alias("points"),
            F.max(is_neighbour).alias("voted"),
            F.max(~is_neighbour & F.isnotnull("baskets")).alias("bought"),
        )
        .filter(~F.col("bought"))
        .drop("bought")
    )


def _popularity_points(popular_products: DataFrame) -> DataFrame:
    return popular_products.select(
        *USER_PRODUCT_KEYS,
        _to_fixed_point(POPULARITY_WEIGHT * F.col("reach")).alias("points"),
    )


def _to_fixed_point(score: Column) -> Column:
    """Convert a score to fixed point, so that sums are order-independent and ties are preserved.

    Decimal rounding is slow, so it is used only for scaled values about halfway between integers.
    """
    scaled = score * _POINTS_PER_VOTE
    decimal_rounded = (score.cast("decimal(18, 7)") * _POINTS_PER_VOTE).cast("long")
    is_unambiguous = F.abs(scaled - F.rint(scaled)) < 0.499
    return F.when(is_unambiguous, F.rint(scaled).cast("long")).otherwise(
        decimal_rounded
    )
