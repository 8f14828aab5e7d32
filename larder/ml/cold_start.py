"""Cold-start recommendations based only on the first product in a customer's cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.ml.collaborative import RECOMMENDATIONS, count_cooccurrences
from larder.operators.baskets import item_support
from larder.operators.cleaning import join_aggregates_to_orders
from larder.operators.features import order_sort_key
from larder.operators.joins import join_dimension
from larder.operators.ranking import top_k

# Weight, in baskets, of the popularity prior used to smooth scores. It dominates for rare anchors.
AVERAGE_BASKETS = 100


def first_carts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `items` and `first_product_id` of each customer's first order, if it has lines."""
    first_orders = orders.groupBy("user_id").agg(
        F.min_by("order_id", order_sort_key()).alias("order_id")
    )
    first_line = F.min(
        F.struct(F.isnull("add_to_cart_order"), "add_to_cart_order", "product_id")
    )
    carts = lines.groupBy("order_id").agg(
        F.collect_set("product_id").alias("items"),
        first_line["product_id"].alias("first_product_id"),
    )
    return join_aggregates_to_orders(carts, first_orders, ["user_id"])


def basket_shares(baskets: DataFrame) -> DataFrame:
    """Return the basket count (`baskets`) and support (`share`) of each `product_id`."""
    return item_support(baskets).select(
        F.col("item").alias("product_id"),
        F.col("item_count").alias("baskets"),
        (F.col("item_count") / F.col("baskets")).alias("share"),
    )


def opening_lists(
    anchors: DataFrame,
    support: DataFrame,
    baskets: DataFrame | None = None,
    k: int = RECOMMENDATIONS,
) -> DataFrame:
    """Return the `k` other products most likely to be bought with each distinct `anchor_id`.

    `score` is the conditional probability, estimated from `baskets` and their `basket_shares`.
    Unseen anchors fall back to the best sellers. A null anchor (an empty cart) always does.
    """
    top_products = (
        support.orderBy(F.desc("share"), "product_id").select("product_id").take(k + 1)
    )
    best_sellers = F.explode(
        F.lit([product_id for (product_id,) in top_products]).cast("array<bigint>")
    )
    candidates = anchors.select("anchor_id", best_sellers.alias("product_id"), F.lit(0))
    if baskets is not None:
        candidates = candidates.union(count_cooccurrences(baskets))
    pair_counts = (
        candidates.toDF("anchor_id", "product_id", "pair_count")
        .filter(~F.col("product_id").eqNullSafe(F.col("anchor_id")))
        .groupBy("anchor_id", "product_id")
        .agg(F.max("pair_count").alias("pair_count"))
    )
    anchor_counts = support.select(F.col("product_id").alias("anchor_id"), "baskets")
    pair_stats = join_dimension(pair_counts, anchor_counts, "anchor_id", how="left")
    smoothed_count = F.col("pair_count") + AVERAGE_BASKETS * F.col("share")
    score = (smoothed_count / (F.zeroifnull("baskets") + AVERAGE_BASKETS)).alias(
        "score"
    )
    scored = join_dimension(pair_stats, support.drop("baskets"), "product_id")
    scored = scored.select("anchor_id", "product_id", score)
    return top_k(
        scored, [F.desc("score"), "product_id"], k, "rec_rank", by=["anchor_id"]
    )


def recommend(carts: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Join each customer's cart to the recommendations for its `first_product_id`."""
    by_first_product = recommendations.withColumnRenamed(
        "anchor_id", "first_product_id"
    )
    return join_dimension(carts, by_first_product, "first_product_id")
