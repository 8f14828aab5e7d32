"""Tests that approximate algorithms stay within their documented error bounds."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from larder.catalog import build_job_sql
from larder.operators.baskets import item_sets
from larder.operators.heavy_hitters import lossy_counts
from larder.operators.pairs import estimate_frequent_pairs, frequent_pairs
from larder.operators.similarity import find_similar_products
from tests.helpers import create_df, sorted_rows, run_sql

PRODUCT_PAIR_KEYS = ["product_a_id", "product_b_id"]


def test_approx_reach_is_close_to_exact_distinct_count(result, truth):
    lines = truth("order_products_enriched")
    estimates = result("approx_customer_reach")
    for level in ("product", "aisle", "department"):
        exact = lines.groupby(f"{level}_id")["user_id"].agg(["size", "nunique"])
        approx = (
            estimates[estimates["level"] == level].set_index("entity_id").sort_index()
        )
        assert approx["line_count"].to_dict() == exact["size"].to_dict()
        user_counts = exact["nunique"].to_numpy()
        error = np.abs(approx["approx_users"].to_numpy() - user_counts)
        assert (error <= np.maximum(0.05 * user_counts, 2)).mean() >= 0.9
        assert (error <= np.maximum(0.15 * user_counts, 3)).all()


def test_estimated_pairs_include_all_frequent_pairs(result, truth):
    basket_count = truth("order_products_enriched")["order_id"].nunique()
    pairs = truth("pair_counts").merge(
        result("approx_frequent_pairs"), on=PRODUCT_PAIR_KEYS, how="outer"
    )
    support = pairs["pair_count"] / basket_count
    has_estimate = pairs["approx_support"].notna()
    assert (
        has_estimate[support >= 0.001].all() and (support[has_estimate] >= 0.0005).all()
    )
    error = (pairs["approx_support"] - support).abs()
    assert (error <= np.maximum(0.00025, 0.05 * support))[has_estimate].all()
    assert (pairs["total_baskets"][has_estimate] == basket_count).all()


def test_estimated_pairs_stay_within_error_bound_under_product_skew(spark):
    rng = random.Random(1)
    rows = [
        (order_id, int(rng.expovariate(0.4)))
        for order_id in range(40_000)
        for _ in range(4)
    ]
    baskets = item_sets(create_df(spark, rows, "order_id bigint, product_id bigint"))
    exact = {
        row[:2]: row.pair_count / row.baskets
        for row in frequent_pairs(baskets, 0.01).collect()
    }
    approx = {
        row[:2]: row for row in estimate_frequent_pairs(baskets, 0.08, 0.02).collect()
    }
    assert {pair for pair, support in exact.items() if support >= 0.08} <= approx.keys()
    for pair, row in approx.items():
        assert row.total_baskets == 40_000
        assert 0 < exact[pair] - row.approx_support <= 0.02


def test_lossy_counts_stay_within_error_bound_and_prune_rare_values(spark):
    value = (
        F.when(F.col("id") % 50 == 0, -1)
        .when(F.col("id") > 29_000, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(30_000, numPartitions=2).select(value.alias("value"))
    exact = dict(df.where("value < 0").groupBy("value").count().collect())
    approx = dict(lossy_counts(df, 0.01, window=1000).collect())
    assert approx.keys() == exact.keys()
    assert all(0 <= exact[value] - count <= 300 for value, count in approx.items())


def test_similar_products_have_exact_scores_and_high_recall(result, data_dir):
    expected = run_sql(
        data_dir,
        f"""
        WITH buyers AS (
            SELECT *, count(*) OVER (PARTITION BY product_id) AS n
            FROM (SELECT DISTINCT product_id, user_id FROM ({build_job_sql("order_products_enriched")}))
            QUALIFY n >= 5
        )
        SELECT a.product_id AS product_a_id, b.product_id AS product_b_id,
               count(*) AS shared_users, count(*) / (a.n + b.n - count(*)) AS jaccard
        FROM buyers a JOIN buyers b ON a.user_id = b.user_id AND a.product_id < b.product_id
        GROUP BY a.product_id, b.product_id, a.n, b.n
        HAVING 5 * count(*) >= a.n + b.n - count(*)
        """,
    ).to_pandas()
    actual = result("similar_products")
    assert not actual.duplicated(PRODUCT_PAIR_KEYS).any()
    assert len(actual.merge(expected)) == len(actual) >= 0.95 * len(expected)


def test_similarity_thresholds_are_inclusive_with_extreme_user_ids(spark):
    user_ids = [-(2**63), -65, -1, 0, 63, 64, 2**62, 2**62 + 1, 2**63 - 1, 7]
    buyers_by_product = {
        1: user_ids[:6],
        2: user_ids[4:],
        3: user_ids[:4],
        4: user_ids[:5],
    }
    rows = [
        (product, user)
        for product, buyers in buyers_by_product.items()
        for user in buyers * 2
    ]
    actual = find_similar_products(
        create_df(spark, rows, "product_id bigint, user_id bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, 2, 2, 0.2), (1, 4, 5, 5 / 6)]


def test_similarity_handles_products_with_many_buyers(spark):
    buyer_counts = [900, 4000, 4999, 5000, 24_000, 26_000, 130_000]
    customers = spark.range(max(buyer_counts)).toDF("user_id")
    lines = customers.withColumn(
        "product_id", F.explode(F.lit(buyer_counts).cast("array<bigint>"))
    )
    actual = find_similar_products(lines.where("user_id < product_id"))
    expected = [
        (a, b, a, a / b) for a, b in combinations(buyer_counts, 2) if 5 * a >= b
    ]
    assert sorted_rows(actual) == expected
