"""Tests on a three-customer dataset, small enough to verify every expected value by hand."""

from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from larder.catalog import get_jobs
from larder.functions.labels import rfm_segment
from larder.operators import evaluation
from larder.operators.cleaning import drop_duplicate_columns
from tests.helpers import create_df, sorted_rows, write_inputs

ORDERS = [
    (10, 1, 1, 0, 8, None),
    (11, 1, 2, 6, 10, 7.0),
    (12, 1, 3, 3, 12, 14.0),
    (20, 2, 1, 5, 17, None),
    (20, 2, 1, 5, 17, None),
    (30, 3, 1, 2, 9, None),
    (31, 3, 2, 2, 9, 30.0),
    (40, None, 1, 1, 1, None),
    (41, 4, 1, 7, 1, None),
    (42, 4, 2, None, 1, 3.0),
]
BASKETS = {10: [1, 2], 11: [1, 2, 3], 12: [1], 20: [3, 4], 30: [2, 99], 41: [1]}
REORDERS = {(11, 1), (11, 2), (12, 1)}
PRODUCTS = [
    (1, "Apple", 1, 1),
    (2, " Milk ", 2, 2),
    (3, "Apple Sauce", 1, 1),
    (4, "Tea", 9, 9),
]
DATES = [datetime(2024, 5, 1 + n, tzinfo=UTC) for n in range(5)]
# Order 10 is reassigned to customer 2, then gets a late-arriving older version; orders 50 and 51 are new.
ORDER_EVENTS = [
    (1, 1, DATES[2], 10, 2, 2, 0, 8, None),
    (2, 2, DATES[2], 50, 1, 4, 1, 9, 3.0),
    (3, 3, DATES[3], 11, 1, 2, 9, 10, 7.0),
    (4, 4, DATES[1], 10, 3, 3, 0, 8, None),
    (5, 4, DATES[4], 50, 1, 4, 1, 9, 5.0),
    (6, 4, DATES[4], 51, 3, 3, 1, 9, 5.0),
]
CAMPAIGN_SENDS = [
    (1, 1, "spring", "offer", DATES[1]),
    (2, 1, "spring", "control", DATES[3]),
    (3, 2, "spring", "control", DATES[1]),
    (4, 3, "spring", "offer", DATES[4]),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("shop"),
        grocery_orders=[(*order, "prior") for order in ORDERS],
        order_products_prior=[
            (order_id, product_id, position, int((order_id, product_id) in REORDERS))
            for order_id, product_ids in BASKETS.items()
            for position, product_id in enumerate(product_ids, 1)
        ],
        products=PRODUCTS,
        aisles=[(1, "fruit"), (2, "dairy")],
        departments=[(1, "produce"), (2, "chilled")],
        order_feed=ORDER_EVENTS,
        order_feed_lines=[(50, product_id, 1, 0, 2) for product_id in (1, 1, 99)],
        campaign_sends=CAMPAIGN_SENDS,
    )


def test_funnel_accounts_for_every_order(spark, shop):
    assert sorted_rows(get_jobs()["order_cleaning_funnel"](spark, shop)) == [
        (10, 1, 1, 2, 6, 60.0)
    ]


def test_customer_features(spark, shop):
    features = (
        get_jobs()["user_features"](spark, shop)
        .orderBy("user_id")
        .toPandas()
        .to_dict("list")
    )
    expected = {
        "recency_days": [14, 0, 30],
        "total_orders": [3, 1, 2],
        "avg_days_between_orders": [7, 0, 15],
        "avg_basket_size": [2, 2, 1],
        "rfm_recency_score": [4, 5, 2],
        "rfm_segment": ["PROMISING", "PROMISING", "HIBERNATING"],
        "user_reorder_ratio": [0.5, 0, 0],
        "product_diversity_score": [0.5, 1, 1],
        "favorite_department": ["produce", "produce", "chilled"],
        "preferred_order_time": ["AFTERNOON", "EVENING", "MORNING"],
        "preferred_order_day_type": ["WEEKDAY", "WEEKEND", "WEEKDAY"],
    }
    assert {name: features[name] for name in expected} == expected


def test_product_features(spark, shop):
    assert sorted_rows(get_jobs()["product_features"](spark, shop)) == [
        (1, "Apple", "fruit", "produce", 3, 1, 3, 2, 3, 2 / 3, 1, 1 / 3, 1, 1),
        (2, " Milk ", "dairy", "chilled", 3, 2, 3, 1, 3, 1 / 3, 5 / 3, 2 / 3, 2, 2),
        (3, "Apple Sauce", "fruit", "produce", 2, 2, 2, 0, 2, 0, 2, 1 / 2, 1, 3),
        (4, "Tea", None, None, 1, 1, 1, 0, 1, 0, 2, 1, 1, 4),
    ]


def test_only_sauce_and_tea_produce_association_rules(spark, shop):
    forward_rule = (3, "Apple Sauce", 4, "Tea", 1, 0.2, 2, 0.4, 0.5, 0.2, 2.5)
    reverse_rule = (4, "Tea", 3, "Apple Sauce", 1, 0.2, 1, 0.2, 1.0, 0.4, 2.5)
    expected = {
        "association_rules": [forward_rule],
        "rules_both_directions": [forward_rule, reverse_rule],
        "segment_rules": [("PROMISING", 3, 4, 4, 1, 0.25, 0.5, 2.0)],
        "cart_completion": [(11, 1, 4, 3, 0.5, 2.5)],
    }
    assert {
        job: sorted_rows(get_jobs()[job](spark, shop)) for job in expected
    } == expected


def test_restock_due_boundary_is_independent_of_partition_count(
    spark, tmp_path, configure
):
    orders = [
        (10 * user_id + n, user_id, n, 0, 9, 0.1, "prior")
        for user_id in range(40)
        for n in range(4)
    ]
    order_lines = [
        (order_id, 1, 1, 0)
        for order_id, _, order_number, *_ in orders
        if order_number < 3
    ]
    tables = {
        "grocery_orders": orders,
        "order_products_prior": order_lines,
        "products": PRODUCTS,
    }
    input_dir = write_inputs(tmp_path, **tables)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for num_partitions in ("1", "37"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        reminders = sorted_rows(get_jobs()["restock_reminders"](spark, input_dir))
        assert reminders == [(user_id, 1, 3, 0.1, 0.1) for user_id in range(40)]


def test_top_pairs_includes_low_support_pairs(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        grocery_orders=[(n, 1, n, 0, 9, None, "prior") for n in range(2000)],
        order_products_prior=[(0, 4, 2, 0), *((n, 1, 1, 0) for n in range(2000))],
        products=PRODUCTS,
    )
    assert sorted_rows(get_jobs()["top_pairs"](spark, input_dir)) == [
        (1, "Apple", 4, "Tea", 1, 0.0005, 1)
    ]


def test_every_rfm_score_combination_has_a_segment(spark):
    scores_df = create_df(spark, product(range(1, 6), repeat=3), "r int, f int, m int")
    segment_counts_df = scores_df.groupBy(rfm_segment(*map(F.col, "rfm"))).count()
    assert dict(segment_counts_df.collect()) == {
        "CHAMPIONS": 8,
        "LOYAL": 22,
        "PROMISING": 20,
        "AT_RISK": 20,
        "NEED_ATTENTION": 10,
        "HIBERNATING": 20,
        "POTENTIAL": 25,
    }


def test_search_terms_match_product_name_substrings(spark, shop):
    matches_df = get_jobs()["rule_recommendations"](
        spark, shop, terms=["Sauce", "sauce", "Tea", "%"]
    )
    assert sorted_rows(matches_df) == [("Sauce", 1, 3, 4, "Tea", 0.5, 2.5)]


def test_metrics_match_mllib_evaluators(spark):
    probabilities = {1.0: [0.9, 0.8, 0.7, 0.4], 0.0: [0.6, 0.55, 0.4, 0.3, 0.2, 0.1]}
    rows = [
        (label, float(p > 0.5), p)
        for label, values in probabilities.items()
        for p in values
    ]
    scores_df = create_df(
        spark, rows, "label double, prediction double, probability double"
    )
    metrics = evaluation.compute_prediction_metrics(scores_df, by=()).first()
    mllib_names = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    for metric_name, mllib_name in zip(evaluation.CLASS_METRICS, mllib_names):
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_name)
        assert metrics[metric_name] == pytest.approx(
            evaluator.evaluate(scores_df.drop("probability"))
        )
    probability_auc = evaluation.roc_auc(scores_df, by=()).first().auc_probability
    for score_col, auc in {
        "prediction": metrics.auc,
        "probability": probability_auc,
    }.items():
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
        assert auc == pytest.approx(evaluator.evaluate(scores_df))


def test_drop_duplicate_columns_keeps_first_occurrence(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS a")
    assert drop_duplicate_columns(df).first().asDict() == {"a": 1, "b": 2}
