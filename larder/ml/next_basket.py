"""Next-basket prediction from a customer's prior orders."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.ml.fitting import on_expressions
from larder.operators.cleaning import join_lines_to_orders
from larder.operators.features import mark_last_orders
from larder.operators.joins import join_dimension, hint_merge_join
from larder.workspace import materialize

FEATURES = (
    "pair_order_share",
    "ln(pair_order_share)",
    "ln(user_orders)",
    "pair_orders / (user_orders + 3)",
    "log1p(orders_since_bought)",
    "ln(product_lines)",
    "user_reorder_ratio",
    "product_reorder_rate",
)


def build_point_in_time_examples(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one example per customer and product bought before their last order.

    The label is whether the last order contains the product; last orders never contribute to
    features. Customers whose last order has no lines produce no examples, but their prior lines
    still count towards the product features.
    """
    orders = mark_last_orders(orders)
    is_prior = ~F.col("is_last")
    order_columns = ["user_id", "order_number", "is_last"]
    # Grouping on the join key aggregates an order's duplicate lines without another shuffle.
    purchases = (
        join_lines_to_orders(lines, orders, order_columns)
        .groupBy(F.bitwise_not("order_id"), "product_id", *order_columns)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("reordered") == 1).alias("reorders"),
        )
    )
    user_products = materialize(
        purchases.groupBy("user_id", "product_id").agg(
            F.max("is_last").cast("double").alias("label"),
            F.count_if(is_prior).alias("pair_orders"),
            F.max(F.when(is_prior, F.col("order_number"))).alias("last_bought"),
            F.sum(F.when(is_prior, F.col("lines")).otherwise(0)).alias("lines"),
            F.sum(F.when(is_prior, F.col("reorders")).otherwise(0)).alias("reorders"),
        )
    )
    reorder_rate = F.try_divide(F.sum("reorders"), F.sum("lines"))
    product_features = user_products.groupBy("product_id").agg(
        F.sum("lines").alias("product_lines"),
        reorder_rate.alias("product_reorder_rate"),
    )
    user_stats = user_products.groupBy("user_id").agg(
        reorder_rate.alias("user_reorder_ratio"),
        (F.max("label") > 0).alias("has_label"),
    )
    histories = (
        orders.filter(is_prior)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("user_orders"),
            F.max("order_number").cast("long").alias("latest"),
        )
    )
    user_features = user_stats.filter("has_label").join(histories, "user_id")
    candidates = user_products.filter(F.col("pair_orders") > 0).join(
        hint_merge_join(user_features), "user_id"
    )
    return join_dimension(
        candidates, materialize(product_features), "product_id", how="left"
    ).select(
        "user_id",
        "product_id",
        "label",
        "pair_orders",
        "user_orders",
        (F.col("pair_orders") / F.col("user_orders")).alias("pair_order_share"),
        (F.col("latest") - F.col("last_bought")).alias("orders_since_bought"),
        "product_lines",
        "user_reorder_ratio",
        "product_reorder_rate",
    )


def build_estimator() -> Pipeline:
    """Build a logistic regression pipeline, log-scaling counts to limit the effect of outliers."""
    return on_expressions(FEATURES, LogisticRegression(regParam=0.001, tol=1e-5))
