"""Lifetime value prediction: how many items a customer will buy after their first orders."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.ml.churn import GAP_CEILING_DAYS
from larder.ml.fitting import on_expressions
from larder.operators.features import with_line_totals
from larder.operators.ranking import top_k
from larder.workspace import materialize

EARLY_ORDERS = 3

FEATURES = (
    "log1p(early_items)",
    "log1p(smallest_basket)",
    "early_reorders / (early_items + 1)",
    "early_gap",
    "log1p(early_gap)",
    "empty_orders",
    "double(latest_basket = 0)",
)


def build_lifetime_value_examples(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one example from each customer's first `EARLY_ORDERS` orders, skipping those with fewer.

    `label` is log1p of the number of items bought later. The counts span orders of magnitude, and
    fitting on a log scale estimates their median, which is robust to very large accounts.
    """
    orders = orders.select(
        "order_id", "user_id", "order_number", "days_since_prior_order"
    )
    order_totals = materialize(
        with_line_totals(orders, lines).fillna(0, ["lines", "reorders"])
    )
    early_orders = top_k(
        order_totals, ["order_number", "order_id"], EARLY_ORDERS, "nth", by=["user_id"]
    )
    clipped_gap = F.least(
        F.greatest("days_since_prior_order", F.lit(0.0)), F.lit(GAP_CEILING_DAYS)
    )
    early_features = early_orders.groupBy("user_id").agg(
        F.count("*").alias("early_orders"),
        F.sum("lines").alias("early_items"),
        F.sum("reorders").alias("early_reorders"),
        F.min("lines").alias("smallest_basket"),
        F.max_by("lines", "nth").alias("latest_basket"),
        F.count_if(F.col("lines") == 0).alias("empty_orders"),
        F.avg(F.when(F.col("nth") > 1, clipped_gap)).alias("early_gap"),
    )
    lifetime_totals = order_totals.groupBy("user_id").agg(
        F.sum("lines").alias("all_items")
    )
    later_items = F.col("all_items") - F.col("early_items")
    return (
        early_features.filter(F.col("early_orders") == EARLY_ORDERS)
        .join(lifetime_totals, "user_id")
        .withColumns({"later_items": later_items, "label": F.log1p(later_items)})
        .drop("early_orders", "all_items")
    )


def estimator() -> Pipeline:
    """Build a ridge regression pipeline, which MLlib solves in a single pass over the data."""
    return on_expressions(FEATURES, LinearRegression(regParam=0.001))


def predict_items(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `predicted_items`, the log-scale prediction converted back to an item count."""
    predicted_items = F.expm1(F.greatest("prediction", F.lit(0.0))).alias(
        "predicted_items"
    )
    return model.transform(examples).select(*examples.columns, predicted_items)
