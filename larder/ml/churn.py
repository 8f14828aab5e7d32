"""Churn prediction: whether a customer's next order comes after a gap of over three weeks."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.ml.fitting import on_expressions
from larder.operators.features import mark_last_orders, order_sort_key

# Matches the order gap threshold for the at-risk segments.
CHURN_GAP_DAYS = 21
# The source caps most gaps at this value. Features clip the rest so that outliers do not dominate.
GAP_CEILING_DAYS = 30.0

FEATURES = (
    "coalesce(usual_gap, 0)",
    "coalesce(usual_gap, 0) / earlier_orders",
    "coalesce(latest_gap, 0)",
    "coalesce(long_gap_share, 0)",
    "double(usual_gap IS NULL)",
    "1 / earlier_orders",
    "ln(earlier_orders)",
)


def build_churn_examples(orders: DataFrame) -> DataFrame:
    """Build one example per customer with at least two orders.

    Features come from prior order gaps. The label is whether the last gap exceeds `CHURN_GAP_DAYS`.
    """
    gap = F.col("days_since_prior_order")
    is_prior = ~F.col("is_last")
    # Exclude the first order, whose gap is an imputed zero.
    has_observed_gap = is_prior & (F.col("order_number") > 1)
    clipped_gap = F.when(
        has_observed_gap, F.least(F.greatest(gap, F.lit(0.0)), F.lit(GAP_CEILING_DAYS))
    )
    is_long_gap = (gap > CHURN_GAP_DAYS).cast("double")
    return (
        mark_last_orders(orders)
        .groupBy("user_id")
        .agg(
            F.count_if(is_prior).alias("earlier_orders"),
            F.avg(F.when(is_prior, gap)).alias("earlier_avg_gap"),
            F.max(F.when(~is_prior, is_long_gap)).alias("label"),
            F.avg(clipped_gap).alias("usual_gap"),
            F.max_by(clipped_gap, F.when(has_observed_gap, order_sort_key())).alias(
                "latest_gap"
            ),
            F.avg(F.when(has_observed_gap, is_long_gap)).alias("long_gap_share"),
        )
        .filter(F.col("earlier_orders") > 0)
    )


def build_estimator() -> Pipeline:
    """Build a logistic regression pipeline on the count and gaps of prior orders."""
    return on_expressions(FEATURES, LogisticRegression(regParam=0.01, tol=1e-5))
