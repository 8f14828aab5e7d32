"""Demand forecasting: how many customers' next baskets will contain each product.

Demand is a weighted sum of three signals, each a standalone forecast. The weights are fitted by
holding out one more basket from each customer's history and forecasting that basket.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_dimension, with_totals
from larder.operators.ranking import top_k

# `habit` sums the share of each customer's baskets that contain the product. `latest` counts the
# customers whose latest basket contains it. `market` applies its share of all baskets to every
# customer, which accounts for first purchases.
SIGNALS = ("habit", "latest", "market")
# Number of most recent baskets held out per customer for forecasting, backtesting and training.
FORECAST, BACKTEST, TRAINING = 0, 1, 2
# Strength, in units of demand, of the prior that shrinks the weights towards `habit` alone.
PRIOR_DEMAND = 50.0


def aggregate_demand(baskets: DataFrame) -> DataFrame:
    """Aggregate the inputs to `signals` per `product_id` and holdout size (`hidden`).

    `baskets` has `user_id`, `order_id`, `order_number` and `items`. A customer is included for each
    holdout size that leaves at least one basket. `actual` is the demand in the first held-out one.
    """
    newest_first = [F.desc("order_number"), F.desc("order_id")]
    orders = baskets.drop("items")
    recent_orders = top_k(orders, newest_first, TRAINING + 1, "recency", by=["user_id"])
    ranked_baskets = baskets.join(
        recent_orders.select("order_id", "recency"), "order_id", "left"
    )
    order_counts = orders.groupBy("user_id").agg(F.count("*").alias("history"))
    holdout_size = F.col("hidden")
    recency = F.col("recency")
    is_observed = recency.isNull() | (recency > holdout_size)
    # Append a null product to every basket to compute totals over all customers in the same pass.
    exploded_items = F.explode(F.array_append("items", F.lit(None).cast("long")))
    return (
        join_dimension(ranked_baskets, order_counts, "user_id")
        .withColumn("hidden", F.explode(F.lit([FORECAST, BACKTEST, TRAINING])))
        .filter(F.col("history") > holdout_size)
        .withColumn("product_id", exploded_items)
        .groupBy("hidden", "product_id")
        .agg(
            F.count_if(recency == holdout_size).alias("actual"),
            F.sum(is_observed.cast("int") / (F.col("history") - holdout_size)).alias(
                "habit"
            ),
            F.count_if(recency == holdout_size + 1).alias("latest"),
            F.count_if(is_observed).alias("baskets"),
        )
    )


def signals(tallies: DataFrame, hidden: int) -> DataFrame:
    """Return each sold product's `actual` demand and `SIGNALS` with `hidden` baskets held out."""
    aggregates = tallies.filter(F.col("hidden") == hidden)
    totals = aggregates.filter(F.isnull("product_id")).select(
        (F.col("latest") / F.col("baskets")).alias("customers_per_basket")
    )
    market = (F.col("baskets") * F.col("customers_per_basket")).alias("market")
    products = with_totals(aggregates.filter(F.isnotnull("product_id")), totals)
    return products.select("product_id", "actual", "habit", "latest", market)


def fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit signal weights by weighted least squares, assuming error variance grows with demand."""
    precision = 1 / (1 + F.col("market"))
    weighted_sums = [
        F.sum(precision * F.col(a) * F.col(b))
        for a in SIGNALS
        for b in (*SIGNALS, "actual")
    ]
    moments = np.nan_to_num(
        np.array(examples.agg(*weighted_sums).first(), float)
    ).reshape(len(SIGNALS), -1)
    prior = PRIOR_DEMAND * np.eye(len(SIGNALS))
    weights = np.linalg.solve(moments[:, :-1] + prior, moments[:, -1] + prior[0])
    return dict(zip(SIGNALS, weights.tolist(), strict=True))


def forecast(weights: Mapping[str, float]) -> Column:
    """Forecast demand as the weighted sum of a product's `signals`, floored at zero."""
    return F.greatest(
        sum(F.col(name) * weight for name, weight in weights.items()), F.lit(0.0)
    )
