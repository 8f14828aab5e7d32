"""Recommendation and demand forecasting models, evaluated on held-out orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.draws import TEST, assign_split
from larder.ml import cold_start, collaborative, demand_forecast, next_basket
from larder.ml.fitting import classify, fit_on_train
from larder.operators.baskets import item_sets
from larder.operators.cleaning import join_aggregates_to_orders
from larder.operators.features import USER_PRODUCT_KEYS, mark_last_orders
from larder.plans.models.tracking import record_classifier_metrics, record_metrics
from larder.plans.views import Views
from larder.sources.schemas import to_ddl
from larder.sources.warehouse import GOLD, ML, Warehouse
from larder.workspace import materialize, create_small_df


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leakage-free examples from prior orders, labelled by reorders in the last order."""
    views = Views(spark, data_dir)
    return next_basket.build_point_in_time_examples(
        views.orders(), views.catalogued_lines()
    )


def next_basket_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict which products each customer reorders next, testing on 20% of customers."""
    warehouse = Warehouse.open(spark, output)
    examples = point_in_time_training_set(spark, data_dir)
    examples = materialize(examples.withColumn("split", assign_split(["user_id"])))
    model = fit_on_train(next_basket.build_estimator(), examples, USER_PRODUCT_KEYS)
    scored = classify(model, examples)
    record_classifier_metrics(
        warehouse, "next_basket", warehouse.save_model("next_basket", model), scored
    )
    return scored.select(*USER_PRODUCT_KEYS, "label", "split", "probability")


def collaborative_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten products each customer has not bought, using collaborative filtering.

    Each customer's last order is held out. Recommendations found in that order are recorded as
    hits, alongside the hits of a popularity baseline. The model is stored in
    `ml.product_neighbours` and `ml.product_reach`.
    """
    views = Views(spark, data_dir)
    warehouse = Warehouse.open(views.spark, output)
    baskets = _get_baskets_for_orders(
        views, mark_last_orders(views.orders()), "is_last"
    )
    train_baskets = baskets.filter(~F.col("is_last"))
    purchases = materialize(collaborative.purchase_counts(train_baskets))
    reach = warehouse.store(
        ML, "product_reach", collaborative.rank_by_buyers(purchases)
    )
    model_table = "product_neighbours"
    neighbours = warehouse.store(
        ML, model_table, collaborative.find_neighbours(train_baskets, reach)
    )
    popular = materialize(collaborative.recommend_popular_products(purchases, reach))
    recommendations = collaborative.recommend_new_products(
        purchases, neighbours, popular
    )
    result = warehouse.store(GOLD, "new_product_recommendations", recommendations)
    _record_hit_metrics(
        warehouse,
        "collaborative",
        model_table,
        baskets.filter("is_last"),
        result,
        popular,
    )
    return result


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten products to each new customer, based on the first product in their cart.

    20% of customers are held out to simulate new customers, and the model is trained on the other
    customers' baskets. It is stored in `ml.opening_lists`, where a null anchor represents an empty
    cart. Hits in the held-out first orders are recorded alongside those of a baseline that
    recommends the most popular first-order products.
    """
    views = Views(spark, data_dir)
    warehouse = Warehouse.open(spark, output)
    is_test_user = assign_split(["user_id"]) == TEST
    orders = materialize(views.orders().select("order_id", "user_id", "order_number"))
    train_baskets = _get_baskets_for_orders(views, orders.filter(~is_test_user))
    first_carts = materialize(cold_start.first_carts(orders, views.catalogued_lines()))

    empty_cart = create_small_df(spark, [{"anchor_id": None}], "anchor_id bigint")
    anchors = empty_cart.union(views.raw("products").select("product_id"))
    shares = materialize(cold_start.basket_shares(train_baskets))
    anchor_lists = cold_start.opening_lists(anchors, shares, train_baskets)
    model_table = "opening_lists"
    test_carts = first_carts.filter(is_test_user)
    recommendations = cold_start.recommend(
        test_carts, warehouse.store(ML, model_table, anchor_lists)
    ).select("user_id", "rec_rank", "first_product_id", "product_id", "score")
    result = warehouse.store(GOLD, "newcomer_recommendations", recommendations)

    baseline_shares = materialize(
        cold_start.basket_shares(first_carts.filter(~is_test_user))
    )
    baseline = cold_start.recommend(
        test_carts, cold_start.opening_lists(anchors, baseline_shares)
    )
    _record_hit_metrics(
        warehouse, "cold_start", model_table, test_carts, result, baseline
    )
    return result


def product_demand_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast how many customers' next orders will contain each product, for stock planning.

    `next_demand` is the forecast. The backtest holds out the last basket of each customer with at
    least two: `actual_demand` is the demand in those baskets, `backtest_demand` is its forecast,
    and `baseline_demand` assumes unchanged purchase habits. Both errors are recorded in
    `ml.model_metrics`, and the model is stored in `ml.demand_weights`.
    """
    views = Views(spark, data_dir)
    warehouse = Warehouse.open(spark, output)
    baskets = _get_baskets_for_orders(views, views.orders(), "order_number")
    get_signals = partial(
        demand_forecast.signals, materialize(demand_forecast.aggregate_demand(baskets))
    )
    weights = demand_forecast.fit_weights(get_signals(demand_forecast.TRAINING))
    weights_table = warehouse.table(ML, "demand_weights")
    weights_table.overwrite(
        create_small_df(spark, [weights], to_ddl(dict.fromkeys(weights, "double")))
    )

    prediction = demand_forecast.forecast(weights)
    backtest = get_signals(demand_forecast.BACKTEST).select(
        "product_id", "actual", "habit", prediction
    )
    backtest = backtest.toDF(
        "product_id", "actual_demand", "baseline_demand", "backtest_demand"
    )
    next_demand = get_signals(demand_forecast.FORECAST).select(
        "product_id", prediction.alias("next_demand")
    )
    catalogue = views.raw("products").select("product_id").dropna().distinct()
    forecasts = catalogue.join(backtest, "product_id", "left").join(
        next_demand, "product_id", "left"
    )
    result = warehouse.store(GOLD, "demand_forecast", forecasts.fillna(0))

    error_exprs = [
        F.sum(F.abs(F.col(f"{name}_demand") - F.col("actual_demand"))).alias(
            f"{name}_error"
        )
        for name in ("backtest", "baseline")
    ]
    record_metrics(
        warehouse, "demand_forecast", weights_table.path, result.agg(*error_exprs)
    )
    return result


def _get_baskets_for_orders(
    views: Views, orders: DataFrame, *columns: str
) -> DataFrame:
    """Materialize the baskets of `orders`, with `user_id` and the given order columns."""
    order_items = item_sets(views.catalogued_lines())
    return materialize(
        join_aggregates_to_orders(order_items, orders, ["user_id", *columns])
    )


def _record_hit_metrics(
    warehouse: Warehouse,
    model_name: str,
    model_table: str,
    test_baskets: DataFrame,
    recommendations: DataFrame,
    baseline: DataFrame,
) -> None:
    """Record how many model and baseline recommendations appear in the held-out baskets."""
    purchases = test_baskets.select("user_id", F.explode("items").alias("product_id"))
    hit_counts = [
        df.join(purchases, list(USER_PRODUCT_KEYS), "left_semi").agg(
            F.count("*").alias(metric)
        )
        for metric, df in {"hits": recommendations, "baseline_hits": baseline}.items()
    ]
    record_metrics(
        warehouse, model_name, warehouse.table(ML, model_table).path, *hit_counts
    )
