"""Tests for the customer ML models, evaluated against baselines on holdout data."""

import numpy as np
import pandas as pd
import pytest

from larder.catalog import get_jobs
from larder.ml import collaborative
from larder.ml.clusters import FEATURES
from larder.sources import schemas
from larder.sources.warehouse import ML, Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import (
    area_under_roc,
    assert_same_values,
    assert_binomial_count,
    expected_result,
    create_df,
    sorted_rows,
    run_sql,
    write_inputs,
)

USER_PRODUCT_KEYS = ["user_id", "product_id"]


def with_order_position(orders: pd.DataFrame) -> pd.DataFrame:
    """Add each order's 1-based position in its customer's history (`nth`) and an `is_last` flag."""
    sorted_orders = orders.sort_values(["order_number", "order_id"])
    orders_by_user = sorted_orders.groupby("user_id")
    is_last = orders_by_user.cumcount(ascending=False) == 0
    return sorted_orders.assign(nth=orders_by_user.cumcount() + 1, is_last=is_last)


def held_out(df: pd.DataFrame) -> pd.DataFrame:
    """Return the test rows after asserting a customer-level split with about 20% held out."""
    user_splits = df[["user_id", "split"]].drop_duplicates()
    assert user_splits["user_id"].is_unique
    assert_binomial_count((user_splits["split"] == "test").sum(), len(user_splits), 0.2)
    return df[df["split"] == "test"]


def test_next_basket_model_outperforms_purchase_share_baseline(result, truth):
    predictions = result("next_basket_model")
    examples = truth("point_in_time_training_set")
    assert_same_values(predictions, examples, [*USER_PRODUCT_KEYS, "label"])
    test_df = held_out(predictions).merge(
        examples[[*USER_PRODUCT_KEYS, "pair_order_share"]], on=USER_PRODUCT_KEYS
    )
    baseline_auc = area_under_roc(test_df["label"], test_df["pair_order_share"])
    assert area_under_roc(test_df["label"], test_df["probability"]) > baseline_auc


def test_churn_model_is_within_tolerance_of_mean_gap_baseline(result, truth):
    orders = with_order_position(truth("orders_cleaned"))
    predictions = result("churn_model")
    gaps = orders[~orders["is_last"]].groupby("user_id")["days_since_prior_order"]
    expected = gaps.agg(earlier_orders="size", earlier_avg_gap="mean")
    last_gap = orders[orders["is_last"]].set_index("user_id")["days_since_prior_order"]
    expected = expected.assign(label=(last_gap > 21).astype(float)).reset_index()
    assert_same_values(predictions, expected, list(expected.columns))
    test_df = held_out(predictions)
    baseline_auc = area_under_roc(test_df["label"], test_df["earlier_avg_gap"])
    assert (
        area_under_roc(test_df["label"], test_df["churn_probability"])
        > baseline_auc - 0.02
    )


def test_lifetime_value_model_outperforms_median_baseline(result, truth):
    orders = with_order_position(truth("orders_cleaned"))
    predictions = result("lifetime_value_model")
    item_counts = orders["order_id"].map(
        truth("order_products_enriched")["order_id"].value_counts()
    )
    is_early = orders["nth"] <= 3
    orders = orders.assign(
        early_items=item_counts.where(is_early),
        later_items=item_counts.where(~is_early),
    )
    aggregations = {"early_items": "sum", "later_items": "sum", "nth": "max"}
    expected = orders.groupby("user_id").agg(aggregations)
    expected = expected[expected["nth"] >= 3].reset_index()
    assert_same_values(predictions, expected, ["user_id", "early_items", "later_items"])
    assert predictions["predicted_items"].between(0, 1e12).all()
    test_df = held_out(predictions)
    train_median = predictions.loc[
        predictions["split"] == "train", "later_items"
    ].median()
    mae = (test_df["predicted_items"] - test_df["later_items"]).abs().mean()
    assert mae < (train_median - test_df["later_items"]).abs().mean()


@pytest.mark.parametrize("hot_product", [False, True])
def test_recommendations_are_unpurchased_personalized_and_comparable_to_popularity_baseline(
    spark, data_dir, tmp_path, hot_product
):
    if hot_product:
        tables = {
            name: sorted_rows(run_sql(data_dir, f"FROM {name}"))
            for name in schemas.EXPORTS
        }
        lines = tables["order_products_prior"]
        lines += [(order_id, lines[0][1], 1, 1) for order_id, *_ in lines[::2]]
        data_dir = write_inputs(tmp_path / "inputs", **tables)

    def load_expected(job: str) -> pd.DataFrame:
        return expected_result(data_dir, job).to_pandas()

    recs = get_jobs()["collaborative_recommendations"](
        spark, data_dir, str(tmp_path)
    ).toPandas()
    orders = with_order_position(load_expected("orders_cleaned"))[
        ["order_id", "is_last"]
    ]
    lines = load_expected("order_products_enriched").merge(orders, on="order_id")
    train_df, test_df = (
        lines.loc[lines["is_last"] == flag, USER_PRODUCT_KEYS].drop_duplicates()
        for flag in (0, 1)
    )
    buyer_counts = train_df.groupby("product_id").size()
    popular_ids = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    baseline = {
        user: set(
            [
                product
                for product in popular_ids[: len(purchased) + 10]
                if product not in purchased
            ][:10]
        )
        for user, purchased in train_df.groupby("user_id")["product_id"]
        .agg(set)
        .items()
    }
    recs_by_user = recs.sort_values("rec_rank").groupby("user_id")
    assert recs_by_user["rec_rank"].agg(list).to_dict() == dict.fromkeys(
        baseline, list(range(1, 11))
    )
    assert recs_by_user["score"].is_monotonic_decreasing.all()
    assert (
        recs.merge(train_df, on=USER_PRODUCT_KEYS).empty
        and not recs.duplicated(USER_PRODUCT_KEYS).any()
    )
    is_personalized = [
        products != baseline[user]
        for user, products in recs_by_user["product_id"].agg(set).items()
    ]
    assert np.mean(is_personalized) > 0.5

    hits = len(recs.merge(test_df, on=USER_PRODUCT_KEYS))
    baseline_hits = sum(
        product in baseline.get(user, ()) for user, product in test_df.to_numpy()
    )
    metrics = (
        Warehouse(spark, str(tmp_path))
        .read(ML, "model_metrics")
        .select("metric", "value")
    )
    assert dict(metrics.collect()) == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits >= 0.9 * baseline_hits


def test_recommends_all_unpurchased_products_when_candidates_are_below_limit(spark):
    items_by_user = {
        user: [item for item in range(9) if (user + 2) * item % 5] for user in range(12)
    }
    items_by_user[99] = list(range(9))
    baskets = create_df(
        spark, items_by_user.items(), "user_id bigint, items array<bigint>"
    )
    purchases = collaborative.purchase_counts(baskets)
    popularity = collaborative.rank_by_buyers(purchases)
    recs = collaborative.recommend_new_products(
        purchases,
        collaborative.find_neighbours(baskets, popularity),
        collaborative.recommend_popular_products(purchases, popularity),
    )
    unpurchased = {
        (user, product)
        for user, items in items_by_user.items()
        if items
        for product in set(range(9)) - set(items)
    }
    assert {
        tuple(row) for row in recs.select(*USER_PRODUCT_KEYS).collect()
    } == unpurchased


def recommend_for_one_customer(spark, basket_counts, neighbours):
    purchase_rows = [(1, product, count) for product, count in basket_counts.items()]
    recs = collaborative.recommend_new_products(
        create_df(
            spark, purchase_rows, "user_id bigint, product_id bigint, baskets bigint"
        ),
        create_df(
            spark,
            neighbours,
            "anchor_id bigint, product_id bigint, affinity double, rank int",
        ),
        create_df(
            spark, [(1, 999, 0.5)], "user_id bigint, product_id bigint, reach double"
        ),
    )
    return [(row.product_id, row.score) for row in recs.orderBy("rec_rank").collect()]


def test_scores_weight_every_purchased_product_by_basket_count(spark):
    basket_counts = dict.fromkeys(range(30), 50) | {30: 2}
    actual = recommend_for_one_customer(
        spark, basket_counts, [(0, 100, 0.5, 1), (30, 101, 0.25, 1)]
    )
    assert actual == [(100, 25.0), (101, 0.5), (999, 0.05)]


def test_recommends_lower_ranked_neighbours_when_nearest_are_already_purchased(spark):
    neighbours = [(0, rank, 0.25, rank) for rank in range(1, 31)]
    actual = recommend_for_one_customer(spark, dict.fromkeys(range(30), 2), neighbours)
    assert actual == [(30, 0.5), (999, 0.05)]
    baskets = create_df(
        spark, [(1, list(range(31)))], "user_id bigint, items array<bigint>"
    )
    popularity = collaborative.rank_by_buyers(collaborative.purchase_counts(baskets))
    assert collaborative.find_neighbours(baskets, popularity).count() == 31 * 30


def test_cold_start_recommendations_outperform_popularity_baseline(
    spark, data_dir, truth, tmp_path
):
    recs = get_jobs()["cold_start_recommendations"](
        spark, data_dir, str(tmp_path)
    ).toPandas()
    first_orders = with_order_position(truth("orders_cleaned")).query("nth == 1")[
        ["order_id"]
    ]
    lines = truth("order_products_enriched").merge(first_orders)
    baskets = lines.sort_values(["add_to_cart_order", "product_id"]).groupby("user_id")[
        "product_id"
    ]
    first_product_by_user = recs.groupby("user_id")["first_product_id"].first()
    assert_binomial_count(len(first_product_by_user), baskets.ngroups, 0.2)
    assert (first_product_by_user == baskets.first()[first_product_by_user.index]).all()
    recs_by_user = recs.sort_values("rec_rank").groupby("user_id")
    assert (recs_by_user["product_id"].nunique() == 10).all() and (
        recs_by_user["rec_rank"].max() == 10
    ).all()
    assert recs_by_user["score"].is_monotonic_decreasing.all()
    assert (recs["product_id"] != recs["first_product_id"]).all()

    purchases = lines[USER_PRODUCT_KEYS].drop_duplicates()
    train_buyer_counts = (
        purchases[~purchases["user_id"].isin(first_product_by_user.index)]
        .groupby("product_id")
        .size()
    )
    popular_ids = train_buyer_counts.nlargest(11).index
    items_by_user = baskets.agg(set)
    baseline_hits = sum(
        len(items_by_user[user] & set(popular_ids[popular_ids != first_product][:10]))
        for user, first_product in first_product_by_user.items()
    )
    hits = len(recs.merge(purchases))
    warehouse = Warehouse(spark, str(tmp_path))
    metrics = warehouse.read(ML, "model_metrics").select("metric", "value")
    assert dict(metrics.collect()) == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits > baseline_hits
    assert warehouse.read(ML, "opening_lists").where("anchor_id IS NULL").count() == 10


def test_demand_forecast_is_within_tolerance_of_baseline(result, truth):
    purchases = truth("order_products_enriched")[
        ["order_id", "order_number", *USER_PRODUCT_KEYS]
    ].drop_duplicates()
    baskets = with_order_position(
        purchases.drop(columns="product_id").drop_duplicates()
    )
    baskets["history"] = baskets.groupby("user_id")["nth"].transform("max")
    purchases = purchases.merge(baskets)
    backtest_df = purchases[purchases["history"] > 1]
    forecast = result("product_demand_forecast").set_index("product_id")
    assert set(forecast.index) == set(truth("products_enriched")["product_id"].dropna())
    assert (forecast >= 0).all(axis=None)

    def sum_by_product(values: pd.Series) -> pd.Series:
        return (
            values.groupby(purchases["product_id"])
            .sum()
            .reindex(forecast.index, fill_value=0)
        )

    actual_demand = sum_by_product(backtest_df["is_last"])
    baseline_demand = sum_by_product(
        ~backtest_df["is_last"] / (backtest_df["history"] - 1)
    )
    assert (forecast["actual_demand"] == actual_demand).all()
    np.testing.assert_allclose(forecast["baseline_demand"], baseline_demand)
    total_abs_error = (forecast["backtest_demand"] - actual_demand).abs().sum()
    assert (
        total_abs_error
        <= (baseline_demand - actual_demand).abs().sum() + 0.01 * actual_demand.sum()
    )
    historical_demand = sum_by_product(1 / purchases["history"])
    assert (
        forecast["next_demand"] - historical_demand
    ).abs().sum() <= historical_demand.sum() / 3


@pytest.mark.parametrize(
    ("job", "score"),
    [
        ("next_basket_model", "probability"),
        ("churn_model", "churn_probability"),
        ("lifetime_value_model", "predicted_items"),
        ("collaborative_recommendations", "score"),
    ],
)
def test_holdout_orders_do_not_leak_into_scores(
    spark, awkward_dir, tmp_path, job, score
):
    before = get_jobs()[job](spark, awkward_dir)
    test_users = before.where("split = 'test'") if "split" in before.columns else before
    orders = with_order_position(
        expected_result(awkward_dir, "orders_cleaned").to_pandas()
    )
    orders = orders[orders["user_id"].isin(test_users.toPandas()["user_id"])]
    holdout_order_ids = set(
        orders.loc[orders["is_last"] & (orders["nth"] > 3), "order_id"]
    )
    assert holdout_order_ids

    tables = generate_edge_case_tables()
    for name in ("order_products_prior", "order_products_train"):
        tables[name] += [
            (line[0], 10, 1, 1) for line in tables[name] if line[0] in holdout_order_ids
        ]
    tables["grocery_orders"] = [
        (*order[:5], 25.0, order[6]) if order[0] in holdout_order_ids else order
        for order in tables["grocery_orders"]
    ]
    after = get_jobs()[job](spark, write_inputs(tmp_path, **tables))
    keys = [name for name in USER_PRODUCT_KEYS if name in before.columns]
    matched_df = after.join(before.select("user_id"), "user_id", "left_semi")
    assert_same_values(matched_df.toPandas(), before.toPandas(), [*keys, score])


def test_holdout_baskets_do_not_leak_into_backtest(spark, awkward_dir, tmp_path):
    lines = expected_result(awkward_dir, "order_products_enriched").to_pandas()
    baskets = with_order_position(
        lines[["user_id", "order_number", "order_id"]].drop_duplicates()
    )
    tables = generate_edge_case_tables()
    tables["order_products_train"] += [
        (order_id, 10, 1, 1) for order_id in baskets.query("is_last")["order_id"]
    ]
    input_dirs = awkward_dir, write_inputs(tmp_path, **tables)
    before, after = (
        get_jobs()["product_demand_forecast"](spark, path).toPandas()
        for path in input_dirs
    )
    assert after["actual_demand"].sum() > before["actual_demand"].sum()
    assert_same_values(
        before, after, ["product_id", "baseline_demand", "backtest_demand"]
    )
