"""Campaign response metrics and uplift relative to the control group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.validity import is_valid_order
from larder.operators.features import with_line_totals
from larder.operators.joins import join_dimension, hint_merge_join
from larder.operators.profiling import sum_or_zero
from larder.operators.segments import NO_SEGMENT

CONTROL = "control"
# Maps each uplift column to its metric. Uplift is the difference from the control group.
UPLIFTS = {
    "conversion_uplift": "conversion_rate",
    "items_uplift": "items_per_customer",
    "basket_uplift": "avg_basket_size",
}

_PARTICIPANT_KEY = ["campaign", "user_id"]


def get_participants(sends: DataFrame) -> DataFrame:
    """Return the first null-free send per campaign and customer, with `test_group` and `sent_at`."""
    first_send = F.min(F.struct("sent_at", "send_id", "test_group")).alias("first")
    return (
        sends.dropna()
        .groupBy(*_PARTICIPANT_KEY)
        .agg(first_send)
        .select(*_PARTICIPANT_KEY, "first.*")
    )


def find_new_orders(
    change_feed: DataFrame, exported_orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return change feed orders not in `exported_orders`, with `placed_at` and their `lines` count.

    `placed_at` comes from an order's first valid change and `user_id` from its latest valid change.
    """
    changes_by_order = change_feed.filter(is_valid_order()).groupBy("order_id")
    latest_user_id = F.max_by("user_id", F.struct("changed_at", "change_id")).alias(
        "user_id"
    )
    orders = changes_by_order.agg(
        latest_user_id, F.min("changed_at").alias("placed_at")
    )
    exported_ids = hint_merge_join(exported_orders.select("order_id").distinct())
    return with_line_totals(orders.join(exported_ids, "order_id", "left_anti"), lines)


def aggregate_responses(
    participants: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate participants' orders placed after `sent_at` by campaign, segment and test group."""
    responses = (
        join_dimension(orders, hint_merge_join(participants), "user_id")
        .filter(F.col("sent_at") < F.col("placed_at"))
        .groupBy(*_PARTICIPANT_KEY)
        .agg(F.count("*"), F.sum("lines"), F.count("lines"))
        .toDF(*_PARTICIPANT_KEY, "orders", "items", "baskets")
    )
    customer_count = F.count("*")
    buyer_count = F.count("orders")
    item_count = sum_or_zero("items")
    return (
        participants.join(responses, _PARTICIPANT_KEY, "left")
        .join(customers.select("user_id", "rfm_segment"), "user_id", "left")
        .fillna(NO_SEGMENT, ["rfm_segment"])
        .groupBy("campaign", "rfm_segment", "test_group")
        .agg(
            customer_count.alias("customers"),
            buyer_count.alias("buyers"),
            sum_or_zero("orders").alias("orders"),
            item_count.alias("items"),
            (buyer_count / customer_count).alias("conversion_rate"),
            (item_count / customer_count).alias("items_per_customer"),
            F.try_divide(item_count, F.sum("baskets")).alias("avg_basket_size"),
        )
    )


def with_uplift(group_metrics: DataFrame) -> DataFrame:
    """Add the `UPLIFTS` columns and the pooled two-proportion `z_score` of the conversion uplift.

    They are null for control groups and for groups with no control in their campaign and segment.
    """
    is_control = F.col("test_group") == CONTROL
    segment_window = Window.partitionBy("campaign", "rfm_segment")

    def get_control_value(metric: str) -> Column:
        return F.when(
            ~is_control, F.max(F.when(is_control, F.col(metric))).over(segment_window)
        )

    uplifts = {
        name: F.col(metric) - get_control_value(metric)
        for name, metric in UPLIFTS.items()
    }
    pooled_rate = (F.col("buyers") + get_control_value("buyers")) / (
        F.col("customers") + get_control_value("customers")
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / F.col("customers") + 1 / get_control_value("customers"))
    )
    z_score = F.try_divide(uplifts["conversion_uplift"], F.sqrt(variance))
    return group_metrics.withColumns({**uplifts, "z_score": z_score})
