"""Demand analytics: order timing, retention, customer reach and restock detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.ratios import wide
from larder.operators.baskets import item_sets
from larder.operators.cleaning import join_aggregates_to_orders
from larder.operators.features import mark_last_orders, with_line_totals
from larder.operators.joins import join_dimension
from larder.operators.ranking import with_running_total

MIN_REGULAR_PURCHASES = 3
# Days are summed as integer ticks. Gaps are capped at a limit far above any realistic value.
TICKS_PER_DAY = MAX_GAP_DAYS = 10**15
# 2**12 registers per sketch give a standard error of 1.6%.
SKETCH_BITS = 12
# The relative error of percentile ranks is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def demand_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute line count, order count and reorder rate over a department, weekday and hour cube.

    Each order has one weekday and one hour, so distinct order counts are additive across both. Only
    two grouping sets, with and without department, need order ids; the other six roll up from them.
    """
    weekday = "order_dow"
    hour = "order_hour_of_day"
    department = "department_name"
    order_grouping_sets = [["order_id"], ["order_id", department]]
    per_order = lines.groupingSets(order_grouping_sets, "order_id", department).agg(
        (F.grouping(department) == 0).alias("by_department"),
        F.count("*").alias("lines"),
        F.count_if(F.col("reordered") == 1).alias("reorders"),
    )
    base_keys = ["by_department", department]
    with_order_time = join_aggregates_to_orders(per_order, orders, [weekday, hour])
    base_totals = with_order_time.groupBy(*base_keys, weekday, hour).agg(
        F.sum("lines").alias("lines"),
        F.count("*").alias("orders"),
        F.sum("reorders").alias("reorders"),
    )
    grouping_sets = [
        base_keys + keys for keys in ([], [weekday], [hour], [weekday, hour])
    ]
    totals = base_totals.groupingSets(grouping_sets, *base_keys, weekday, hour).agg(
        (F.grouping(weekday) == 0).alias("by_dow"),
        (F.grouping(hour) == 0).alias("by_hour"),
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
        (F.sum("reorders") / F.sum("lines")).alias("reorder_rate"),
    )
    group_columns = ["by_department", "by_dow", "by_hour", department, weekday, hour]
    return totals.select(*group_columns, "line_count", "order_count", "reorder_rate")


def retention_curve(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute retention (share of orders followed by another) and order stats per order number."""
    retained_count = F.count_if(~F.col("is_last"))
    return (
        with_line_totals(mark_last_orders(orders), lines)
        .groupBy("order_number")
        .agg(
            F.count("*").alias("orders"),
            retained_count.alias("followed_orders"),
            (retained_count / F.count("*")).alias("retention_rate"),
            F.avg("days_since_prior_order").alias("avg_gap_days"),
            F.avg("lines").alias("avg_basket_size"),
            (F.sum("reorders") / F.sum("lines")).alias("reorder_rate"),
        )
    )


def due_for_restock(
    orders: DataFrame, lines: DataFrame, min_purchases: int = MIN_REGULAR_PURCHASES
) -> DataFrame:
    """Return each customer's regularly bought products whose average purchase interval has elapsed.

    Time is the running sum of the gaps between a customer's orders, evaluated as of their latest
    order. Sums and comparisons are exact, so boundary cases do not depend on partitioning.
    """
    clamped_gap = F.least(
        F.greatest("days_since_prior_order", F.lit(0.0)), F.lit(MAX_GAP_DAYS)
    )
    gap_ticks = wide(clamped_gap.cast("decimal(31, 15)") * TICKS_PER_DAY).alias("gap")
    gaps = orders.select("user_id", "order_number", "order_id", gap_ticks)
    timeline = with_running_total(
        gaps, F.col("gap"), "day", ["order_number", "order_id"], by=["user_id"]
    )
    regular_purchases = (
        join_aggregates_to_orders(item_sets(lines), timeline, ["user_id", "day"])
        .withColumn("product_id", F.explode("items"))
        .groupBy("user_id", "product_id")
        .agg(
            F.count("*").alias("purchases"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("purchases") >= min_purchases)
    )
    as_of_times = timeline.groupBy("user_id").agg(F.max("day").alias("today"))
    span = F.col("last_day") - F.col("first_day")
    elapsed = F.col("today") - F.col("last_day")
    interval_count = F.col("purchases") - 1
    is_due = F.coalesce(F.try_multiply(elapsed, interval_count) >= span, F.lit(True))
    due = join_dimension(regular_purchases, as_of_times, "user_id").filter(
        (span > 0) & is_due
    )
    return due.select(
        "user_id",
        "product_id",
        "purchases",
        (span.cast("double") / interval_count / TICKS_PER_DAY).alias(
            "usual_interval_days"
        ),
        (elapsed.cast("double") / TICKS_PER_DAY).alias("days_since_bought"),
    )


def estimate_reach(
    lines: DataFrame, products: DataFrame, bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the number of distinct buyers of each product, aisle and department.

    Lines are scanned once to build one HyperLogLog sketch per product. The sketches are merged for
    aisles and departments, so customer ids are never shuffled.
    """
    sketches = lines.groupBy("product_id").agg(
        F.count("*").alias("lines"), F.hll_sketch_agg("user_id", bits).alias("buyers")
    )
    levels = ["product", "aisle", "department"]
    entities = (
        sketches.join(products, "product_id")
        .select(
            "lines", "buyers", *[F.col(f"{level}_id").alias(level) for level in levels]
        )
        .unpivot(["lines", "buyers"], levels, "level", "entity_id")
        .filter(F.isnotnull("entity_id"))
    )
    return entities.groupBy("level", "entity_id").agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_users"),
    )


def estimate_percentiles(
    customers: DataFrame, metrics: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of several columns in one pass, using mergeable sketches and no sort."""
    quantiles = [pct / 100 for pct in percentiles]
    percentile_exprs = [
        F.percentile_approx(
            F.col(name).cast("double"), quantiles, PERCENTILE_ACCURACY
        ).alias(name)
        for name in metrics
    ]
    estimates = (
        customers.agg(F.count("*").alias("customers"), *percentile_exprs)
        .unpivot("customers", list(metrics), "metric", "values")
        .select(
            "metric", "customers", F.posexplode("values").alias("position", "value")
        )
    )
    pct = F.get(F.lit(list(percentiles)), F.col("position"))
    return estimates.select("metric", pct.alias("pct"), "customers", "value")
