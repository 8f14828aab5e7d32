"""Data quality audits of the rows removed by cleaning and the anomalies that remain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import validity
from larder.functions.labels import first_match
from larder.functions.ratios import percent
from larder.operators.cleaning import deduplicate_orders
from larder.operators.joins import join_dimension, hint_merge_join, with_totals


def cleaning_funnel(raw_orders: DataFrame) -> DataFrame:
    """Return one row counting the raw orders removed by each cleaning step and those retained."""
    status = F.col("status")
    order_statuses = deduplicate_orders(raw_orders).select(
        validity.quality_status().alias("status")
    )
    status_counts = order_statuses.agg(
        F.count("*").alias("distinct_rows"),
        F.count_if(status == validity.MISSING_ID).alias("null_ids_removed"),
        F.count_if(status == validity.OUT_OF_RANGE).alias("bad_range_removed"),
        F.count_if(status == validity.CLEAN).alias("final_rows"),
    )
    return with_totals(
        status_counts, raw_orders.agg(F.count("*").alias("initial_rows"))
    ).select(
        "initial_rows",
        (F.col("initial_rows") - F.col("distinct_rows")).alias("duplicates_removed"),
        "null_ids_removed",
        "bad_range_removed",
        "final_rows",
        percent("final_rows", "initial_rows").alias("clean_rate_pct"),
    )


def find_dropped_lines(
    lines: DataFrame, raw_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the lines dropped during enrichment, each with the first reason that applies."""
    orders = deduplicate_orders(raw_orders).select(
        "order_id", validity.is_valid_order().alias("_order_is_valid")
    )
    catalogue = (
        products.select("product_id").distinct().withColumn("_catalogued", F.lit(True))
    )
    joined = join_dimension(lines, hint_merge_join(orders), "order_id", how="left")
    joined = join_dimension(joined, catalogue, "product_id", how="left")
    reason = first_match(
        [
            (F.isnull("order_id") | F.isnull("product_id"), "NULL_ID"),
            (F.isnull("_order_is_valid"), "UNKNOWN_ORDER"),
            (~F.col("_order_is_valid"), "REJECTED_ORDER"),
            (F.isnull("_catalogued"), "UNKNOWN_PRODUCT"),
        ]
    )
    return joined.select(*lines.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def find_sequence_errors(orders: DataFrame) -> DataFrame:
    """Return the customers with missing or duplicate order numbers.

    The first missing number is either 1 or follows an existing number. Each order emits both
    candidates along with its own number, so aggregation finds it without sorting order histories.
    """
    order_number = F.col("order_number").cast("long")
    candidates = orders.select(
        "user_id",
        F.posexplode(F.array(order_number, order_number + 1, F.lit(1))).alias(
            "role", "number"
        ),
    )
    number_counts = candidates.groupBy("user_id", "number").agg(
        F.count_if(F.col("role") == 0).alias("orders")
    )
    number = F.col("number")
    is_used = F.col("orders") > 0
    user_stats = number_counts.groupBy("user_id").agg(
        F.sum("orders").alias("total_orders"),
        F.max(F.when(is_used, number)).alias("highest"),
        F.count_if(is_used).alias("distinct_numbers"),
        F.count_if(is_used & (number >= 1)).alias("positive_numbers"),
        F.min(F.when(~is_used & (number >= 1), number)).alias("first_unused"),
    )
    missing_count = F.greatest(F.col("highest"), F.lit(0)) - F.col("positive_numbers")
    duplicate_count = F.col("total_orders") - F.col("distinct_numbers")
    return user_stats.filter((missing_count > 0) | (duplicate_count > 0)).select(
        "user_id",
        "total_orders",
        F.col("highest").cast("int").alias("max_order_number"),
        missing_count.alias("missing_numbers"),
        F.when(missing_count > 0, F.col("first_unused"))
        .cast("int")
        .alias("first_missing_number"),
        duplicate_count.alias("repeated_numbers"),
    )


def find_invalid_reorder_flags(lines: DataFrame) -> DataFrame:
    """Return the lines whose `reordered` flag is null or contradicts the customer's history."""
    first_purchases = lines.groupBy("user_id", "product_id").agg(
        F.min("order_number").alias("_first_number")
    )
    expected_flag = (F.col("order_number") > F.col("_first_number")).cast("int")
    line_flags = lines.select(
        "order_id", "user_id", "product_id", "order_number", "reordered"
    )
    return (
        join_dimension(
            line_flags, hint_merge_join(first_purchases), "user_id", "product_id"
        )
        .filter(~F.col("reordered").eqNullSafe(expected_flag))
        .select(*line_flags.columns, expected_flag.alias("expected_reordered"))
    )
