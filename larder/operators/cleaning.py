"""Cleaning and enrichment of raw orders, order lines and the product catalogue."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.labels import activity_level, daypart
from larder.functions.validity import CLEAN, fill_order_gap, is_valid_order
from larder.operators.joins import join_dimension, hint_merge_join
from larder.operators.ranking import deduplicate_by_key
from larder.sources import schemas

ORDER_TIMING = (
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)
PRODUCT_DETAILS = (
    "product_name",
    "aisle_id",
    "aisle_name",
    "department_id",
    "department_name",
)
PRODUCT_NAMES = ("product_name", "aisle_name", "department_name")


def deduplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Deduplicate orders by id, regardless of validity. Null ids are treated as one key."""
    return deduplicate_by_key(raw_orders, ["order_id"])


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Deduplicate, then drop invalid orders and fill null order gaps. Other columns pass through."""
    valid_orders = deduplicate_orders(raw_orders).filter(is_valid_order())
    return valid_orders.withColumns(
        {"days_since_prior_order": fill_order_gap(), "quality_status": F.lit(CLEAN)}
    )


def distinct_products(raw_products: DataFrame) -> DataFrame:
    """Deduplicate products by id. Null ids are treated as one key."""
    return deduplicate_by_key(raw_products.select(*schemas.PRODUCTS), ["product_id"])


def category_names(lookup_table: DataFrame, category: str) -> DataFrame:
    """Return one name per 'aisle' or 'department' id, taking the minimum if exports conflict."""
    return lookup_table.groupBy(f"{category}_id").agg(
        F.min(category).alias(f"{category}_name")
    )


def enrich_products(
    products: DataFrame, aisles: DataFrame, departments: DataFrame
) -> DataFrame:
    """Build the product dimension. Unmatched aisles and departments get a null name."""
    enriched = distinct_products(products)
    for category, lookup_table in (("aisle", aisles), ("department", departments)):
        enriched = join_dimension(
            enriched,
            category_names(lookup_table, category),
            f"{category}_id",
            how="left",
        )
    trimmed_name = F.trim("product_name").alias("product_name_clean")
    return enriched.select(
        "product_id", "product_name", trimmed_name, *PRODUCT_DETAILS[1:]
    )


def catalogued_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the lines whose product is in the catalogue."""
    return join_dimension(
        lines, products.select("product_id").distinct(), "product_id", how="left_semi"
    )


def join_lines_to_orders(
    lines: DataFrame,
    orders: DataFrame,
    columns: Iterable[str] = ("user_id", *ORDER_TIMING),
) -> DataFrame:
    """Inner join `lines` to `orders` on `order_id`, adding the given order `columns`."""
    return join_dimension(
        lines, hint_merge_join(orders.select("order_id", *columns)), "order_id"
    )


def join_aggregates_to_orders(
    aggregates: DataFrame, orders: DataFrame, columns: Iterable[str] = ()
) -> DataFrame:
    """Like `join_lines_to_orders`, for lines already aggregated to one or a few rows per order.

    Aggregating first is much cheaper wherever a job allows it. An order's lines are contiguous in
    the files and are partially aggregated before the shuffle, which removes key skew, and the join
    can reuse the partitioning of both sides.
    """
    return aggregates.join(
        hint_merge_join(orders.select("order_id", *columns)), "order_id"
    )


def enrich_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Build the wide fact table, keeping duplicates but dropping lines of unknown orders or products."""
    order_details = hint_merge_join(orders.select("order_id", "user_id", *ORDER_TIMING))
    order_lines = join_dimension(
        lines.select(*schemas.LINES), order_details, "order_id", prune=True
    )
    return join_dimension(
        order_lines, products.select("product_id", *PRODUCT_DETAILS), "product_id"
    ).select(
        "order_id",
        "user_id",
        "product_id",
        *PRODUCT_DETAILS,
        "add_to_cart_order",
        "reordered",
        *ORDER_TIMING,
    )


def summarise_orders(orders: DataFrame) -> DataFrame:
    """Summarise orders per customer. The 'first' and 'last' weekdays are the min and max values."""
    summary = orders.groupBy("user_id").agg(
        F.count("*").alias("total_orders"),
        F.max("order_number").alias("max_order_number"),
        F.min("order_dow").alias("first_order_dow"),
        F.max("order_dow").alias("last_order_dow"),
        F.avg("order_hour_of_day").alias("avg_order_hour"),
        F.max("days_since_prior_order").alias("max_days_between_orders"),
        F.avg("days_since_prior_order").alias("avg_days_between_orders"),
    )
    return summary.withColumns(
        {
            "user_activity_level": activity_level(F.col("total_orders")),
            "ordering_preference": daypart(F.col("avg_order_hour")),
        }
    )


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name, as tables cannot have duplicate column names."""
    names = df.columns
    by_position = df.toDF(*[f"_{position}" for position in range(len(names))])
    return by_position.select(
        *[F.col(f"_{names.index(name)}").alias(name) for name in dict.fromkeys(names)]
    )


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise a `ValueError` listing all required columns that are missing from `df`, if any."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")
