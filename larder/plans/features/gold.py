"""The three feature tables and the job that writes and clusters them."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import features, profiling
from larder.operators.baskets import distinct_items
from larder.operators.cleaning import drop_duplicate_columns
from larder.operators.clustering import z_order
from larder.operators.joins import broadcast_if_small
from larder.operators.ranking import top_k
from larder.plans.curation.silver import SILVER_TABLES, ensure_silver_layer
from larder.plans.views import Views
from larder.sources.table import Table
from larder.sources.warehouse import GOLD, REPORTS, SILVER, Warehouse
from larder.workspace import (
    run_concurrently,
    materialize,
    materialize_all,
    releasing_shuffles,
)

# Each feature table is clustered on its lookup columns.
FEATURE_TABLES = {
    "user_features": ("user_id", "rfm_segment"),
    "product_features": ("product_id", "popularity_rank"),
    "user_product_features": ("user_id", "product_id"),
}
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Each file is sorted in memory by a single task, at about 300 bytes per row.
TARGET_FILE_ROWS = 1_000_000
MIN_CLUSTERED_FILES = 8


def build_gold(warehouse: Warehouse) -> DataFrame:
    """Write, cluster and validate the feature tables, returning a size summary per table."""
    store_features(warehouse, FEATURE_TABLES)
    return validate_gold(warehouse)


def store_features(
    warehouse: Warehouse, names: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the named feature tables, recording the source silver versions as lineage.

    Order lines are aggregated per customer-product pair and per order, and both aggregates are
    returned. Every table is clustered on write.
    """
    spark = warehouse.spark
    source_versions = warehouse.versions(SILVER, SILVER_TABLES)
    orders = warehouse.read(SILVER, "orders_cleaned")
    lines = warehouse.read(SILVER, "order_products_enriched")
    catalogue = warehouse.read(SILVER, "products_enriched")
    products = broadcast_if_small(catalogue)
    # Only the product features need the distinct products of each order.
    extra_aggs = [distinct_items()] if "product_features" in names else []
    purchases, baskets = materialize_all(
        features.aggregate_purchases(lines),
        features.aggregate_order_lines(lines, *extra_aggs),
    )

    def build_features_and_keys(name: str) -> tuple[DataFrame, DataFrame]:
        if name == "user_features":
            rfm = features.compute_customer_rfm(orders, baskets)
            return (
                materialize(
                    features.build_customer_features(rfm, purchases, catalogue)
                ),
            ) * 2
        if name == "product_features":
            totals = features.aggregate_product_totals(purchases, baskets)
            return (materialize(features.product_features(totals, products)),) * 2
        return features.build_customer_product_features(purchases, products), purchases

    def write_table(name: str) -> None:
        features_df, keys_df = build_features_and_keys(name)
        file_count = target_file_count(keys_df.count())
        clustered = z_order(
            drop_duplicate_columns(features_df),
            FEATURE_TABLES[name],
            file_count,
            keys_df,
        )
        timestamped = clustered.withColumn(
            "gold_processing_time", F.current_timestamp()
        )
        warehouse.store(GOLD, name, timestamped, made_from=source_versions)

    run_concurrently(spark, [partial(write_table, name) for name in names])
    return purchases, baskets


def target_file_count(row_count: int) -> int:
    """Return the number of output files, and hence sort tasks, for `row_count` rows."""
    return max(MIN_CLUSTERED_FILES, math.ceil(row_count / TARGET_FILE_ROWS))


def validate_gold(warehouse: Warehouse) -> DataFrame:
    """Summarise the stored feature tables, and raise if their row counts do not reconcile."""
    favorites = ("is_favorite_product", F.count_if(F.col("is_favorite_product") == 1))
    measures = {
        **profiling.distinct_id_measures("user", "product"),
        "favorite_rows": favorites,
    }
    gold = {name: warehouse.read(GOLD, name) for name in FEATURE_TABLES}
    summary = warehouse.store(
        REPORTS, "gold_summary", profiling.summarise_tables(gold, measures)
    )
    pair_stats = summary.filter(F.col("table_name") == "user_product_features").first()
    pair_count_df = gold["product_features"].agg(
        profiling.sum_or_zero("unique_users_ordered")
    )
    expected_counts = {
        "user_features": pair_stats.distinct_users,
        "product_features": pair_stats.distinct_products,
        "user_product_features": pair_count_df.first()[0],
    }
    warehouse.verify(GOLD, expected_counts)
    return summary


def cluster_table(
    table: Table, columns: Sequence[str], min_files: int = MIN_CLUSTERED_FILES
) -> None:
    """Compact and Z-order a table into a new version; the previous version stays readable."""
    file_count = max(min_files, math.ceil(table.size_in_bytes() / TARGET_FILE_BYTES))
    clustered = z_order(table.read(), columns, file_count)
    table.overwrite(clustered, operation="CLUSTER", columns=list(columns))


def ensure_gold_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    names: Iterable[str] = FEATURE_TABLES,
) -> Warehouse:
    """Return the warehouse for these inputs, rebuilding the named feature tables if stale."""
    warehouse = ensure_silver_layer(spark, data_dir, output)
    if stale_tables := warehouse.stale(
        GOLD, names, warehouse.versions(SILVER, SILVER_TABLES)
    ):
        with releasing_shuffles(warehouse.spark):
            store_features(warehouse, stale_tables)
    return warehouse


def gold_layer_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the feature tables from the silver layer, returning a size summary per table.

    Writes `user_features`, `product_features` and `user_product_features` for modelling and
    segmentation. Each table is clustered on its lookup columns.
    """
    return build_gold(ensure_silver_layer(spark, data_dir, output))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features: RFM, diversity, reorders, favourite aisle and department, timing."""
    views = Views(spark, data_dir)
    return features.build_customer_features(
        views.rfm(), views.purchases(), views.product_dimension()
    )


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features per product sold: popularity, reach, reorder rate, cart position and rank."""
    views = Views(spark, data_dir)
    totals = features.aggregate_product_totals(views.purchases(), views.baskets())
    return features.product_features(totals, views.enriched_products())


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer-product features: purchase history, rank and favourite flag."""
    views = Views(spark, data_dir)
    purchases = materialize(views.purchases())
    return features.build_customer_product_features(
        purchases, views.enriched_products()
    )


def top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` best-selling products with their reach and reorder rate."""
    views = Views(spark, data_dir)
    sales = features.compute_product_sales(views.purchases())
    best_sellers = top_k(sales, features.popularity_sort_keys(), k, "popularity_rank")
    return best_sellers.join(views.products(), "product_id").select(
        "popularity_rank",
        "product_id",
        "product_name",
        "total_times_ordered",
        "unique_users_ordered",
        "product_reorder_rate",
    )


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the customer-product interaction matrix used to train recommenders."""
    purchases = Views(spark, data_dir).purchases()
    return features.compute_interaction_stats(
        features.with_user_product_features(purchases)
    )
