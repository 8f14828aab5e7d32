"""The four silver tables and the job that writes and validates them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import audits, baskets, cleaning, profiling
from larder.operators.joins import broadcast_if_small, union_all
from larder.operators.ranking import top_k
from larder.plans.views import Views
from larder.sources import schemas
from larder.sources.inputs import history_fingerprint
from larder.sources.warehouse import REPORTS, SILVER, Warehouse
from larder.workspace import run_concurrently, releasing_shuffles

SILVER_TABLES = (
    "orders_cleaned",
    "products_enriched",
    "user_order_history",
    "order_products_enriched",
)


def build_silver(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame], fingerprint: str
) -> DataFrame:
    """Write and validate the silver layer, returning row and distinct key counts per table."""
    store_silver(warehouse, bronze, fingerprint)
    return validate_silver(warehouse, bronze)


def store_silver(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame], fingerprint: str
) -> None:
    """Overwrite the silver tables from the five bronze tables identified by `fingerprint`."""

    def write_tables(**tables: DataFrame) -> list[DataFrame]:
        audit_columns = {"silver_processing_time": F.current_timestamp()}
        timestamped = {
            name: df.withColumns(audit_columns) for name, df in tables.items()
        }
        return warehouse.store_all(
            SILVER, timestamped, made_from={"inputs": fingerprint}
        )

    orders, products = write_tables(
        orders_cleaned=cleaning.clean_orders(bronze["orders"].select(*schemas.ORDERS)),
        products_enriched=cleaning.enrich_products(
            bronze["products"], bronze["aisles"], bronze["departments"]
        ),
    )
    products = broadcast_if_small(products)
    write_tables(
        user_order_history=cleaning.summarise_orders(orders),
        order_products_enriched=cleaning.enrich_lines(
            bronze["order_products"], orders, products
        ),
    )


def validate_silver(warehouse: Warehouse, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Report dropped rows and missing names, and reconcile the stored row counts.

    Data quality issues are only reported. A row count mismatch indicates a bad write and raises.
    """
    silver = {name: warehouse.read(SILVER, name) for name in SILVER_TABLES}
    measures = profiling.distinct_id_measures("order", "user", "product")
    gaps = report_missing_names(
        silver["products_enriched"], silver["order_products_enriched"]
    )
    reports = {
        "silver_summary": profiling.summarise_tables(silver, measures),
        "silver_cleaning_funnel": audits.cleaning_funnel(
            bronze["orders"].select(*schemas.ORDERS)
        ),
        "silver_enrichment_gaps": gaps,
    }
    matched_lines = cleaning.catalogued_lines(
        bronze["order_products"], silver["products_enriched"]
    )
    valid_baskets = cleaning.join_aggregates_to_orders(
        baskets.basket_sizes(matched_lines), silver["orders_cleaned"]
    )
    actions = [
        partial(warehouse.store_all, REPORTS, reports),
        bronze["products"].select("product_id").distinct().count,
        valid_baskets.agg(profiling.sum_or_zero("basket_size")).first,
    ]
    (summary, funnel, _), product_count, (line_count,) = run_concurrently(
        warehouse.spark, actions
    )

    table_stats = {row.table_name: row for row in summary.collect()}
    expected_counts = {
        "orders_cleaned": funnel.first().final_rows,
        "products_enriched": product_count,
        "user_order_history": table_stats["orders_cleaned"].distinct_users,
        "order_products_enriched": line_count,
    }
    warehouse.verify(SILVER, expected_counts)
    return summary


def report_missing_names(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Count missing product, aisle and department names in the two enriched tables."""
    tables = {"products_enriched": products, "order_products_enriched": lines}
    return union_all(
        profiling.count_missing_names(df, cleaning.PRODUCT_NAMES).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )


def inputs_as_bronze(views: Views) -> dict[str, DataFrame]:
    """Return the input tables keyed by their corresponding bronze table names."""
    catalogue = {
        name: views.raw(name) for name in ("products", "aisles", "departments")
    }
    return {
        **catalogue,
        "orders": views.raw("grocery_orders"),
        "order_products": views.raw_lines(),
    }


def ensure_silver_layer(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    """Return the warehouse for these inputs, rebuilding its silver tables if missing or stale."""
    views = Views(spark, data_dir)
    fingerprint = history_fingerprint(spark, data_dir)
    warehouse = Warehouse.for_inputs(views.spark, fingerprint, output)
    if warehouse.stale(SILVER, SILVER_TABLES, {"inputs": fingerprint}):
        with releasing_shuffles(views.spark):
            store_silver(warehouse, inputs_as_bronze(views), fingerprint)
    return warehouse


def silver_layer_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the silver layer from the inputs, returning row and distinct key counts per table.

    Writes `orders_cleaned`, `products_enriched`, `user_order_history` and `order_products_enriched`
    with a processing timestamp, and reports the rows dropped at each step and any missing names.
    """
    views = Views(spark, data_dir)
    fingerprint = history_fingerprint(spark, data_dir)
    warehouse = Warehouse.for_inputs(views.spark, fingerprint, output)
    return build_silver(warehouse, inputs_as_bronze(views), fingerprint)


def orders_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, valid orders used by all downstream jobs.

    Deduplication keeps the row that sorts first for each id. That row is valid if it has a
    customer, an order number, a weekday from 0 to 6 and an hour from 0 to 23. A null interval
    since the prior order is filled with 0.
    """
    return Views(spark, data_dir).orders()


def products_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: one row per product with trimmed name, aisle and department."""
    return Views(spark, data_dir).enriched_products()


def order_products_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide fact table: each order line with its customer, timing and product details."""
    return Views(spark, data_dir).enriched_lines()


def user_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, timing, activity level and preferred time of day."""
    return cleaning.summarise_orders(orders_cleaned(spark, data_dir))


def silver_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products in the top 10 departments, and customers by activity level and time of day."""
    behaviour_columns = ["user_activity_level", "ordering_preference"]
    departments = profiling.value_counts(
        products_enriched(spark, data_dir), ["department_name"]
    )
    customers = profiling.value_counts(
        user_order_history(spark, data_dir), behaviour_columns
    )
    return departments.unionByName(customers)


def top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` customers by order count, with their ordering behaviour."""
    sort_keys = [F.desc("total_orders"), "user_id"]
    return top_k(user_order_history(spark, data_dir), sort_keys, k, "user_rank").select(
        "user_rank",
        "user_id",
        "total_orders",
        "avg_days_between_orders",
        "user_activity_level",
        "ordering_preference",
    )
