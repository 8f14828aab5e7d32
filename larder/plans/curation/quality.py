"""Data quality reports for the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.validity import ORDER_RANGES
from larder.operators import audits, profiling
from larder.operators.joins import union_all
from larder.plans.curation.silver import report_missing_names
from larder.plans.views import Views
from larder.sources.inputs import LINE_TABLES, read_input
from larder.sources.warehouse import QUARANTINE, Warehouse


def orders_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw orders for nulls, duplicate ids and out-of-range weekdays or hours."""
    orders = read_input(spark, data_dir, "grocery_orders")
    return profiling.build_quality_report(orders, "order_id", ORDER_RANGES)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uniqueness and skew of each join key in the raw tables."""
    views = Views(spark, data_dir)
    tables = {
        "orders": (views.raw("grocery_orders"), [["order_id"], ["user_id"]]),
        "order_products": (
            views.raw_lines(),
            [["order_id"], ["product_id"], ["order_id", "product_id"]],
        ),
        "products": (views.raw("products"), [["product_id"]]),
    }
    return union_all(
        profiling.profile_key(df, key).select(F.lit(name).alias("table_name"), "*")
        for name, (df, join_keys) in tables.items()
        for key in join_keys
    )


def order_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of raw orders dropped by each cleaning step and the share retained."""
    return audits.cleaning_funnel(read_input(spark, data_dir, "grocery_orders"))


def enrichment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products and order lines missing a product, aisle or department name."""
    views = Views(spark, data_dir)
    return report_missing_names(views.enriched_products(), views.enriched_lines())


def dropped_order_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine order lines dropped by enrichment, with the reason, so row counts reconcile."""
    views = Views(spark, data_dir)
    lines = union_all(
        views.raw(table).withColumn("source", F.lit(source))
        for source, table in LINE_TABLES.items()
    )
    dropped = audits.find_dropped_lines(
        lines, views.raw("grocery_orders"), views.raw("products")
    )
    return Warehouse.open(spark, output).store(QUARANTINE, "order_lines", dropped)


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with gaps or duplicates in their order numbers, which distort RFM scores."""
    return audits.find_sequence_errors(Views(spark, data_dir).orders())


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines whose reorder flag (the training label) contradicts the purchase history."""
    return audits.find_invalid_reorder_flags(Views(spark, data_dir).lines())
