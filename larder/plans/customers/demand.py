"""Weekly demand patterns, customer retention, reach and restock reminders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.cleaning import category_names
from larder.operators.demand import (
    demand_totals,
    due_for_restock,
    estimate_reach,
    retention_curve,
)
from larder.operators.joins import join_dimension
from larder.plans.views import Views


def demand_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, orders and reorder rate by department, weekday and hour, with subtotals."""
    views = Views(spark, data_dir)
    departments = category_names(views.raw("departments"), "department")
    lines = join_dimension(
        views.catalogued_lines_with("department_id"),
        departments,
        "department_id",
        how="left",
    )
    return demand_totals(views.orders(), lines)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention curve by order number, with basket metrics for retained customers."""
    views = Views(spark, data_dir)
    return retention_curve(views.orders(), views.catalogued_lines())


def restock_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularly purchased products that each customer is due to reorder.

    A product qualifies if the customer bought it in at least three orders. It is due once the time
    since the last purchase reaches their usual repurchase interval.
    """
    views = Views(spark, data_dir)
    return due_for_restock(views.orders(), views.catalogued_lines())


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per product, aisle and department in a single pass."""
    views = Views(spark, data_dir)
    return estimate_reach(views.lines(), views.products())
