"""Schema definitions for the input tables and CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

ORDER_VALUES = {
    "order_id": "bigint",
    "user_id": "bigint",
    "order_number": "int",
    "order_dow": "int",
    "order_hour_of_day": "int",
    "days_since_prior_order": "double",
}
ORDERS = {**ORDER_VALUES, "eval_set": "string"}
ORDER_FEED = {
    "change_id": "bigint",
    "delivery_no": "int",
    "changed_at": "timestamp",
    **ORDER_VALUES,
}
LINES = {
    "order_id": "bigint",
    "product_id": "bigint",
    "add_to_cart_order": "int",
    "reordered": "int",
}
PRODUCTS = {
    "product_id": "bigint",
    "product_name": "string",
    "aisle_id": "bigint",
    "department_id": "bigint",
}
AISLES = {"aisle_id": "bigint", "aisle": "string"}
DEPARTMENTS = {"department_id": "bigint", "department": "string"}
SEGMENT_PLAYBOOK = {
    "rfm_segment": "string",
    "priority": "string",
    "actions": "array<string>",
    "kpis": "array<string>",
}
SCORING_LOG = {
    "model_version": "string",
    "scored_at": "timestamp",
    "user_id": "bigint",
    "product_id": "bigint",
    "label": "double",
    "prediction": "double",
    "probability": "double",
}
CAMPAIGN_SENDS = {
    "send_id": "bigint",
    "user_id": "bigint",
    "campaign": "string",
    "test_group": "string",
    "sent_at": "timestamp",
}
RAW_CSV_LINES = {"source_file": "string", "line_no": "bigint", "line": "string"}

INPUT_TABLES = {
    "grocery_orders": ORDERS,
    "order_products_prior": LINES,
    "order_products_train": LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "segment_playbook": SEGMENT_PLAYBOOK,
    "order_feed": ORDER_FEED,
    "order_feed_lines": {**LINES, "delivery_no": "int"},
    "campaign_sends": CAMPAIGN_SENDS,
    "scoring_log": SCORING_LOG,
    "raw_csv_lines": RAW_CSV_LINES,
}


class ExportSpec(NamedTuple):
    """A CSV export's file name and target bronze table."""

    file_name: str
    bronze_table: str


# Input tables that also arrive as CSV exports.
EXPORTS = {
    "aisles": ExportSpec("aisles.csv", "aisles"),
    "departments": ExportSpec("departments.csv", "departments"),
    "products": ExportSpec("products.csv", "products"),
    "grocery_orders": ExportSpec("orders.csv", "orders"),
    "order_products_prior": ExportSpec("order_products__prior.csv", "order_products"),
    "order_products_train": ExportSpec("order_products__train.csv", "order_products"),
}
CSV_FILES = {export.file_name: INPUT_TABLES[name] for name, export in EXPORTS.items()}
BRONZE_TABLES = {
    table: [
        export.file_name for export in EXPORTS.values() if export.bronze_table == table
    ]
    for _, table in EXPORTS.values()
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
