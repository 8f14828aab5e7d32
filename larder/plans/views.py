"""Cleaned views over the input tables, for jobs that do not need a persisted warehouse layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions.labels import STANDARD_CUTOFFS, RfmCutoffs
from larder.operators import baskets, cleaning, features
from larder.operators.joins import join_dimension
from larder.operators.sampling import OrderHistory
from larder.sources.inputs import read_input, read_lines, session_for_order_lines
from larder.workspace import materialize


class Views:
    """Views that read only the tables they depend on, using a session tuned to the input size."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = session_for_order_lines(spark, data_dir)
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.data_dir, name)

    def raw_lines(self) -> DataFrame:
        """Return the union of both raw order line tables."""
        return read_lines(self.spark, self.data_dir)

    def raw_history(self) -> OrderHistory:
        """Return the raw orders and order lines."""
        return OrderHistory(self.raw("grocery_orders"), self.raw_lines())

    def orders(self) -> DataFrame:
        """Return the cleaned orders."""
        return cleaning.clean_orders(self.raw("grocery_orders"))

    def products(self) -> DataFrame:
        """Return deduplicated products, without aisle and department names."""
        return cleaning.distinct_products(self.raw("products"))

    def enriched_products(self) -> DataFrame:
        """Return deduplicated products with aisle and department names."""
        return cleaning.enrich_products(
            *map(self.raw, ("products", "aisles", "departments"))
        )

    def product_dimension(self) -> DataFrame:
        """Materialize the enriched products so Spark knows their size when planning large joins."""
        return materialize(self.enriched_products())

    def catalogued_lines(self, table: str | None = None) -> DataFrame:
        """Return lines of catalogued products from one or both line tables, not joined to orders."""
        lines = self.raw(table) if table else self.raw_lines()
        return cleaning.catalogued_lines(lines, self.raw("products"))

    def catalogued_lines_with(self, *product_columns: str) -> DataFrame:
        """Return order lines of catalogued products with the given product columns."""
        products = self.products().select("product_id", *product_columns)
        return join_dimension(self.raw_lines(), products, "product_id")

    def lines(self, table: str | None = None) -> DataFrame:
        """Return cleaned order lines with customer and timing columns but no product details."""
        return cleaning.join_lines_to_orders(
            self.catalogued_lines(table), self.orders()
        )

    def stored_lines(self, *columns: str) -> DataFrame:
        """Materialize the keys and given columns of `lines` for reuse within a job."""
        return materialize(
            self.lines().select("order_id", *features.USER_PRODUCT_KEYS, *columns)
        )

    def enriched_lines(self) -> DataFrame:
        """Return cleaned order lines with all product details."""
        return cleaning.enrich_lines(
            self.raw_lines(), self.orders(), self.product_dimension()
        )

    def baskets(self) -> DataFrame:
        """Return each order's distinct products in the `items` array column."""
        return cleaning.join_aggregates_to_orders(
            baskets.item_sets(self.catalogued_lines()), self.orders()
        )

    def basket_sizes(self) -> DataFrame:
        """Return the line count per order."""
        return cleaning.join_aggregates_to_orders(
            baskets.basket_sizes(self.catalogued_lines()), self.orders()
        )

    def rfm(self, cutoffs: RfmCutoffs = STANDARD_CUTOFFS) -> DataFrame:
        """Return each customer's purchase metrics, RFM scores and segment."""
        order_totals = features.aggregate_order_lines(self.catalogued_lines())
        return features.compute_customer_rfm(self.orders(), order_totals, cutoffs)

    def purchases(self) -> DataFrame:
        """Aggregate purchases by customer and product."""
        return features.aggregate_purchases(self.lines())
