"""Streaming jobs that ingest order lines and maintain product and product pair counts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.ratios import min_count_for_fraction
from larder.operators.baskets import item_sets
from larder.operators.cleaning import join_lines_to_orders, catalogued_lines
from larder.operators.features import USER_PRODUCT_KEYS
from larder.operators.joins import hint_merge_join
from larder.operators.key_ranges import near_keys
from larder.operators.pairs import MIN_PAIR_SUPPORT, count_pairs
from larder.operators.rules import PRODUCT_IDS
from larder.plans.ingest.bronze import LINES_TABLE, read_with_lineage
from larder.plans.views import Views
from larder.sources import schemas
from larder.sources.inputs import read_input
from larder.sources.landing import deliver_files, stage_files
from larder.sources.table import Table
from larder.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse
from larder.streaming.backfill import WAVES, backfill, run_available_now, uniform_waves
from larder.streaming.sinks import (
    for_each_batch,
    is_new_batch,
    read_affected_partitions,
)
from larder.workspace import held_in_storage, materialize

LANDED_LINES = "live_order_products"
POPULARITY = "live_product_popularity"
BUYERS = "live_buyers"
BASKETS = "live_baskets"
PAIR_COUNTS = "live_pair_counts"
# Pair counts are appended as deltas, which are compacted once there are more than this many.
MAX_STORED_INCREASES = 32

_SALES_COUNTS = ("total_times_ordered", "times_reordered")

BatchCleaner = Callable[[DataFrame], DataFrame]


def track_landed_lines(landing: str, warehouse: Warehouse) -> DataStreamWriter:
    """Append the records of each new order line file in `landing` to bronze, exactly once."""
    folder = f"{warehouse.root}/{BRONZE}/{LANDED_LINES}"
    lines = read_with_lineage(warehouse.spark, landing, LINES_TABLE, streaming=True)
    writer = lines.writeStream.format("parquet")
    return writer.options(
        path=f"{folder}/data", checkpointLocation=f"{folder}/checkpoint"
    )


def read_landed_lines(warehouse: Warehouse) -> DataFrame:
    """Read all order lines ingested by `track_landed_lines`."""
    columns = {**schemas.LINES, "source_file": "string", "ingestion_time": "timestamp"}
    reader = warehouse.spark.read.schema(schemas.to_ddl(columns))
    return reader.parquet(f"{warehouse.root}/{BRONZE}/{LANDED_LINES}/data")


def make_batch_cleaner(orders: DataFrame, products: DataFrame) -> BatchCleaner:
    """Return a function that filters a batch to known orders and products and adds `user_id`.

    It runs per micro-batch so that adaptive query execution can split skewed order or product keys,
    which a streaming join would not. Orders are materialized sorted by ID, so each batch reads only
    the key ranges it needs.
    """
    orders = materialize(orders.select("order_id", "user_id").sort("order_id"))
    products = materialize(products.select("product_id"))

    def clean(batch: DataFrame) -> DataFrame:
        pruned_orders = near_keys(orders, batch, "order_id")
        return join_lines_to_orders(
            catalogued_lines(batch, products), pruned_orders, ["user_id"]
        )

    return clean


def track_popularity(
    lines: DataFrame, warehouse: Warehouse, clean: BatchCleaner
) -> DataStreamWriter:
    """Maintain order line, reorder and distinct buyer counts per product.

    The buyers table holds user-product pairs sorted by user. It is written after the totals, so a
    retried batch identifies the same new buyers.
    """
    totals = warehouse.table(GOLD, POPULARITY)
    buyers = warehouse.table(SILVER, BUYERS)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        if not is_new_batch(buyers, batch_no):
            return
        sales = (
            clean(batch)
            .groupBy(*USER_PRODUCT_KEYS)
            .agg(F.count("*"), F.sum("reordered"))
        )
        with held_in_storage(
            sales.toDF(*USER_PRODUCT_KEYS, *_SALES_COUNTS), warehouse.spark
        ) as sales:
            existing = read_affected_partitions(buyers, sales, "user_id", like=sales)
            new_buyers = sales.select(*USER_PRODUCT_KEYS).join(
                hint_merge_join(existing), list(USER_PRODUCT_KEYS), "left_anti"
            )
            if is_new_batch(totals, batch_no):
                updated_totals = _increment_product_totals(totals, sales, new_buyers)
                totals.upsert(updated_totals, ["product_id"], batch_no=batch_no)
            buyers.upsert(new_buyers, USER_PRODUCT_KEYS, batch_no=batch_no)

    return for_each_batch(
        lines.select("order_id", "product_id", "reordered"), totals, process_batch
    )


def track_pairs(
    lines: DataFrame, warehouse: Warehouse, clean: BatchCleaner
) -> DataStreamWriter:
    """Maintain the number of baskets that contain each product pair.

    Baskets are persisted so that late-arriving lines are still paired with the rest of their order.
    Each batch counts only the pairs that include a product newly added to its basket.
    """
    baskets = warehouse.table(SILVER, BASKETS)
    counts = warehouse.table(GOLD, PAIR_COUNTS)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        if is_new_batch(baskets, batch_no):
            incoming = item_sets(clean(batch))
            existing = read_affected_partitions(
                baskets, batch, "order_id", like=incoming
            )
            baskets.upsert(
                _get_updated_baskets(existing, incoming),
                ["order_id"],
                batch_no=batch_no,
            )
        if is_new_batch(counts, batch_no):
            updated_baskets = baskets.written()
            new_basket_count = updated_baskets.filter(
                F.col("added") == F.size("items")
            ).count()
            basket_count = counts.last_note("baskets", default=0) + new_basket_count
            deltas = count_pairs(updated_baskets, leading=F.col("added"))
            version = counts.append(deltas, batch_no=batch_no, baskets=basket_count)
            if len(version.folders) > MAX_STORED_INCREASES:
                counts.overwrite(_sum_pair_counts(counts.read()), **version.notes)

    return for_each_batch(lines.select("order_id", "product_id"), counts, process_batch)


def read_frequent_pairs(
    warehouse: Warehouse, min_support: float = MIN_PAIR_SUPPORT
) -> DataFrame:
    """Read the pairs that meet `min_support` as of the last batch committed by `track_pairs`."""
    counts = warehouse.table(GOLD, PAIR_COUNTS)
    version = counts.latest()
    basket_count = version.notes["baskets"]
    return (
        _sum_pair_counts(counts.read(version.number))
        .filter(
            F.col("pair_count") >= min_count_for_fraction(min_support, basket_count)
        )
        .withColumn("support", F.col("pair_count") / basket_count)
        .withColumnsRenamed(PRODUCT_IDS)
    )


def stream_csv_landing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the CSV exports in waves; return each order line, ingested once, with its source file."""
    warehouse = Warehouse.open(spark, output)
    landing = f"{warehouse.root}/inbox/exports"
    staged_files = stage_files(read_input(spark, data_dir, "raw_csv_lines"), landing)
    for wave in range(WAVES):
        deliver_files(spark, staged_files[wave::WAVES], landing)
        run_available_now(track_landed_lines(landing, warehouse))
    return read_landed_lines(warehouse).drop("ingestion_time")


def stream_product_popularity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each product's sales, distinct buyers and reorder rate from streamed order lines."""
    return _backfill_lines(spark, data_dir, output, track_popularity).read(
        GOLD, POPULARITY
    )


def stream_product_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute frequent product pairs from streamed order lines, regardless of arrival order."""
    return read_frequent_pairs(_backfill_lines(spark, data_dir, output, track_pairs))


def _increment_product_totals(
    totals: Table, sales: DataFrame, new_buyers: DataFrame
) -> DataFrame:
    """Return the totals of the products in `sales`, incremented by those sales and new buyers."""
    first_purchases = new_buyers.withColumn("unique_users_ordered", F.lit(1))
    combined = sales.unionByName(first_purchases, allowMissingColumns=True)
    if totals.exists():
        existing = totals.read().join(
            sales.select("product_id").distinct(), "product_id"
        )
        combined = combined.unionByName(existing, allowMissingColumns=True)
    lines_col, reorders_col = _SALES_COUNTS
    sums = [
        F.sum(name).alias(name)
        for name in (lines_col, "unique_users_ordered", reorders_col)
    ]
    reorder_rate = (F.sum(reorders_col) / F.sum(lines_col)).alias(
        "product_reorder_rate"
    )
    return combined.groupBy("product_id").agg(*sums, reorder_rate)


def _get_updated_baskets(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return baskets with new products, which come first in `items` and are counted in `added`."""
    previous = hint_merge_join(
        existing.select("order_id", F.col("items").alias("earlier"))
    )
    old_items = F.coalesce("earlier", F.array())
    new_items = F.array_except("items", old_items)
    return (
        incoming.join(previous, "order_id", "left")
        .select(
            "order_id",
            F.concat(new_items, old_items).alias("items"),
            F.size(new_items).alias("added"),
        )
        .filter(F.col("added") > 0)
    )


def _sum_pair_counts(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("item_a", "item_b").agg(
        F.sum("pair_count").alias("pair_count")
    )


def _backfill_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    track: Callable[..., DataStreamWriter],
) -> Warehouse:
    views = Views(spark, data_dir)
    warehouse = Warehouse.open(views.spark, output)
    lines = views.raw_lines()
    clean = make_batch_cleaner(views.orders(), views.products())
    landing = f"{warehouse.root}/inbox/order_lines"
    backfill(
        lines,
        uniform_waves(lines),
        landing,
        partial(track, warehouse=warehouse, clean=clean),
    )
    return warehouse
