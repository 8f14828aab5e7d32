"""Table maintenance for the customer-product features: incremental merges and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import changes
from larder.plans.features.gold import (
    FEATURE_TABLES,
    cluster_table,
    user_product_features,
)
from larder.plans.views import Views
from larder.sources.inputs import LINE_TABLES
from larder.sources.table import Table
from larder.sources.warehouse import GOLD, Warehouse

LOOKUP_FILES = 64


def merge_lines(table: Table, lines: DataFrame, batch_id: str) -> None:
    """Upsert features from a batch of cleaned order lines, skipping batches already merged.

    The table stores the running sums for its averages, so earlier lines are never reprocessed.
    """
    merged_batches = [version.notes.get("delivery") for version in table.history()]
    if not merged_batches:
        table.overwrite(
            changes.mergeable_pair_features(lines, batch_id), delivery=batch_id
        )
    elif batch_id not in merged_batches:
        updates = changes.changed_pair_features(table.read(), lines, batch_id)
        table.upsert(updates, ["user_id", "product_id"], delivery=batch_id)


def user_product_features_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write features from prior order lines, merge in the latest orders and report the changes."""
    views = Views(spark, data_dir)
    table = Warehouse.open(views.spark, output).table(GOLD, "user_product_totals")
    for source_table in LINE_TABLES.values():
        merge_lines(table, views.lines(source_table), source_table)
    return changes.describe_pair_merge(table.read(), LINE_TABLES["train"])


def gold_clustered_rewrite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the customer-product features on both ids, and return each pair's file number.

    Lookups by customer or by product can then skip most files. The old files stay readable.
    """
    name = "user_product_features"
    table = Warehouse.open(spark, output).table(GOLD, name)
    if not table.exists():
        table.overwrite(user_product_features(spark, data_dir))
    cluster_table(table, FEATURE_TABLES[name], LOOKUP_FILES)
    file_no = F.split_part("_metadata.file_name", F.lit("-"), F.lit(2)).cast("int")
    return table.read().select(
        "user_id", "product_id", "user_product_order_count", file_no.alias("file_no")
    )
