"""Tests for long-running streaming queries and incremental micro-batch processing."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from larder.operators.key_ranges import near_keys
from larder.sources import schemas
from larder.sources.warehouse import GOLD, Warehouse
from larder.streaming import backfill, lines, orders, sinks
from tests.helpers import create_df, sorted_rows, rows_scanned

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def change(
    change_id: int,
    hours_after_noon: int,
    order_id: int,
    user_id: int,
    order_number: int,
):
    """Build a valid change record for the order feed."""
    changed_at = NOON + timedelta(hours=hours_after_noon)
    return change_id, 1, changed_at, order_id, user_id, order_number, 0, 9, None


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def start(spark, warehouse, tmp_path):
    """Yield a function that starts a streaming query on the order feed.

    That function returns a callable that appends rows and blocks until they are processed.
    """
    source_dir, queries = tmp_path / "inbox", []
    source_dir.mkdir()

    def append_and_process(*rows):
        create_df(spark, rows, schemas.ORDER_FEED).write.mode("append").parquet(
            str(source_dir)
        )
        queries[0].processAllAvailable()

    def start_query(build_writer):
        feed = spark.readStream.schema(schemas.to_ddl(schemas.ORDER_FEED)).parquet(
            str(source_dir)
        )
        queries.append(build_writer(feed, warehouse).start())
        return append_and_process

    yield start_query
    for query in queries:
        query.stop()


def test_order_update_retracts_previous_version_from_aggregates(start, warehouse):
    def read_summaries():
        history = orders.read_user_history(warehouse)
        return sorted_rows(
            history.select("user_id", "total_orders", "max_order_number")
        )

    append_and_process = start(orders.track_user_history)
    append_and_process(
        change(1, 0, 10, 7, 1), change(2, 0, 11, 7, 9), change(3, 0, 12, 8, 1)
    )
    assert read_summaries() == [(7, 2, 9), (8, 1, 1)]
    append_and_process(change(4, 2, 11, 7, 2), change(5, 2, 12, 7, 3))
    assert read_summaries() == [(7, 3, 3)]
    append_and_process(change(6, 1, 12, 8, 5), change(2, 0, 11, 7, 9))
    assert read_summaries() == [(7, 3, 3)]


def test_late_event_updates_hourly_volume_exactly_once(start, warehouse):
    append_and_process = start(orders.track_hourly_volume)
    append_and_process(change(1, 0, 10, 7, 1), change(2, 24 * 365, 11, 7, 2))
    append_and_process(change(1, 0, 10, 7, 1), *[change(3, 0, 12, 7, 3)] * 25_000)
    hourly_volume = sorted_rows(warehouse.read(GOLD, orders.HOURLY_VOLUME))
    assert hourly_volume == [(NOON, 2, 0, 1), (NOON + timedelta(days=365), 1, 0, 1)]


@pytest.mark.parametrize("track", [lines.track_popularity, lines.track_pairs, None])
def test_small_batch_scans_only_affected_key_ranges(
    spark, warehouse, tmp_path, configure, monkeypatch, track
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "10"}
    )
    row_count = 6000
    source_dir = str(tmp_path / "inbox")
    scans = []
    feed = create_df(
        spark,
        [change(n, 0, n, n // 3, n % 3) for n in range(row_count)],
        schemas.ORDER_FEED,
    )
    input_df = feed.withColumns(
        {"product_id": F.col("order_id") % 3, "reordered": F.lit(1)}
    )
    clean_batch = lines.make_batch_cleaner(feed, spark.range(3).toDF("product_id"))

    def append_and_process(batch_df):
        batch_df.write.mode("append").parquet(source_dir)
        stream = spark.readStream.schema(input_df.schema).parquet(source_dir)
        writer = track(stream, warehouse, clean_batch) if track else None
        backfill.run_available_now(
            writer or orders.track_user_history(stream, warehouse)
        )

    def spy_near_keys(*args):
        scans.append(near_keys(*args))
        return scans[-1]

    append_and_process(input_df)
    for module in (lines, orders, sinks):
        monkeypatch.setattr(module, "near_keys", spy_near_keys)
    append_and_process(
        input_df.where("order_id IN (5, 5990)").withColumn(
            "change_id", F.col("change_id") + row_count
        )
    )
    assert len(scans) == 2 and all(
        0 < rows_scanned(scan) < row_count / 3 for scan in scans
    )


def test_batch_cleaner_splits_skewed_order_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    order_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("order_id")
    )
    product_id = F.lit(1).alias("product_id")
    batch_df = spark.range(60_000, numPartitions=12).select(
        order_id, product_id, F.rand(1)
    )
    orders_df = spark.range(5000).select(
        F.col("id").alias("order_id"), F.col("id").alias("user_id")
    )
    cleaned_df = lines.make_batch_cleaner(orders_df, spark.range(2).toDF("product_id"))(
        batch_df
    )
    partition_ids = (
        cleaned_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
    )
    assert len(partition_ids) == 60_000 and partition_ids.value_counts().max() < 6000
