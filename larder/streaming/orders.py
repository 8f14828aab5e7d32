"""Streaming jobs that process the change feed of new and corrected orders."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.validity import fill_order_gap, is_valid_order, quality_status
from larder.operators.changes import newest_valid_changes, winning_changes
from larder.operators.cleaning import summarise_orders
from larder.operators.joins import join_dimension
from larder.operators.key_ranges import near_keys
from larder.sources.inputs import read_input
from larder.sources.schemas import ORDER_VALUES
from larder.sources.warehouse import GOLD, QUARANTINE, SILVER, Warehouse
from larder.streaming.backfill import backfill, delivery_waves
from larder.streaming.repeats import deduplicate_stream
from larder.streaming.sinks import (
    for_each_batch,
    is_new_batch,
    read_affected_partitions,
    upsert_into,
)

CHANGES = "live_order_changes"
HOURLY_VOLUME = "live_hourly_order_volume"
CURRENT_ORDERS = "live_orders"
USER_HISTORY = "live_user_order_history"
ORDERS_BY_CUSTOMER_TABLE = "live_orders_by_customer"


def track_order_changes(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate changes, then append valid ones to silver and invalid ones to quarantine."""
    silver = warehouse.table(SILVER, CHANGES)
    quarantine = warehouse.table(QUARANTINE, CHANGES)

    def route_changes(changes: DataFrame, batch_no: int) -> None:
        valid = changes.filter(is_valid_order()).withColumn(
            "days_since_prior_order", fill_order_gap()
        )
        for table, df in (
            (silver, valid),
            (quarantine, changes.filter(~is_valid_order())),
        ):
            if is_new_batch(table, batch_no):
                table.append(df, batch_no=batch_no)

    status = quality_status().alias("quality_status")
    with_status = feed.select("change_id", "changed_at", *ORDER_VALUES, status)
    return for_each_batch(
        deduplicate_stream(with_status, ["change_id"]), silver, route_changes
    )


def track_hourly_volume(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain counts of changes, invalid changes and distinct customers per `changed_at` hour.

    Structured Streaming has no exact distinct count, so each row is exploded into a change event
    and a customer event. The events are deduplicated within each hour and then counted.
    """
    event_array = F.array(
        F.struct(
            F.lit("change").alias("kind"),
            F.col("change_id").alias("id"),
            (~is_valid_order()).alias("invalid"),
        ),
        F.struct(
            F.lit("user").alias("kind"),
            F.col("user_id").alias("id"),
            F.lit(False).alias("invalid"),
        ),
    )
    events = (
        feed.withColumn("window_start", F.window("changed_at", "1 hour")["start"])
        .select("window_start", F.inline(event_array))
        .filter(F.isnotnull("id"))
    )
    hourly_counts = (
        deduplicate_stream(events, ["window_start", "kind", "id"])
        .groupBy("window_start")
        .agg(
            F.count_if(F.col("kind") == "change").alias("changes"),
            F.count_if("invalid").alias("invalid_changes"),
            F.count_if(F.col("kind") == "user").alias("active_users"),
        )
    )
    return upsert_into(
        hourly_counts, warehouse.table(GOLD, HOURLY_VOLUME), ["window_start"]
    )


def track_user_history(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each order's latest version and refresh the summaries of affected customers.

    A correction can lower a maximum or reassign an order to another customer, which running totals
    cannot retract. Both customers' summaries are therefore recomputed from their current orders.
    Orders are stored both by order and by customer, so each batch reads only the affected ranges.
    """
    orders = warehouse.table(SILVER, CURRENT_ORDERS)
    users = warehouse.table(SILVER, USER_HISTORY)
    user_orders = warehouse.table(SILVER, ORDERS_BY_CUSTOMER_TABLE)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        if is_new_batch(orders, batch_no):
            latest = newest_valid_changes(batch)
            existing = read_affected_partitions(orders, batch, "order_id", like=latest)
            orders.upsert(
                winning_changes(existing, latest), ["order_id"], batch_no=batch_no
            )
        if is_new_batch(user_orders, batch_no):
            owner_ids = F.array_distinct(
                F.array_compact(F.array("user_id", "previous_user_id"))
            )
            changes_by_owner = orders.written().withColumn(
                "owner_id", F.explode(owner_ids)
            )
            user_orders.upsert(
                changes_by_owner, ["owner_id", "order_id"], batch_no=batch_no
            )
        if is_new_batch(users, batch_no):
            user_ids = (
                user_orders.written()
                .select(F.col("owner_id").alias("user_id"))
                .distinct()
            )
            current_orders = user_orders.read().filter(
                F.col("owner_id") == F.col("user_id")
            )
            pruned_orders = near_keys(current_orders, user_orders.written(), "owner_id")
            affected_orders = join_dimension(
                pruned_orders, user_ids, "user_id", how="left_semi"
            )
            summaries = user_ids.join(
                summarise_orders(affected_orders), "user_id", "left"
            )
            users.upsert(summaries, ["user_id"], batch_no=batch_no)

    return for_each_batch(feed, users, process_batch)


def read_user_history(warehouse: Warehouse) -> DataFrame:
    """Read the summaries from `track_user_history`, excluding customers with no orders left."""
    return warehouse.read(SILVER, USER_HISTORY).filter(F.isnotnull("total_orders"))


def stream_orders_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the order feed as a stream and return one row per change, valid or quarantined."""
    warehouse = _backfill_feed(spark, data_dir, output, track_order_changes)
    return warehouse.read(SILVER, CHANGES).unionByName(
        warehouse.read(QUARANTINE, CHANGES)
    )


def stream_hourly_order_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count changes and active customers per hour, updating past windows as late data arrives."""
    return _backfill_feed(spark, data_dir, output, track_hourly_volume).read(
        GOLD, HOURLY_VOLUME
    )


def stream_user_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each customer's order summary from a stream of new and corrected orders."""
    return read_user_history(
        _backfill_feed(spark, data_dir, output, track_user_history)
    )


def _backfill_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    track: Callable[..., DataStreamWriter],
) -> Warehouse:
    warehouse = Warehouse.open(spark, output)
    feed = read_input(spark, data_dir, "order_feed")
    landing = f"{warehouse.root}/inbox/order_feed"
    backfill(feed, delivery_waves(feed), landing, partial(track, warehouse=warehouse))
    return warehouse
