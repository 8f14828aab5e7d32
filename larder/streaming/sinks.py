"""Exactly-once micro-batch sinks for warehouse tables.

After a crash, Spark retries the unfinished batch with the same batch number. To stay idempotent,
each write records that number in its commit metadata and is skipped if the table already has it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from larder.operators.key_ranges import near_keys
from larder.sources.table import Table
from larder.workspace import held_in_storage


def is_new_batch(table: Table, batch_no: int) -> bool:
    """Return True if this micro-batch has not been committed to the table yet."""
    return table.last_note("batch_no", default=-1) < batch_no


def read_affected_partitions(
    table: Table, batch: DataFrame, key: str, like: DataFrame
) -> DataFrame:
    """Read the key ranges of `table` that `batch` affects.

    If the table does not exist yet, return an empty DataFrame with the schema of `like`.
    """
    return near_keys(table.read(), batch, key) if table.exists() else like.limit(0)


def for_each_batch(
    stream: DataFrame,
    table: Table,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls `handler` per micro-batch and checkpoints under the table's path.

    Each batch is materialized exactly once beforehand. This commits the stream's state regardless
    of what `handler` reads or skips, and lets the handler use adaptive query execution, which
    stateful streams disable.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with held_in_storage(batch, table.spark) as materialized:
            handler(materialized, batch_no)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.path}/checkpoint")


def upsert_into(
    aggregates: DataFrame, table: Table, keys: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that upserts the aggregate rows updated by each micro-batch into `table`."""

    def upsert_batch(batch: DataFrame, batch_no: int) -> None:
        if is_new_batch(table, batch_no):
            table.upsert(batch, keys, batch_no=batch_no)

    return for_each_batch(aggregates, table, upsert_batch, mode="update")
