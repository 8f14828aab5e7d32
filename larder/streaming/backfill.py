"""Backfill a stream by replaying a stored table, unchanged, in several chunks (waves)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.draws import uniform
from larder.sources import files

WAVES = 3
# Large waves are split into micro-batches of this size, which limits both the rows a single key
# can send to one task and the work lost in a crash.
MAX_BATCH_BYTES = 16 * 1024**3


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def uniform_waves(df: DataFrame) -> Column:
    """Assign rows to waves uniformly, for tables that do not record arrival order."""
    return F.floor(uniform(df.columns, "wave") * WAVES)


def delivery_waves(feed: DataFrame) -> Column:
    """Assign rows to waves by `delivery_no` range, preserving arrival order."""
    first, last = feed.agg(F.min("delivery_no"), F.max("delivery_no")).fillna(0).first()
    return F.floor(
        (F.col("delivery_no").cast("long") - first) * WAVES / (last - first + 1)
    )


def backfill(
    df: DataFrame,
    wave: Column,
    landing: str,
    make_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Deliver `df` to the `landing` folder one wave at a time, restarting the stream after each.

    Waves already delivered by an earlier, interrupted backfill are not delivered again.
    """
    spark = df.sparkSession
    staging = files.staging_path(spark, landing)
    df.withColumn("wave", wave).write.partitionBy("wave").parquet(staging)
    if not files.list_names(spark, staging):
        # Write one empty wave so the stream still runs a batch and creates its tables.
        df.write.parquet(f"{staging}/wave=0")
    files.make_folder(spark, landing)
    for name in files.list_names(spark, staging):
        if not files.exists(spark, f"{landing}/{name}"):
            files.move(spark, f"{staging}/{name}", f"{landing}/{name}")
        reader = spark.readStream.schema(df.schema).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        run_available_now(
            make_writer(reader.parquet(landing, recursiveFileLookup=True))
        )
