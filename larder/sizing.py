"""Partition tuning that keeps task size bounded as the input grows.

An order line takes about three bytes in Parquet but over a hundred during a sort and aggregation.
Spark sizes input partitions by bytes on disk and uses a fixed number of shuffle partitions, so a
task can receive tens of millions of lines and spill to disk.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import SparkSession

INPUT_BYTES_PER_PARTITION = 4 * 1024**2
SMALL_INPUT_BYTES = 16 * 1024**2

PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Split skewed partitions even when the next step could have reused the join's shuffle.
SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024**2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 1024**2,
}


def session_for_input_size(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session with partition settings tuned for `input_bytes` of narrow rows.

    Returns `spark` if no overrides are needed. Otherwise creates a session with the same context,
    cache and remaining settings, leaving the caller's session unchanged.
    """
    if input_bytes <= SMALL_INPUT_BYTES:
        return spark
    overrides = {
        key: str(max_bytes)
        for key, max_bytes in MAX_TASK_BYTES.items()
        if _parse_bytes(spark.conf.get(key)) > max_bytes
    }
    num_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    initial_partitions = spark.conf.get(PARTITIONS_SETTING, None)
    if num_partitions > int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[PARTITIONS_SETTING] = str(num_partitions)
    if spark.conf.get(SKEW_SETTING) != "true":
        overrides[SKEW_SETTING] = "true"
    if not overrides:
        return spark
    tuned_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - tuned_session.conf.getAll.items():
        tuned_session.conf.set(key, value)
    return tuned_session


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
