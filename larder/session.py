"""SparkSession builders tuned for this project's jobs.

Jobs also run on externally created sessions; their results do not depend on these settings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most jobs start with the same cleaning steps, so cache the generated code to compile it once.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of each expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Use RocksDB because streaming state retains every key seen and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "12g",
    # Tune GC for throughput, since batch jobs tolerate pauses.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=20 -XX:MetaspaceSize=512m "
        "-XX:ReservedCodeCacheSize=512m "
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.ui.showConsoleProgress": "false",
    # With a single user, sessions can share a class loader and therefore the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Inputs of a few megabytes should still use every core.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """A session for `spark-submit`, which supplies the master and `spark.checkpoint.dir`."""
    return _build_session({**CLUSTER_SETTINGS, **(settings or {})})


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with the given number of cores."""
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _build_session({**LOCAL_SETTINGS, **parallelism, **(settings or {})})


def _build_session(settings: Mapping[str, str]) -> SparkSession:
    builder = SparkSession.builder.appName("larder")
    return builder.config(map={**COMMON_SETTINGS, **settings}).getOrCreate()
