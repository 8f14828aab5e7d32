"""Scratch storage and helpers for jobs that run multiple Spark actions.

Intermediate results are written to the shared folder set by `spark.checkpoint.dir`, so losing an
executor only requires a task retry and never recomputes earlier steps.
"""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources import files
from larder.sources.files import ScratchFolder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8

_LIBRARY_ARCHIVE = "larder-library.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder on storage shared by all executors.

    The checkpoint directory is optional only in local mode, where all tasks run on one machine.
    It then defaults to a local temporary folder that is deleted when the application ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = ScratchFolder(spark, Path(tempfile.gettempdir()).as_uri()).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
        return shared_folder(spark)
    return f"{root.rstrip('/')}/larder-{sc.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output that outlives the application."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a folder inside the shared folder for this application's temporary files."""
    return ScratchFolder(spark, shared_folder(spark))


def materialize(df: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write `df` to shared storage once and return a DataFrame that reads it back.

    Besides truncating lineage, this gives later steps column pruning and the size statistics Spark
    uses to choose broadcast joins. The files are deleted when the application ends.
    """
    return _materialize_in(scratch_folder(df.sparkSession), df, partition_by)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, with at most two checkpoints in storage at a time."""

    def __init__(self) -> None:
        self._latest: ScratchFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete the previous checkpoint, making its DataFrame unreadable."""
        scratch = scratch_folder(df.sparkSession)
        materialized = _materialize_in(scratch, df)
        if self._latest:
            self._latest.remove()
        self._latest = scratch
        return materialized


@contextmanager
def held_in_storage(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize `df`, read it back in the `spark` session, and delete the files on exit."""
    scratch = scratch_folder(spark)
    try:
        df.write.parquet(f"{scratch.path}/rows")
        yield spark.read.schema(df.schema).parquet(f"{scratch.path}/rows")
    finally:
        scratch.remove()


@contextmanager
def holding(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames with `held_in_storage` until the block exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(held_in_storage(df, spark))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each action's shuffle files as soon as the action completes.

    Spark otherwise keeps them until their plan is garbage collected, so a job with several
    materialized steps needs local disk for all of its shuffles instead of just the largest.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors that lack it."""
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        if any(path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        archive_path = f"{scratch_folder(spark).path}/{_LIBRARY_ARCHIVE}"
        files.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(files.full_uri(spark, archive_path))


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that are small in bytes but expensive per row."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of run metrics, that needs no Python worker to scan."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def _materialize_in(
    scratch: ScratchFolder, df: DataFrame, partition_by: Iterable[str] = ()
) -> DataFrame:
    folder = f"{scratch.path}/rows"
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
