"""Readers for the jobs' input tables.

A data directory contains one `<name>.parquet` file or folder per table. A warehouse loaded from CSV
can also be used, in which case its bronze layer supplies the orders, order lines and catalogue.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from larder.functions.csv_fields import file_name
from larder.sizing import session_for_input_size
from larder.sources import files, schemas
from larder.sources.table import Table
from larder.sources.warehouse import BRONZE, Warehouse

LINE_TABLES = {"prior": "order_products_prior", "train": "order_products_train"}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    columns = schemas.INPUT_TABLES[name]
    if bronze_table := _find_bronze_fallback(spark, data_dir, name):
        return (
            bronze_table.read()
            .filter(file_name() == schemas.EXPORTS[name].file_name)
            .select(*columns)
        )
    return spark.read.schema(schemas.to_ddl(columns)).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the `prior` (earlier orders) and `train` (last orders) line tables."""
    prior, train = (read_input(spark, data_dir, name) for name in LINE_TABLES.values())
    return prior.unionByName(train)


def history_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a hash that changes when the order, order line or catalogue files change."""
    return files.fingerprint(
        spark, *_existing_table_paths(spark, data_dir, schemas.EXPORTS)
    )


def session_for_order_lines(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return a session tuned to the size of the order line tables in `data_dir`."""
    paths = _existing_table_paths(spark, data_dir, LINE_TABLES.values())
    return session_for_input_size(
        spark, sum(files.total_bytes(spark, path) for path in paths)
    )


def _existing_table_paths(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> list[str]:
    """Return the data paths of the named tables, skipping any that do not exist."""
    paths = set()
    for name in names:
        bronze_table = _find_bronze_fallback(spark, data_dir, name)
        paths.update(
            bronze_table.folders() if bronze_table else [f"{data_dir}/{name}.parquet"]
        )
    return [path for path in paths if files.exists(spark, path)]


def _find_bronze_fallback(
    spark: SparkSession, data_dir: str, name: str
) -> Table | None:
    """Return the matching bronze table if it exists and the Parquet input does not."""
    export = schemas.EXPORTS.get(name)
    if export is None or files.exists(spark, f"{data_dir}/{name}.parquet"):
        return None
    bronze_table = Warehouse(spark, data_dir).table(BRONZE, export.bronze_table)
    return bronze_table if bronze_table.exists() else None
