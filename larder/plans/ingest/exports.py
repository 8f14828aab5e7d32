"""Pre-load validation of the CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.csv_checks import infer_column_types, find_malformed_records
from larder.plans.ingest.bronze import land_exports
from larder.sources import schemas
from larder.sources.inputs import read_input
from larder.sources.landing import file_inventory, read_text_lines
from larder.sources.warehouse import QUARANTINE, REPORTS, Warehouse

MALFORMED_RECORDS_TABLE = "csv_records"


def inspect_exports(warehouse: Warehouse, landing: str) -> list[DataFrame]:
    """Write and return a landing directory's inventory, column types and malformed records."""
    text_lines = read_text_lines(warehouse.spark, landing)
    reports = {
        "landing_inventory": file_inventory(warehouse.spark, landing),
        "landing_column_types": infer_column_types(text_lines),
    }
    malformed = find_malformed_records(text_lines, schemas.CSV_FILES)
    return [
        *warehouse.store_all(REPORTS, reports),
        warehouse.store(QUARANTINE, MALFORMED_RECORDS_TABLE, malformed),
    ]


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exports and list byte and record counts per file, to catch incomplete data early."""
    return file_inventory(spark, land_exports(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from all values, counting non-numeric values that force a string type."""
    return infer_column_types(read_input(spark, data_dir, "raw_csv_lines"))


def csv_malformed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records with the wrong field count or a non-numeric value in a numeric column."""
    malformed = find_malformed_records(
        read_input(spark, data_dir, "raw_csv_lines"), schemas.CSV_FILES
    )
    return Warehouse.open(spark, output).store(
        QUARANTINE, MALFORMED_RECORDS_TABLE, malformed
    )
