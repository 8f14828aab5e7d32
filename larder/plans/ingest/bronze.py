"""Load raw CSV exports into bronze tables with lineage metadata."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.csv_fields import file_name
from larder.functions.validity import ORDER_RANGES
from larder.operators import sampling
from larder.operators.profiling import build_quality_report
from larder.sources.inputs import read_input
from larder.sources.landing import file_inventory, land_files, read_exports
from larder.sources.schemas import BRONZE_TABLES, ORDERS
from larder.sources.warehouse import BRONZE, REPORTS, Warehouse
from larder.workspace import run_concurrently, materialize, create_small_df

LINES_TABLE = "order_products"


def read_with_lineage(
    spark: SparkSession, landing: str, table: str, streaming: bool = False
) -> DataFrame:
    """Read the records for a bronze table with their source file and ingestion timestamp."""
    records = read_exports(spark, landing, BRONZE_TABLES[table], streaming)
    return records.withColumn("ingestion_time", F.current_timestamp())


def load_table(warehouse: Warehouse, landing: str, table: str) -> DataFrame:
    """Overwrite one bronze table with all records from its source files, and read it back."""
    return warehouse.store(
        BRONZE, table, read_with_lineage(warehouse.spark, landing, table)
    )


def load_bronze(warehouse: Warehouse, landing: str, fraction: float = 1.0) -> DataFrame:
    """Overwrite the five bronze tables and return their verified sizes.

    If `fraction` is below 1, order lines are sampled by customer; orders are always loaded in
    full. Data quality issues are reported and never fail the load.
    """
    spark = warehouse.spark
    sources = {name: read_with_lineage(spark, landing, name) for name in BRONZE_TABLES}
    if fraction < 1:
        # The sample and its reports read the lines several times; materialize to parse them once.
        sources[LINES_TABLE] = materialize(sources[LINES_TABLE])
        unsampled = {name: df for name, df in sources.items() if name != LINES_TABLE}
    else:
        unsampled = {
            **sources,
            LINES_TABLE: sampling.with_sampling_metadata(
                sources[LINES_TABLE], fraction
            ),
        }
    count_rows = partial(_count_records, spark, landing, unsampled)
    row_counts, _ = run_concurrently(
        spark, [count_rows, partial(warehouse.store_all, BRONZE, unsampled)]
    )
    warehouse.verify(BRONZE, row_counts)

    orders = warehouse.read(BRONZE, "orders").select(*ORDERS)
    reports = {
        "bronze_order_quality": build_quality_report(orders, "order_id", ORDER_RANGES)
    }
    if fraction < 1:
        full = sampling.OrderHistory(orders, sources[LINES_TABLE])
        row_counts[LINES_TABLE] = full.lines.count()
        sample = store_sample(warehouse, LINES_TABLE, full, fraction)
        reports |= _build_sample_reports(full, sample, fraction)
    warehouse.store_all(REPORTS, reports)
    return _build_load_summary(warehouse, row_counts)


def store_sample(
    warehouse: Warehouse, table: str, full: sampling.OrderHistory, fraction: float
) -> sampling.OrderHistory:
    """Write all lines of sampled customers to a bronze table, and return a sample backed by it."""
    sample = sampling.sample_customers(full, fraction)
    lines_with_metadata = sampling.with_sampling_metadata(sample.lines, fraction)
    return sample._replace(lines=warehouse.store(BRONZE, table, lines_with_metadata))


def land_exports(spark: SparkSession, data_dir: str, table: str | None = None) -> str:
    """Write `raw_csv_lines` as CSV files, optionally for one table, and return their directory."""
    text_lines = read_input(spark, data_dir, "raw_csv_lines")
    if table:
        text_lines = text_lines.filter(file_name().isin(*BRONZE_TABLES[table]))
    return land_files(text_lines)


def bronze_layer_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = sampling.CUSTOMER_FRACTION,
) -> DataFrame:
    """Load all exports into bronze, sampling order lines by customer; return one row per table.

    Data is stored raw so downstream stages can be rerun without the source files. All orders are
    kept, as is every line for the sampled `fraction` of customers, so their histories are complete.
    Order quality and sampling reports are written alongside the tables.
    """
    return load_bronze(
        Warehouse.open(spark, output), land_exports(spark, data_dir), fraction
    )


def bronze_orders_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the order exports into bronze, and return each record with its source file."""
    landing = land_exports(spark, data_dir, "orders")
    return load_table(Warehouse.open(spark, output), landing, "orders").drop(
        "ingestion_time"
    )


def bronze_products_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the catalogue exports into bronze, preserving product names verbatim."""
    landing = land_exports(spark, data_dir, "products")
    return load_table(Warehouse.open(spark, output), landing, "products").drop(
        "ingestion_time"
    )


def _count_records(
    spark: SparkSession, landing: str, tables: Iterable[str]
) -> dict[str, int]:
    """Return record counts per table from the file inventory, which counts lines without parsing.

    An `Observation` on the write would save this pass, but in Spark 4.1 it leaves the session
    unable to score with freshly fitted linear models.
    """
    files_by_table = {table: BRONZE_TABLES[table] for table in tables}
    inventory = file_inventory(spark, landing, sum(files_by_table.values(), []))
    counts = dict(inventory.groupBy(file_name()).sum("records").collect())
    return {
        table: sum(counts.get(name, 0) for name in names)
        for table, names in files_by_table.items()
    }


def _build_sample_reports(
    full: sampling.OrderHistory, sample: sampling.OrderHistory, fraction: float
) -> dict[str, DataFrame]:
    is_sampled = sampling.is_sampled_customer(fraction)
    comparison = materialize(
        sampling.compare_customer_histories(full, sample, is_sampled)
    )
    return {
        "bronze_sample_histories": sampling.check_history_completeness(comparison),
        "bronze_sample_fidelity": sampling.compute_sample_fidelity(
            full, sample, comparison
        ),
    }


def _build_load_summary(
    warehouse: Warehouse, source_counts: dict[str, int]
) -> DataFrame:
    table_stats = [
        {
            "table_name": name,
            "source_rows": row_count,
            "stored_rows": warehouse.stored_rows(BRONZE, name),
            "column_count": len(warehouse.read(BRONZE, name).columns),
        }
        for name, row_count in source_counts.items()
    ]
    schema = (
        "table_name string, source_rows bigint, stored_rows bigint, column_count int"
    )
    return create_small_df(warehouse.spark, table_stats, schema)
