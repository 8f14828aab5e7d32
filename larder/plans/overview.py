"""Warehouse summaries: table sizes and version history."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import union_all
from larder.operators.profiling import summarise_tables
from larder.sources.table import Table
from larder.sources.warehouse import LAYERS, Warehouse
from larder.workspace import create_small_df


def table_sizes(
    warehouse: Warehouse, tables_by_layer: dict[str, list[str]]
) -> DataFrame:
    """Read the given tables and return their row and column counts."""
    return union_all(
        summarise_tables({name: warehouse.read(layer, name) for name in names}).select(
            F.lit(layer).alias("layer"), "*"
        )
        for layer, names in tables_by_layer.items()
    )


def summarise_layers(warehouse: Warehouse) -> DataFrame:
    """Return row and column counts for every warehouse table, plus a 'TOTAL' row per layer."""
    tables_by_layer = {
        layer: names for layer in LAYERS if (names := warehouse.table_names(layer))
    }
    if not tables_by_layer:
        raise LookupError(f"No table has been written at {warehouse.root}")
    return (
        table_sizes(warehouse, tables_by_layer)
        .withColumn("table_name", F.explode(F.array("table_name", F.lit("TOTAL"))))
        .groupBy("layer", "table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("column_count").alias("column_count"),
        )
        .orderBy("layer", "table_name")
    )


def list_versions(table: Table) -> DataFrame:
    """List a table's versions with their write time, operation and metrics."""
    schema = (
        "number int, written_at string, operation string, metrics map<string, bigint>"
    )
    return create_small_df(table.spark, map(asdict, table.history()), schema)
