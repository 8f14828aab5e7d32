"""Full refresh pipeline: build all tables and both reorder models from a CSV landing folder."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.ml.reorder import VARIANTS
from larder.plans.baskets.associations import BASKET_TABLES, mine_baskets
from larder.plans.curation.silver import SILVER_TABLES, build_silver
from larder.plans.customers.segmentation import MARKETING_TABLE, export_segments
from larder.plans.features.gold import FEATURE_TABLES, build_gold
from larder.plans.ingest.bronze import load_bronze
from larder.plans.models.reorder_training import train_models
from larder.plans.overview import table_sizes
from larder.sizing import session_for_input_size
from larder.sources import files
from larder.sources.inputs import history_fingerprint, read_input
from larder.sources.journal import Journal
from larder.sources.landing import check_landing, land_files
from larder.sources.schemas import BRONZE_TABLES
from larder.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

log = logging.getLogger(__name__)

# Approximate CSV-to-Parquet size ratio for order lines.
CSV_BYTES_PER_STORED_BYTE = 5
LISTED_TABLES = {
    BRONZE: [*BRONZE_TABLES],
    SILVER: [*SILVER_TABLES],
    GOLD: [*FEATURE_TABLES, MARKETING_TABLE, *BASKET_TABLES],
}


def refresh(
    spark: SparkSession,
    landing: str,
    output: str,
    fraction: float = 1.0,
    model_fraction: float = 1.0,
) -> DataFrame:
    """Refresh the warehouse at `output` from `landing` and return the row count per table.

    `fraction` is the fraction of customers whose order lines are loaded. `model_fraction` is the
    fraction of those lines used to train and test the reorder models.

    Stages exchange data through warehouse tables, and each is marked complete after its last write.
    A rerun with the same files and fractions skips completed stages; if either has changed, it
    restarts from the first stage.
    """
    check_landing(spark, landing)
    estimated_parquet_bytes = (
        files.total_bytes(spark, landing) // CSV_BYTES_PER_STORED_BYTE
    )
    warehouse = Warehouse(
        session_for_input_size(spark, estimated_parquet_bytes), output
    )
    journal = Journal(spark, f"{output}/refresh_progress")
    inputs = {
        "files": files.fingerprint(spark, landing),
        "fractions": [fraction, model_fraction],
    }
    state = journal.latest()
    if state is None or state["inputs"] != inputs:
        state = {"inputs": inputs, "finished": []}
        journal.append(state)
    for name, run_stage in stages(warehouse, landing, fraction, model_fraction).items():
        if name in state["finished"]:
            log.info("Stage %s is already finished", name)
            continue
        log.info("Running stage %s", name)
        run_stage()
        state["finished"].append(name)
        journal.append(state)
    return table_sizes(warehouse, LISTED_TABLES).drop("column_count")


def stages(
    warehouse: Warehouse, landing: str, fraction: float, model_fraction: float
) -> dict[str, Callable[[], object]]:
    """Return the refresh stages by name, in execution order."""

    def run_silver() -> DataFrame:
        bronze = {name: warehouse.read(BRONZE, name) for name in BRONZE_TABLES}
        return build_silver(
            warehouse, bronze, history_fingerprint(warehouse.spark, warehouse.root)
        )

    return {
        "bronze": partial(load_bronze, warehouse, landing, fraction),
        "silver": run_silver,
        "gold": partial(build_gold, warehouse),
        "reorder_models": partial(train_models, warehouse, VARIANTS, model_fraction),
        "segments": partial(export_segments, warehouse),
        "baskets": partial(mine_baskets, warehouse),
    }


def full_refresh_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the CSV exports and run every stage for all customers, resuming an interrupted run.

    Runs `refresh` on the exports archived in `raw_csv_lines`. Returns the row count of each stored
    table except the two prediction tables.
    """
    root = Warehouse.open(spark, output).root
    fingerprint = files.fingerprint(spark, f"{data_dir}/raw_csv_lines.parquet")
    landing = land_files(
        read_input(spark, data_dir, "raw_csv_lines"), f"{root}/landing/{fingerprint}"
    )
    return refresh(spark, landing, root)
