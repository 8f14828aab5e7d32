"""Plan, create and validate samples for workloads that do not need the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.draws import UNUSED
from larder.ml.reorder import label_lines
from larder.operators import evaluation, sampling
from larder.plans.ingest.bronze import store_sample
from larder.plans.views import Views
from larder.sources.warehouse import ML, REPORTS, Warehouse
from larder.workspace import materialize

# Target line counts for the standard sample and two smaller extracts.
PLANNED_SAMPLE_LINES = (sampling.TARGET_SAMPLE_LINES, 70_000, 700)


def sampling_plan(
    spark: SparkSession, data_dir: str, targets: Sequence[int] = PLANNED_SAMPLE_LINES
) -> DataFrame:
    """Estimate how many customers to sample for each target number of order lines."""
    return sampling.plan_sample(Views(spark, data_dir).raw_history(), targets)


def customer_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = sampling.CUSTOMER_FRACTION,
) -> DataFrame:
    """Write all lines for a fraction of customers, and return sample coverage per customer."""
    full = Views(spark, data_dir).raw_history()
    sample = store_sample(
        Warehouse.open(spark, output), "order_products_sample", full, fraction
    )
    is_sampled = sampling.is_sampled_customer(fraction)
    return sampling.compare_customer_histories(full, sample, is_sampled).drop("reached")


def sample_fidelity_report(
    spark: SparkSession, data_dir: str, fraction: float = sampling.CUSTOMER_FRACTION
) -> DataFrame:
    """Compare the customer sample with the full dataset on size, coverage and mean basket size."""
    full = Views(spark, data_dir).raw_history()
    sample = sampling.sample_customers(full, fraction)
    sample = sample._replace(
        lines=materialize(sample.lines.select("order_id", "product_id"))
    )
    comparison = sampling.compare_customer_histories(
        full, sample, sampling.is_sampled_customer(fraction)
    )
    return sampling.compute_sample_fidelity(full, sample, comparison)


def line_sample_and_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign 10% of the order lines to an 80/20 train/test split for quick model runs."""
    warehouse = Warehouse.open(spark, output)
    labelled = label_lines(Views(spark, data_dir).lines())
    split_df = sampling.split_rows(labelled, sampling.QUICK_RUN_FRACTION)
    columns = ["order_id", "user_id", "product_id", "label", "split"]
    stored = warehouse.store(ML, "line_splits", split_df.select(*columns))
    class_balance = evaluation.class_balance(stored.filter(F.col("split") != UNUSED))
    warehouse.store(REPORTS, "line_split_balance", class_balance)
    return stored
