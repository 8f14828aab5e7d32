"""Track the hold-out metrics of every model run in one table for comparison over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.draws import TEST
from larder.operators import evaluation
from larder.operators.joins import union_all
from larder.sources.warehouse import ML, Warehouse

METRICS_TABLE = "model_metrics"


def record_metrics(
    warehouse: Warehouse, model_name: str, model_path: str, *summaries: DataFrame
) -> None:
    """Unpivot the single-row `summaries` and append one row per metric to the metrics table."""
    metrics = union_all(
        df.unpivot([], df.columns, "metric", "value") for df in summaries
    )
    warehouse.table(ML, METRICS_TABLE).append(
        metrics.select(
            F.lit(model_name).alias("model"),
            F.lit(model_path).alias("location"),
            F.current_timestamp().alias("recorded_at"),
            "metric",
            F.col("value").cast("double"),
        )
    )


def record_classifier_metrics(
    warehouse: Warehouse, model_name: str, model_path: str, scored: DataFrame
) -> None:
    """Record ROC AUC and classification metrics for the test split of `scored`."""
    test_df = scored.filter(F.col("split") == TEST)
    class_metrics = evaluation.compute_prediction_metrics(test_df, by=()).select(
        *evaluation.CLASS_METRICS
    )
    record_metrics(
        warehouse,
        model_name,
        model_path,
        evaluation.roc_auc(test_df, by=()),
        class_metrics,
    )
