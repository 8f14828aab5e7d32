"""Evaluate each reorder model's logged scores against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import evaluation
from larder.sources.inputs import read_input


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC from predictions and from probabilities, with a grade."""
    scores = read_input(spark, data_dir, "scoring_log")
    metrics = evaluation.roc_auc(scores).join(
        evaluation.compute_prediction_metrics(scores), "model_version"
    )
    auc_prediction = F.col("auc").alias("auc_prediction")
    return metrics.select(
        "model_version",
        "positives",
        "negatives",
        auc_prediction,
        "auc_probability",
        "grade",
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, weighted precision, recall and F1, and quality gate result."""
    metrics = evaluation.compute_prediction_metrics(
        read_input(spark, data_dir, "scoring_log")
    )
    return metrics.select(
        "model_version", "labelled_rows", *evaluation.CLASS_METRICS, "gate"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's confusion matrix, with counts and proportions."""
    return evaluation.build_confusion_matrix(read_input(spark, data_dir, "scoring_log"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reorder models v1 and v2 on five metrics, including the change in each."""
    scores = read_input(spark, data_dir, "scoring_log")
    metrics = evaluation.compute_prediction_metrics(
        scores.filter(F.col("model_version").isin("v1", "v2"))
    )
    return evaluation.compare_versions(metrics, "v1", "v2")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trade-off between false positives and false negatives across thresholds."""
    return evaluation.sweep_thresholds(read_input(spark, data_dir, "scoring_log"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve of each model's predicted probabilities."""
    return evaluation.compute_calibration_curve(
        read_input(spark, data_dir, "scoring_log")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly score drift and performance against observed outcomes."""
    return evaluation.compute_weekly_drift(read_input(spark, data_dir, "scoring_log"))
