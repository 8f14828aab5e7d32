"""Streaming job that monitors model accuracy from the scoring log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from larder.functions.labels import quality_gate
from larder.sources.inputs import read_input
from larder.sources.warehouse import REPORTS, Warehouse
from larder.streaming.backfill import backfill, uniform_waves
from larder.streaming.sinks import upsert_into

MONITOR_TABLE = "live_model_monitor"


def track_accuracy(scores: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each model's accuracy and quality gate over 7-day windows from each UTC midnight."""
    keys = ["model_version", "window_start"]
    accuracy = F.try_divide(
        F.count_if(F.col("prediction") == F.col("label")), F.count("label")
    )
    window_metrics = (
        scores.withColumn(
            "window_start", F.window("scored_at", "7 days", "1 day")["start"]
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg("probability").alias("avg_probability"),
            F.count("label").alias("labelled_rows"),
            accuracy.alias("accuracy"),
        )
        .withColumn("gate", quality_gate(F.col("accuracy")))
    )
    return upsert_into(window_metrics, warehouse.table(REPORTS, MONITOR_TABLE), keys)


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the scoring log into sliding windows and flag those that fail the quality gate."""
    warehouse = Warehouse.open(spark, output)
    scores = read_input(spark, data_dir, "scoring_log")
    landing = f"{warehouse.root}/inbox/scoring_log"
    backfill(
        scores,
        uniform_waves(scores),
        landing,
        partial(track_accuracy, warehouse=warehouse),
    )
    return warehouse.read(REPORTS, MONITOR_TABLE)
