"""Tests that a hot key with a third of all rows is split across tasks without changing results."""

import random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from larder.operators.joins import join_dimension
from larder.operators.ranking import with_row_number, with_running_total, top_k
from larder.plans.features.gold import FEATURE_TABLES, ensure_gold_layer
from larder.sources.warehouse import GOLD
from tests.helpers import assert_same_rows, get_executed_plan

ROWS = 60_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(ROWS, numPartitions=8).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_dimension_enables_aqe_skew_join_unlike_plain_join(
    spark, skewed, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    dimension = spark.range(9000).groupBy((F.col("id") % 4000).alias("key")).count()
    skew_join_df = (
        join_dimension(skewed, dimension, "key", how=how).groupBy("key").sum("id")
    )
    plain_join_df = skewed.join(dimension, "key", how).groupBy("key").sum("id")
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert_same_rows(skew_join_df, plain_join_df)


def test_running_total_splits_hot_key_across_partitions(spark, skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    totals = with_running_total(
        skewed, F.col("id"), "total", [F.desc("id")], by=["key"]
    )
    window_total = F.sum("id").over(Window.partitionBy("key").orderBy(F.desc("id")))
    assert_same_rows(totals, skewed.withColumn("total", window_total))
    partition_sizes = spark.read.parquet(*totals.inputFiles()).groupBy("_slice").count()
    assert partition_sizes.agg(F.max("count")).first()[0] < ROWS / 12

    expected = skewed.withColumn("n", F.row_number().over(Window.orderBy("key", "id")))
    assert_same_rows(with_row_number(skewed, ["key", "id"], "n"), expected)


def test_top_k_applies_limit_before_shuffle(skewed):
    assert "3, Partial" in get_executed_plan(
        top_k(skewed, ["id"], 3, "rank", by=["key"])
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        top_k(skewed, ["key", "id"], 3, "rank")
    )


def assert_lookups_skip_most_files(df, columns: list[str]) -> None:
    assert df["file_no"].nunique() == 64
    assert df["file_no"].value_counts().max() <= len(df) / 25
    for column in columns:
        file_ranges = (
            df.dropna().groupby("file_no")[column].agg(["min", "max"]).to_numpy()
        )
        assert (
            sum(df[column].between(low, high).mean() for low, high in file_ranges) / 64
            < 0.4
        )


@pytest.mark.parametrize("name", FEATURE_TABLES)
def test_gold_layer_is_clustered_on_both_lookup_columns(spark, data_dir, name):
    gold_df = ensure_gold_layer(spark, data_dir, None).read(GOLD, name)
    keys_df = (
        gold_df.select(*FEATURE_TABLES[name], "_metadata.file_name")
        .toArrow()
        .to_pandas()
    )
    for column in FEATURE_TABLES[name]:
        file_ranges = (
            keys_df.groupby("file_name")[column].agg(["min", "max"]).to_numpy()
        )
        files_per_lookup = sum(
            keys_df[column].between(low, high).mean() for low, high in file_ranges
        )
        assert files_per_lookup < 0.85 * len(file_ranges)
