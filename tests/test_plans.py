"""Tests for the physical plan properties that the main jobs depend on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from larder.catalog import get_jobs
from larder.plans.curation.silver import ensure_silver_layer
from larder.plans.features.gold import FEATURE_TABLES, build_gold
from larder.sources.warehouse import GOLD
from tests.helpers import get_executed_plan, sample_data_dir


@pytest.fixture
def plan(spark):
    return lambda job: get_executed_plan(
        get_jobs()[job](spark, sample_data_dir("sf0.001"))
    )


@pytest.fixture
def written(monkeypatch):
    """Record the input files of each DataFrame written to Parquet during the test."""
    original_write = DataFrameWriter.parquet
    input_files_per_write = []

    def spy_write(writer, *args):
        input_files_per_write.append(writer._df.inputFiles())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return input_files_per_write


def count_table_reads(table, input_files_per_write):
    return sum(any(table in path for path in paths) for paths in input_files_per_write)


@pytest.mark.parametrize(
    "job", ["user_features", "pair_counts", "sampling_plan", "item_support"]
)
def test_plan_has_no_python_udfs_or_non_equi_joins(plan, job):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan(job))


def test_lines_and_orders_use_sort_merge_join_even_for_small_inputs(plan):
    assert re.search(r"SortMergeJoin \[~order_id", plan("order_products_enriched"))


def test_orders_are_partially_deduplicated_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit \[order_id.*Partial", plan("orders_cleaned"))


def test_fact_table_filter_is_pushed_down_to_orders_scan(spark):
    fact_df = get_jobs()["order_products_enriched"](spark, sample_data_dir("sf0.001"))
    executed_plan = get_executed_plan(fact_df.where("order_id > 5"))
    (scan,) = re.findall(r"FileScan parquet \[order_id#\w+,user_id.*", executed_plan)
    assert "GreaterThan(order_id,5)" in scan


def test_gold_build_scans_fact_table_twice_and_writes_each_table_once(
    spark, awkward_dir, tmp_path, written
):
    warehouse = ensure_silver_layer(spark, awkward_dir, str(tmp_path))
    written.clear()
    build_gold(warehouse)
    assert count_table_reads("order_products_enriched", written) == 2
    assert set(warehouse.versions(GOLD, FEATURE_TABLES).values()) == {0}
