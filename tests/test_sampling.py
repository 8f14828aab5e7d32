"""Tests for sample sizes, complete customer histories and determinism under repartitioning."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from larder.catalog import get_jobs
from larder.operators import sampling
from larder.sources.warehouse import BRONZE, REPORTS, Warehouse
from tests.helpers import (
    assert_same_rows,
    assert_same_values,
    assert_binomial_count,
    expected_result,
    sorted_rows,
    run_sql,
)

ALL_LINES_SQL = "(FROM order_products_prior UNION ALL FROM order_products_train)"


def test_customer_sample_size_matches_fraction(result):
    customers = result("customer_sample")
    assert_binomial_count(customers["sampled"].sum(), len(customers), 0.21)


def test_customer_histories_are_fully_included_or_excluded(spark, awkward_dir):
    customers = get_jobs()["customer_sample"](spark, awkward_dir)
    counts_sql = f"""
        SELECT user_id, count(*) AS full_orders, (
            SELECT count(*) FROM {ALL_LINES_SQL}
            WHERE order_id IN (SELECT order_id FROM grocery_orders g WHERE g.user_id = o.user_id)
        ) AS full_lines
        FROM grocery_orders o WHERE user_id IS NOT NULL GROUP BY user_id
    """
    assert_same_rows(
        customers.select(customers.columns[:3]), run_sql(awkward_dir, counts_sql)
    )
    for _, order_count, line_count, is_sampled, *sampled_counts in customers.collect():
        assert sampled_counts == ([order_count, line_count] if is_sampled else [0, 0])


def test_fidelity_report_matches_exact_sample_metrics(spark, awkward_dir):
    customers = get_jobs()["customer_sample"](spark, awkward_dir)
    sampled_user_ids = [row.user_id for row in customers.where("sampled").collect()]

    def compute_metrics(condition: str) -> dict[str, float]:
        sql = f"""
            WITH kept AS (FROM {ALL_LINES_SQL} WHERE {condition})
            SELECT count(*) AS lines, count(DISTINCT [product_id]) AS products,
                   count(*) / count(DISTINCT [order_id]) AS avg_basket,
                   (SELECT count(DISTINCT user_id) FROM grocery_orders JOIN kept USING (order_id))
                       AS users
            FROM kept
        """
        return run_sql(awkward_dir, sql).to_pylist()[0]

    full_metrics = compute_metrics("true")
    sample_metrics = compute_metrics(
        f"order_id IN (SELECT order_id FROM grocery_orders WHERE user_id IN {sampled_user_ids})"
    )
    passed = {
        "lines": False,
        "avg_basket": abs(full_metrics["avg_basket"] - sample_metrics["avg_basket"])
        < 1,
    }
    assert sorted_rows(get_jobs()["sample_fidelity_report"](spark, awkward_dir)) == [
        (
            name,
            value,
            sample_metrics[name],
            pytest.approx(100 * sample_metrics[name] / value),
            passed.get(name),
        )
        for name, value in sorted(full_metrics.items())
    ]


def test_bronze_keeps_all_orders_but_only_sampled_lines(spark, awkward_dir, tmp_path):
    table_stats = sorted_rows(
        get_jobs()["bronze_layer_load"](spark, awkward_dir, str(tmp_path))
    )
    assert (
        sorted_rows(get_jobs()["bronze_layer_load"](spark, awkward_dir, str(tmp_path)))
        == table_stats
    )
    warehouse = Warehouse(spark, str(tmp_path))
    orders = warehouse.read(BRONZE, "orders").drop("ingestion_time")
    assert_same_rows(orders, expected_result(awkward_dir, "bronze_orders_ingest"))

    sampled_orders = orders.where(sampling.is_sampled_customer()).collect()
    sampled_order_ids = {row.order_id for row in sampled_orders} - {None}
    parsed_lines = sorted_rows(expected_result(awkward_dir, "stream_csv_landing"))
    expected_lines = [
        (*line, 42, 0.21) for line in parsed_lines if line[0] in sampled_order_ids
    ]
    assert (
        expected_lines
        and sorted_rows(warehouse.read(BRONZE, "order_products").drop("ingestion_time"))
        == expected_lines
    )
    assert table_stats.pop(2) == (
        "order_products",
        len(parsed_lines),
        len(expected_lines),
        8,
    )
    assert all(
        rows_read == rows_written for _, rows_read, rows_written, _ in table_stats
    )
    assert [column_count for *_, column_count in table_stats] == [4, 4, 9, 6]
    assert warehouse.read(REPORTS, "bronze_sample_histories").first().passed


def test_line_split_is_independent_of_label(result, truth):
    lines = result("line_sample_and_split")
    source = truth("order_products_enriched")
    source = source.assign(label=source["reordered"].fillna(0))
    assert_same_values(lines, source, ["order_id", "user_id", "product_id", "label"])
    for _, counts in pd.crosstab(
        lines["label"], lines["split"], margins=True
    ).iterrows():
        for split, probability in {"train": 0.08, "test": 0.02, "unused": 0.9}.items():
            assert_binomial_count(counts[split], counts["All"], probability)


def test_duplicate_rows_are_split_independently_and_deterministically(spark):
    df = spark.range(45_001).select(
        F.when(F.col("id") < 20_000, F.col("id")).alias("key")
    )
    split_df = sampling.split_rows(df)
    assert_same_rows(split_df.select("key"), df)
    assert_binomial_count(
        split_df.where("key IS NULL AND split = 'test'").count(), 25_001, 0.2
    )
    assert_same_rows(sampling.split_rows(df.repartition(7)), split_df)
    assert sorted_rows(sampling.split_rows(df, seed=1)) != sorted_rows(split_df)
