"""Tests for shuffles and aggregations in jobs that process order lines."""

import re

from larder.catalog import get_jobs
from larder.operators import features
from tests.helpers import (
    create_df,
    spy_on_parquet_writes,
    get_executed_plan,
    sorted_rows,
    shuffled_columns,
)


def test_customer_diversity_avoids_grouping_or_sorting_by_string_columns(spark):
    products = create_df(
        spark,
        [(1, 1, "tea", 1, None), (2, 2, "tea", 2, "b"), (3, 3, "jam", 3, "a")],
        "product_id long, aisle_id int, aisle_name string, "
        "department_id int, department_name string",
    )
    purchase_rows = [
        (7, 1, 2),
        (7, 2, 2),
        (7, 3, 3),
        (8, 1, 1),
        (8, 3, 1),
        (9, 1, 1),
        (9, 4, 5),
    ]
    purchases = create_df(
        spark, purchase_rows, "user_id long, product_id long, lines long"
    )
    diversity_df = features.compute_customer_diversity(purchases, products)
    assert sorted_rows(diversity_df) == [
        (7, 3, 3, 3, "tea", "a"),
        (8, 2, 2, 2, "jam", "a"),
        (9, 2, 1, 1, None, None),
    ]
    assert not re.search(
        r"SortAggregate|Aggregate\(.*name#", get_executed_plan(diversity_df)
    )


def test_next_basket_training_set_shuffles_order_lines_twice(
    spark, awkward_dir, monkeypatch
):
    writes = spy_on_parquet_writes(monkeypatch)
    get_jobs()["point_in_time_training_set"](spark, awkward_dir)
    assert sum(columns > {"product_id"} for columns in shuffled_columns(writes[0])) == 2
