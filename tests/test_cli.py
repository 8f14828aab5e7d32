"""Tests for the command-line interface."""

import re

import pytest

from larder.catalog import get_jobs
from larder.cli import main
from larder.plans.ingest.bronze import land_exports, load_bronze
from larder.sources.warehouse import (
    BRONZE,
    QUARANTINE,
    REPORTS,
    RESULTS,
    SILVER,
    Warehouse,
)
from tests.helpers import assert_same_rows, expected_result


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def larder(warehouse, capsys):
    """Provide a CLI runner for the test warehouse that returns the tokens of each output line."""

    def run_cli(*args: str) -> list[list[str]]:
        main([*args, "--output", warehouse.root], warehouse.spark)
        return [
            re.findall(r"[\w.]+", line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_jobs()
    )


def test_run_writes_job_tables_and_result(larder, warehouse, awkward_dir):
    larder("run", "dropped_order_lines", "--data", awkward_dir)
    expected = expected_result(awkward_dir, "dropped_order_lines")
    assert_same_rows(warehouse.read(RESULTS, "dropped_order_lines"), expected)
    assert_same_rows(warehouse.read(QUARANTINE, "order_lines"), expected)


def test_run_applies_settings_and_rejects_unknown_keys(larder, warehouse, awkward_dir):
    larder("run", "top_users", "--data", awkward_dir, "--set", "k=2")
    assert warehouse.read(RESULTS, "top_users").count() == 2
    with pytest.raises(ValueError, match="has no setting limit"):
        larder("run", "top_users", "--data", awkward_dir, "--set", "limit=2")


def test_inspect_landing_dir_matches_results_for_archived_lines(
    larder, warehouse, awkward_dir
):
    larder("inspect", "--landing", land_exports(warehouse.spark, awkward_dir))
    results_by_job = {
        "raw_file_inventory": warehouse.read(REPORTS, "landing_inventory"),
        "csv_schema_inference": warehouse.read(REPORTS, "landing_column_types"),
        "csv_malformed_records": warehouse.read(QUARANTINE, "csv_records"),
    }
    for job, actual in results_by_job.items():
        assert_same_rows(actual, expected_result(awkward_dir, job))


def test_run_accepts_loaded_warehouse_as_data_dir(larder, warehouse, awkward_dir):
    load_bronze(warehouse, land_exports(warehouse.spark, awkward_dir))
    larder("run", "key_profile", "--data", warehouse.root)
    row_counts = warehouse.read(RESULTS, "key_profile").select(
        "table_name", "row_count"
    )
    assert dict(row_counts.collect()) == {
        "orders": expected_result(awkward_dir, "bronze_orders_ingest").num_rows,
        "order_products": expected_result(awkward_dir, "stream_csv_landing").num_rows,
        "products": expected_result(awkward_dir, "bronze_products_ingest").num_rows,
    }


def test_tables_history_and_publish_commands(larder, warehouse, spark):
    for name, num_rows in [("small", 4), ("small", 3), ("large", 10)]:
        warehouse.store(SILVER, name, spark.range(num_rows))
    assert [line for line in larder("tables") if line[:1] == [SILVER]] == [
        [SILVER, "TOTAL", "13", "2"],
        [SILVER, "large", "10", "1"],
        [SILVER, "small", "3", "1"],
    ]
    writes = [line for line in larder("history", SILVER, "small") if "WRITE" in line]
    assert [(line[0], line[-1]) for line in writes] == [("0", "4"), ("1", "3")]
    assert larder("publish") == [["silver_db.large"], ["silver_db.small"]]
    assert spark.table("silver_db.small").count() == 3


def test_sampling_does_not_modify_source_table(larder, warehouse, awkward_dir):
    load_bronze(warehouse, land_exports(warehouse.spark, awkward_dir))
    larder("run", "customer_sample", "--data", warehouse.root, "--set", "fraction=0.5")
    assert len(warehouse.table(BRONZE, "order_products").history()) == 1
    sample_row = warehouse.read(BRONZE, "order_products_sample").first()
    assert (sample_row.sampling_seed, sample_row.sampling_fraction) == (42, 0.5)
