"""Tests that restarting an interrupted job gives the same result as an uninterrupted run."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from larder.catalog import get_jobs
from larder.cli import main
from larder.plans import refresh
from larder.plans.ingest.bronze import land_exports
from larder.plans.views import Views
from larder.sources.table import Table
from larder.sources.warehouse import BRONZE, Warehouse
from larder.streaming import lines as line_streams
from larder.streaming.backfill import backfill
from tests.helpers import assert_same_rows, expected_result


@pytest.fixture
def crash_before(monkeypatch):
    """Inject a one-time failure after a table version's files are written but before its commit."""
    original_commit = Table._commit
    pending_failures = []

    def failing_commit(table, *args, **kwargs):
        table_version = ("/".join(table.path.split("/")[-2:]), len(table.history()))
        if table_version in pending_failures:
            pending_failures.remove(table_version)
            raise RuntimeError("planned crash")
        return original_commit(table, *args, **kwargs)

    monkeypatch.setattr(Table, "_commit", failing_commit)
    return lambda table, version: pending_failures.append((table, version))


def test_landed_files_are_loaded_exactly_once_on_batch_replay(
    spark, awkward_dir, tmp_path
):
    run_job = partial(
        get_jobs()["stream_csv_landing"], spark, awkward_dir, str(tmp_path)
    )
    run_job()
    commits_dir = (
        tmp_path / BRONZE / line_streams.LANDED_LINES / "checkpoint" / "commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    assert last_batch_id > 0
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    assert_same_rows(run_job(), expected_result(awkward_dir, "stream_csv_landing"))


def test_compaction_preserves_pair_counts(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(line_streams, "MAX_STORED_INCREASES", 2)
    warehouse = Warehouse(spark, str(tmp_path))
    views = Views(spark, awkward_dir)
    clean_batch = line_streams.make_batch_cleaner(views.orders(), views.products())
    build_writer = partial(
        line_streams.track_pairs, warehouse=warehouse, clean=clean_batch
    )
    product_bucket = F.pmod("product_id", F.lit(5))
    backfill(views.raw_lines(), product_bucket, str(tmp_path / "inbox"), build_writer)
    expected = expected_result(awkward_dir, "stream_product_pairs")
    assert_same_rows(line_streams.read_frequent_pairs(warehouse), expected)


def test_refresh_reruns_when_input_files_or_sample_fraction_change(
    spark, awkward_dir, tmp_path, monkeypatch
):
    recorded_fractions = []
    original_stages = refresh.stages

    def build_bronze_only_stages(warehouse, landing, fraction, model_fraction):
        load_bronze = original_stages(warehouse, landing, fraction, model_fraction)[
            "bronze"
        ]
        return {
            "bronze": load_bronze,
            "note": partial(recorded_fractions.append, fraction),
        }

    monkeypatch.setattr(refresh, "stages", build_bronze_only_stages)
    monkeypatch.setattr(refresh, "LISTED_TABLES", {BRONZE: ["orders"]})
    landing_dir = land_exports(spark, awkward_dir)
    command = ["refresh", "--landing", landing_dir, "--output", str(tmp_path)]
    for options in (["--fraction", "0.5"], [], []):
        main([*command, *options], spark)
    with open(f"{landing_dir}/aisles.csv", "w") as export_file:
        export_file.write("aisle_id,aisle\n")
    main(command, spark)
    assert recorded_fractions == [0.5, 1.0, 1.0]
