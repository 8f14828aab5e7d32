"""Tests for versioned tables, the warehouse and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from larder.operators.key_ranges import near_keys
from larder.plans.curation import silver
from larder.plans.features import gold
from larder.plans.views import Views
from larder.sources import table as table_module
from larder.sources.files import ScratchFolder
from larder.sources.journal import Journal
from larder.sources.table import Table
from larder.sources.warehouse import GOLD, SILVER, Warehouse
from larder.workspace import IterationCheckpointer, materialize, shared_folder
from tests.helpers import create_df, sorted_rows

KEY_VALUE_SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def get_parquet_file_mtimes(table: Table) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }


def test_journal_tracks_length_and_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    for index in range(19):
        assert len(journal) == index
        journal.append({"n": index})
    assert journal.latest() == {"n": 18}


def test_overwrite_keeps_earlier_versions_readable(spark, table):
    table.overwrite(create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    table.overwrite(table.read().withColumn("value", F.lit("b")))
    assert sorted_rows(snapshot_df) == sorted_rows(table.read(0)) == [(1, "a")]
    assert sorted_rows(table.read()) == [(1, "b")]
    with pytest.raises(LookupError, match="versions 0 to 1"):
        table.read(2)


def test_failed_write_does_not_commit_version(spark, table):
    failing_df = spark.range(8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.overwrite(failing_df)
    assert not table.exists()
    assert table.overwrite(spark.range(3)).number == 0
    assert table.read().count() == 3


def test_append_evolves_schema_without_rewriting_files(spark, table):
    table.overwrite(create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    original_mtimes = get_parquet_file_mtimes(table)
    table.append(create_df(spark, [(0.5, 2)], "share double, id bigint"))
    assert table.read().columns == ["id", "value", "share"]
    assert sorted_rows(table.read()) == [(1, "a", None), (2, None, 0.5)]
    assert original_mtimes.items() <= get_parquet_file_mtimes(table).items()


@pytest.mark.parametrize("schema", ["id int", "ID double"])
def test_append_rejects_column_type_mismatch(spark, table, schema):
    table.overwrite(create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    original_mtimes = get_parquet_file_mtimes(table)
    with pytest.raises(TypeError, match="stored as bigint"):
        table.append(create_df(spark, [(2,)], schema))
    assert get_parquet_file_mtimes(table) == original_mtimes


def test_upserts_resolve_to_latest_row_across_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 2)
    batches = [
        {1: "a", 2: "a"},
        {2: "b", 3: "b"},
        {2: None},
        {},
        {1: "e", 4: "e"},
        {4: "f"},
    ]
    for batch in batches:
        assert (
            len(
                table.upsert(
                    create_df(spark, batch.items(), KEY_VALUE_SCHEMA), ["id"]
                ).upsert_folders
            )
            <= 2
        )
    expected = {}
    for version, batch in enumerate(batches):
        expected |= batch
        assert sorted_rows(table.read(version)) == sorted(expected.items())


def test_small_changes_are_merged_without_rewriting_a_large_table(
    spark, table, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 2)
    base_version = table.overwrite(
        spark.range(5000).withColumn("value", F.md5(F.col("id").cast("string")))
    )
    for key, values in [(1, "ab"), (2, ""), (3, "cc"), (1, "d"), (-1, "")]:
        updates_df = create_df(
            spark, [(key, value) for value in values], KEY_VALUE_SCHEMA
        )
        assert (
            table.replace(create_df(spark, [(key,)], "id bigint"), updates_df).folders
            == base_version.folders
        )
    assert sorted_rows(table.read().filter("id IN (-1, 1, 2, 3)")) == [
        (1, "d"),
        (3, "c"),
        (3, "c"),
    ]


def test_key_ranges_cover_all_keys_in_sparse_batch(spark):
    keys = [
        -(2**63),
        2**63 - 1,
        *(sign * 3**power for power in range(39) for sign in (1, -1)),
    ]
    stored_df = create_df(spark, [(key,) for key in [*keys, 2**62]], "id bigint")
    batch_df = create_df(spark, [(key,) for key in [*keys, None]], "id bigint")
    assert sorted_rows(near_keys(stored_df, batch_df, "id")) == [
        (key,) for key in sorted(keys)
    ]


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    paths = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    assert all(path.exists() for path in paths)
    assert sorted_rows(checkpointer.advance(first_df.filter("id > 1"))) == [(2,)]
    assert not any(path.exists() for path in paths)


def test_validation_detects_missing_rows_in_largest_tables(
    spark, awkward_dir, tmp_path
):
    warehouse = gold.ensure_gold_layer(spark, awkward_dir, str(tmp_path))
    fact_table = "order_products_enriched"
    feature_table = "user_product_features"
    warehouse.store(SILVER, fact_table, warehouse.read(SILVER, fact_table).distinct())
    with pytest.raises(RuntimeError, match=fact_table):
        silver.validate_silver(
            warehouse, silver.inputs_as_bronze(Views(spark, awkward_dir))
        )
    warehouse.store(
        GOLD,
        feature_table,
        warehouse.read(GOLD, feature_table).filter("product_rank_for_user != 2"),
    )
    with pytest.raises(RuntimeError, match=feature_table):
        gold.validate_gold(warehouse)


def test_warehouse_verifies_row_counts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store(SILVER, "numbers", spark.range(5))
    warehouse.verify(SILVER, {"numbers": 5})
    with pytest.raises(RuntimeError, match="5 rows instead of 6"):
        warehouse.verify(SILVER, {"numbers": 6})


def test_sql_readers_see_only_committed_and_published_versions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.store(SILVER, "numbers", spark.range(5))
    (tmp_path / SILVER / "half_written" / "data-0").mkdir(parents=True)
    assert warehouse.publish(SILVER) == ["silver_db.numbers"]
    warehouse.store(SILVER, "numbers", spark.range(7))
    assert spark.table("silver_db.numbers").count() == 5
    warehouse.publish(SILVER)
    assert spark.table("silver_db.numbers").count() == 7


def test_scratch_folder_removal_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    scratch = ScratchFolder(spark, str(tmp_path))
    spark.range(3).write.parquet(f"{scratch.path}/rows")
    scratch.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(checkpoint_dir in path for path in paths)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
