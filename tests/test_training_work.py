"""Tests that reorder model training avoids recomputing order lines or training examples."""

from dataclasses import replace

import pytest
from larder.plans.features.gold import ensure_gold_layer
from larder.workspace import SHUFFLE_CLEANUP_SETTING
from tests.helpers import spy_on_parquet_writes


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    return ensure_gold_layer(
        spark, awkward_dir, str(tmp_path_factory.mktemp("warehouse"))
    )


def test_upstream_layer_writes_enable_shuffle_cleanup(
    spark, awkward_dir, tmp_path, monkeypatch
):
    cleanup_settings = spy_on_parquet_writes(
        monkeypatch, lambda df: df.sparkSession.conf.get(SHUFFLE_CLEANUP_SETTING)
    )
    ensure_gold_layer(spark, awkward_dir, str(tmp_path), ["product_features"])
    assert set(cleanup_settings) == {"true"}
