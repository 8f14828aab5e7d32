"""Tests that a full refresh scales its parallelism with the size of the exports."""

import pytest

from larder import sizing
from larder.plans import refresh
from larder.sources import files, landing
from tests.helpers import create_df


def test_each_file_is_staged_by_separate_task(spark, tmp_path):
    rows = [
        (f"{file_no}.csv", line_no, "text")
        for file_no in range(6)
        for line_no in range(file_no + 1)
    ]
    lines = create_df(spark, rows, "source_file string, line_no long, line string")
    staged_files = landing.stage_files(lines, str(tmp_path))
    task_ids = {
        name.split("-")[1]
        for file in staged_files
        for name in files.list_names(spark, file.folder)
    }
    assert len(task_ids) == 6


def test_refresh_stages_use_session_sized_for_exports(spark, tmp_path, monkeypatch):
    def raise_with_partition_count(warehouse, *_):
        raise InterruptedError(
            warehouse.spark.conf.get(sizing.PARTITIONS_SETTING, None)
        )

    monkeypatch.setattr(files, "total_bytes", lambda *_: 10 * 2**30)
    monkeypatch.setattr(refresh, "stages", raise_with_partition_count)
    with pytest.raises(InterruptedError, match="512"):
        refresh.refresh(spark, str(tmp_path), str(tmp_path / "warehouse"))
