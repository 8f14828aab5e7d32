"""Tests that partition counts scale with input size so that task size stays bounded."""

import pytest

from larder import sizing
from larder.plans.features import gold


def partitions(session) -> int:
    return int(session.conf.get(sizing.PARTITIONS_SETTING, None) or 0)


def test_partitions_scale_with_input_without_modifying_caller_session(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1MB"})
    original_conf = spark.conf.getAll
    session_1gb, session_6gb = (
        sizing.session_for_input_size(spark, gigabytes * 2**30) for gigabytes in (1, 6)
    )
    assert partitions(session_6gb) == 6 * partitions(session_1gb) > 0
    for key in ("spark.sql.session.timeZone", "spark.sql.files.maxPartitionBytes"):
        assert session_6gb.conf.get(key) == original_conf[key]
    assert spark.conf.getAll == original_conf
    assert (
        sizing.session_for_input_size(session_6gb, 2**30) is session_6gb
        and sizing.session_for_input_size(spark, 1000) is spark
    )


@pytest.mark.parametrize("rows", [0, 6_000_000, 60_000_000, 360_000_000])
def test_target_file_count_limits_rows_per_file_to_one_million(rows):
    assert rows / gold.target_file_count(rows) <= 1_000_000
