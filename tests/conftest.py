"""Shared fixtures: a Spark session and the sample, edge-case and empty data directories."""

from __future__ import annotations

from functools import cache

import pytest

from larder.catalog import get_jobs
from larder.session import local_session
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import expected_result, sample_data_dir, write_inputs


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="sample data folder within TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the directory of sample tables."""
    return sample_data_dir(request.config.getoption("--scale", "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, ties, hot keys and extreme values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def result(spark, data_dir):
    """Return a function that runs a job on the sample tables and caches its pandas result."""
    return cache(lambda job: get_jobs()[job](spark, data_dir).toArrow().to_pandas())


@pytest.fixture(scope="session")
def truth(data_dir):
    """Return a function that runs a job's SQL on the sample tables and caches its pandas result."""
    return cache(lambda job: expected_result(data_dir, job).to_pandas())
