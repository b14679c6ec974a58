"""Shared fixtures: a local Spark session and the input table folders for query tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.model import ReferenceModel
from tests.support.odd_tables import write_edge_case_tables

BUILT = "built"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"folder under TEST_DATA_DIR to test the queries on, or '{BUILT}' (the default) for the odd tables",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables", None) or [BUILT],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The tables are tiny, so planning and compilation dominate the runtime. These settings reduce that overhead.
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=600m",
        "spark.driver.memory": "3g",
        # Results must not be affected by a fractional-hour UTC offset or by groups that span Arrow batches.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    # Use four cores and allow one retry per task.
    session = (
        SparkSession.builder.master("local[4, 2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tables(request, odd_tables) -> str:
    return (
        odd_tables
        if request.param == BUILT
        else str(Path(os.environ["TEST_DATA_DIR"], request.param))
    )


@pytest.fixture(scope="session")
def model(tables) -> ReferenceModel:
    return ReferenceModel(tables)
