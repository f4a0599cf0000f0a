"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from cancelmart.session import build_session
from cancelmart.sources import Sources
from cancelmart.storage import Warehouse
from tests.messy import generate_messy_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the generated data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a Sources factory that writes the given input tables and leaves the rest empty."""

    def make_sources(**tables):
        return Sources(spark, write_tables(tmp_path_factory.mktemp("inputs"), tables))

    return make_sources


@pytest.fixture
def run(spark, inputs):
    """Return a function that runs a job on the given input rows."""
    return lambda job, **tables: job(spark, inputs(**tables).location)


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return the path to randomly generated tables with many nulls, ties and duplicate keys."""
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))
