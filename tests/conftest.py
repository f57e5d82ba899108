"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from offerlake.session import build_session
from offerlake.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_INPUT_OPTIONS, options, write_tables


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster with the optimizing JIT compiler (C2) disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC that observes daylight saving, to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.log.level": "ERROR",
    }
    session = build_session("offerlake-tests", settings)
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with options(spark, LARGE_INPUT_OPTIONS):
        yield


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given input tables and returns the sorted result rows."""

    def run_query(query, **tables) -> list[tuple]:
        rows = map(tuple, query(spark, write_tables(tmp_path, **tables)).collect())
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
