"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from hourcast.plans.preprocess import preprocess
from hourcast.session import session_builder
from hourcast.sources.tables import read_table
from tests.awkward import write_edge_case_tables

JVM_OPTIONS = "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g"


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def pytest_addoption(parser):
    parser.addoption(
        "--slow", action="store_true", help="also run every query in every scenario"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--slow"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("slow")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("slow")]


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("hourcast-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Thousands of tiny jobs fill the default JVM code cache and do not benefit from concurrent GC.
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sample_features(spark, sample_dir, tmp_path_factory):
    return preprocess(
        read_table(spark, sample_dir, "rental_hours"),
        str(tmp_path_factory.mktemp("features")),
    )


@pytest.fixture(scope="session")
def awkward_features(spark, awkward_dir, tmp_path_factory):
    return preprocess(
        read_table(spark, awkward_dir, "rental_hours"),
        str(tmp_path_factory.mktemp("features")),
    )
