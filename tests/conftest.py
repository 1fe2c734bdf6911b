"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bedledger.jobs.creation import create_tables
from bedledger.session import build_session
from bedledger.sources.store import Store
from tests import awkward_tables
from tests.building import write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator:
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return awkward_tables.generate_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_folder(awkward, tmp_path_factory) -> str:
    return write_tables(awkward, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(awkward, tmp_path_factory) -> str:
    return write_tables(
        {name: [] for name in awkward}, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store initialized with its three empty tables."""
    empty_store = Store(spark, str(tmp_path / "store"))
    create_tables(empty_store)
    return empty_store
