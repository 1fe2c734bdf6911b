"""Sandbox stores and output folders for dry runs of jobs."""

from pyspark.sql import SparkSession

from bedledger.jobs.creation import attach_tables
from bedledger.schemas import STORED_TABLES
from bedledger.sources.scratch import Scratch
from bedledger.sources.store import Store
from bedledger.sources.tables import open_tables


def new_sandbox_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the checkpoint folder."""
    return Scratch(spark).new_path(label)


def create_empty_store(spark: SparkSession) -> Store:
    """Create a sandbox store with no tables."""
    return Store(spark, new_sandbox_path(spark, "store"))


def create_sandbox_store(spark: SparkSession, folder: str) -> Store:
    """Create a sandbox store from the folder's three stored tables without copying them."""
    store = create_empty_store(spark)
    attach_tables(store, open_tables(spark, folder, *STORED_TABLES))
    return store
