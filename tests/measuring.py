"""Measure shuffle write size from Spark's shuffle files on local disk."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def start_shuffle_meter(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the total bytes in shuffle files written since this call."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    return lambda: sum(map(_get_file_size, list_shuffle_files() - existing_files))


def _get_file_size(file: Path) -> int:
    try:
        return file.stat().st_size
    except FileNotFoundError:
        return 0
