"""Intermediate tables stored in the cluster's shared checkpoint directory."""

import copy
import functools
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from bedledger.errors import SetupError
from bedledger.sources.filesystem import FileSystem


class Scratch:
    """A new folder of its own under `spark.checkpoint.dir`.

    Used in a `with` block, it removes that folder at the end. Functions that return a lazy
    DataFrame leave it in place, as Spark leaves a checkpoint.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = f"{_shared_scratch_dir(spark)}/bedledger-{uuid.uuid4().hex}"
        self._codec: str | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        FileSystem(self.spark, self._folder).remove_folder(self._folder)

    def new_path(self, prefix: str) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{prefix}-{uuid.uuid4().hex[:12]}"

    def for_text(self) -> Self:
        """Return a copy that shares this directory but uses zstd, for large text-heavy tables."""
        zstd_scratch = copy.copy(self)
        zstd_scratch._codec = "zstd"
        return zstd_scratch

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back.

        This truncates its lineage in a way that survives executor loss. It also helps downstream
        joins: Spark knows the table's actual size when deciding whether to broadcast, and it can
        split a skewed partition, which it cannot do against the direct output of an aggregation.
        """
        path = self.new_path("table")
        df.write.parquet(path, compression=self._codec)
        return self.spark.read.schema(df.schema).parquet(path)


def _shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return _local_scratch_dir()
    raise SetupError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


@functools.cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="bedledger-")
