"""Distribute this library to the executors so they can import it without installing it."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from bedledger.sources.filesystem import FileSystem
from bedledger.sources.scratch import Scratch

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to the Python workers, once per SparkContext."""
    with _lock:
        if spark.sparkContext not in _shipped_contexts:
            path = Scratch(spark).new_path("library") + ".zip"
            fs = FileSystem(spark, path)
            fs.write_bytes(path, _zip_modules())
            spark.sparkContext.addPyFile(fs.absolute(path))
            _shipped_contexts.add(spark.sparkContext)


def _zip_modules() -> bytes:
    package = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
