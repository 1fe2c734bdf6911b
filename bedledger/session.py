"""SparkSession configuration shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One sender can dominate a feed; splitting the skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile methods above this size, so have Spark fall back to smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates more classes than the default codegen cache holds, so each micro-batch
    # would otherwise recompile them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session; the master and resource settings come from `spark-submit`."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("bedledger").config(map=settings).getOrCreate()
