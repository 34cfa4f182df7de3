"""Spark session configuration for the portfolio jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single unit, concept or author can account for a third of the rows. Split skewed join
    # partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Exact streaming counts keep state for every work and author, which outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative algorithms and streaming queries rerun the same stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "gapfolio", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``config`` extends and overrides ``SESSION_CONFIG``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_CONFIG, **(config or {})})
        .getOrCreate()
    )
