"""SparkSession builder and default configuration for Coachline jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up a checkpoint once its DataFrame is garbage collected; streams create new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("coachline").config(
        map={**SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
