"""Spark session setup tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoint files. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep per-customer state on disk, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load compiles a few hundred stages. Cache them all so the next batch avoids recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cap file listing tasks. Spark would otherwise launch one per explicit file path.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Per-session class loaders slow every task and force each stream to recompile its stages.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillhouse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Master, resources and ``spark.checkpoint.dir`` are left to the cluster or ``overrides``."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
