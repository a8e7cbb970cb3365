"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Date-partitioned writes have per-file overhead, so even a small table should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Streaming state is retained indefinitely to avoid dropping late rows, so it outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh or micro-batch generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Published tables are partitioned by day. List a few years of partitions without a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and resources are left to spark-submit or `settings`."""
    builder = SparkSession.builder.appName("searchtide")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
