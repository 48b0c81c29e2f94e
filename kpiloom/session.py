"""SparkSession builder with the recommended settings for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and resource usage, not results.
RECOMMENDED_SETTINGS = {
    # Split a skewed join even when a later step would have reused its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcasting a dimension under this threshold avoids shuffling the whole fact table.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Use a shuffled hash join when a dimension's partitions are this small, to avoid sorting facts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming deduplication keeps every key in state, which soon outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs and micro-batches repeat the same plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column costs many calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the recommended ones."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
