"""Spark session setup for the CLI. The library itself works with any classic (non-Connect) session."""

from pyspark.sql import SparkSession

STARTUP_CONFIG = {
    "spark.app.name": "platewise",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation slows down building the scoring expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_CONFIG = {
    # Streaming deduplication retains every ID it has seen, so keep the state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. `DEFAULT_CONFIG` applies only to keys not set by `overrides` or the cluster."""
    spark = SparkSession.builder.config(
        map=STARTUP_CONFIG | (overrides or {})
    ).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
