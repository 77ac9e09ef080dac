"""SparkSession setup with recommended settings. Jobs also run on any user-supplied session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# A key with fewer rows than this is never split as a hot key, whatever its share of the table.
MIN_HOT_KEY_ROWS = "spark.chatledger.minHotKeyRows"
# A lookup table that would take more memory than this is shuffled instead of broadcast.
MAX_BROADCAST_BYTES = "spark.chatledger.maxBroadcastBytes"

# Defaults, applied unless the cluster or the caller has set them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming queries keep one state row per account, which is too much for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings, which can only be set before the session starts.
_STARTUP_SETTINGS = {
    # A daily run generates more classes than the default cache size of 100 and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; ``settings`` extend and override the recommended defaults."""
    builder = SparkSession.builder.appName(name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the session's `MIN_HOT_KEY_ROWS` setting."""
    return int(spark.conf.get(MIN_HOT_KEY_ROWS, "20000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the session's `MAX_BROADCAST_BYTES` setting."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))
