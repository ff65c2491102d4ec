"""Default settings for streaming queries, applied only if not already set on the session."""

from pyspark.sql import SparkSession

from logtally.files import FileStore
from logtally.session import is_local

# Use RocksDB: window state is keyed by client IP and outgrows the heap long before it fills a disk.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's default checkpoint manager spawns several shell commands for each local file it renames.
# Spark's checksums are redundant because Hadoop already writes one for every local file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def default_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    defaults = (
        _local_mode_defaults(spark, checkpoint)
        if is_local(spark)
        else _CLUSTER_DEFAULTS
    )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _local_mode_defaults(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    defaults = {
        # State partitions are never coalesced, and one machine gains nothing from the default 200.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # With an isolated class loader, every query would recompile the same parser.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    if FileStore(spark).qualified(checkpoint).startswith("file:"):
        defaults |= _LOCAL_DISK_DEFAULTS
    return defaults
