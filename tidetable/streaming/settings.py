"""Spark session configuration for streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidetable.session import WRITE_SETTINGS, is_local, get_shuffle_partitions
from tidetable.streaming.state import MAX_PUSHED_KEYS
from tidetable.tables.folders import Folder

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keep window and join state on disk instead of the heap, and upload only changes at each checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted file system, the default checkpoint file manager spawns several processes per rename,
# and every file already has a checksum.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Spark disables adaptive query execution for streams, but a step runs as a batch query. Its keys are
# looked up individually in the Parquet page indexes of the stored state.
STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHED_KEYS),
}


def get_stream_settings(spark: SparkSession, checkpoint: Folder) -> dict[str, str]:
    """Return the settings for a stream with this checkpoint. Existing session settings override the defaults."""
    defaults = (
        STATE_SETTINGS
        | WRITE_SETTINGS
        | (MOUNTED_CHECKPOINT_SETTINGS if checkpoint.is_local else {})
    )
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if is_local(spark):
        # In local mode, having more state partitions than cores only adds checkpoint files.
        cores = spark.sparkContext.defaultParallelism
        settings["spark.sql.shuffle.partitions"] = str(
            min(cores, get_shuffle_partitions(spark))
        )
    return settings
