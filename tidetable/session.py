"""Spark session setup, scoped config overrides and the shared folder for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site costs a dozen JVM round trips for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default Parquet timestamp encoding has no statistics, which prevents data skipping on time filters.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Each output partition is written to separate files anyway, so write even small ones in parallel.
PARTITIONED_WRITE_SETTINGS = WRITE_SETTINGS | {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("tidetable")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Local mode falls back to a temporary folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="tidetable-")
        )
    return configured_dir or context.getCheckpointDir()


def new_work_folder(spark: SparkSession) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/tidetable-{uuid.uuid4().hex}"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core, instead of one per folder, within the block."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
