"""Shared Spark session and test data fixtures."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_data import EdgeCaseData
from tests.support.settings import LOW_SKEW_THRESHOLD_CONF
from tidetable.session import build_session, overridden

SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a half-hour UTC offset with DST to check that results don't depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}

# The suite runs thousands of tiny queries, so planning, compilation and task startup dominate runtime.
LOW_OVERHEAD_CONF = {
    "spark.default.parallelism": "4",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local SparkSession shared by all tests."""
    session = build_session("local[*]", SPARK_CONF | LOW_OVERHEAD_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case rows for every dataset, including late arrivals, and return the directory."""
    return EdgeCaseData(late=True).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def hot_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that even small groups are split."""
    with overridden(spark, LOW_SKEW_THRESHOLD_CONF):
        yield
