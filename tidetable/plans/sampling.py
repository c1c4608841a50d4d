"""Sampling for hot key detection. Samples affect query plans, never results."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

HOT_ROWS_SETTING = "spark.tidetable.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000
MAX_FETCHED_ROWS = 1_000_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is worth distributing across multiple tasks."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def bounded_sample(rows: DataFrame, fraction: float, max_rows: int) -> pa.Table:
    """Collect a uniform sample of about ``fraction`` of the rows, downsampled to at most ``max_rows``."""
    while True:
        observation = Observation()
        sample_df = rows.sample(fraction, seed=0).observe(
            observation, expr("count(*) AS n_rows")
        )
        table = sample_df.limit(MAX_FETCHED_ROWS + 1).toArrow()
        if table.num_rows <= MAX_FETCHED_ROWS:
            break
        fraction *= 0.9 * MAX_FETCHED_ROWS / observation.get["n_rows"]
    if table.num_rows <= max_rows:
        return table
    return table.take(random.Random(0).sample(range(table.num_rows), max_rows))
