"""Sensor statistics: order statistics, averages after eviction, and rollups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_millis, when

from tidetable.functions.measures import Measures, count, maximum, minimum, mean
from tidetable.functions.time import DAY_MS, floor_div
from tidetable.jobs.datasets import SENSOR_READINGS
from tidetable.jobs.sensors.readings import (
    WATERMARK_DELAY,
    ONE_MINUTE,
    SENSOR_KEY,
    filter_timestamped_readings,
)
from tidetable.operators.evictors import (
    IS_RETAINED,
    filter_near_latest,
    keep_newest,
    keep_trailing,
)
from tidetable.operators.quantiles import FREQUENCY, median, mode, value_counts
from tidetable.operators.rollup import BUCKET_MS, WIDTH_MS, AgeRollup
from tidetable.operators.windows import WINDOW_MS, window_columns, window_start
from tidetable.options import RunOptions
from tidetable.streaming.job import LateRowSpec, StreamJob
from tidetable.tables.loading import load_in_order
from tidetable.tables.maintenance import rewrite_matching_files
from tidetable.tables.table import Layout, Table

SENSOR_WINDOW_KEY = (*SENSOR_KEY, WINDOW_MS)


def sensor_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and mode of the temperature per sensor and minute."""
    return _median_and_mode(_read_minute_windows(spark, data_dir))


def sensor_live_median_mode(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Stream the exact median and mode per sensor and minute, computed from value counts.

    On live input, readings that arrive after their window has closed are written to the ``late`` table.
    """
    job = StreamJob(spark, options)
    readings = job.on_event_time(
        filter_timestamped_readings(job.stream(SENSOR_READINGS, data_dir), "seq"), delay
    )
    windowed_readings = ONE_MINUTE.assign(readings)
    # Adding zero normalizes -0.0 to 0.0, so both count as the same value.
    temperature = col("temperature") + 0.0
    agg_exprs = {
        "n_readings": F.count(temperature),
        "median_temperature": F.median(temperature),
        "mode_temperature": F.mode(temperature, deterministic=True),
    }
    results = windowed_readings.groupBy(
        *SENSOR_KEY, *window_columns(windowed_readings)
    ).agg(*[agg_exprs[name].alias(name) for name in agg_exprs])
    late_spec = LateRowSpec(readings, ONE_MINUTE.closes_ms())
    return job.result_with_late(
        "windows", results.select(*SENSOR_KEY, window_start(), *agg_exprs), late_spec
    )


def sensor_evict_count(
    spark: SparkSession, data_dir: str, *, n_rows: int = 10
) -> DataFrame:
    """Average the last ``n_rows`` readings to arrive in each 1-minute window."""
    return _average_retained_readings(
        keep_newest(
            _read_minute_windows(spark, data_dir), SENSOR_WINDOW_KEY, "seq", n_rows
        )
    )


def sensor_evict_time(
    spark: SparkSession, data_dir: str, *, span: str = "10 seconds"
) -> DataFrame:
    """Average the trailing ``span`` of readings in each 1-minute window."""
    return _average_retained_readings(
        keep_trailing(
            _read_minute_windows(spark, data_dir), SENSOR_WINDOW_KEY, "seq", span
        )
    )


def sensor_evict_delta(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.75
) -> DataFrame:
    """Average the readings within ``threshold`` degrees of the last to arrive in each 1-minute window."""
    readings = _read_minute_windows(spark, data_dir)
    return _average_retained_readings(
        filter_near_latest(readings, SENSOR_WINDOW_KEY, "seq", "temperature", threshold)
    )


def sensor_age_rollup(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    as_of: str = "2024-03-02",
    finest: str = "10 seconds",
    coarser: Sequence[tuple[str, str]] = (
        ("24 hours", "5 minutes"),
        ("48 hours", "1 hour"),
    ),
) -> DataFrame:
    """Maintain a time series table that is downsampled to coarser buckets as the data ages.

    Each run loads new readings and downsamples the stored buckets that have crossed an age threshold.
    The table is partitioned by day, so only files for the affected days are rewritten.
    """
    measures = Measures(
        n_readings=count(),
        min_temperature=minimum("temperature"),
        max_temperature=maximum("temperature"),
        avg_temperature=mean("temperature"),
    )
    rollup = AgeRollup(SENSOR_KEY, measures, finest, coarser, as_of)
    layout = Layout(
        partition_by="epoch_day",
        sort_by=(*SENSOR_KEY, BUCKET_MS, WIDTH_MS),
        merge=measures.merge,
    )
    series_table = Table(spark, f"{options.output_folder(spark)}/series", layout)

    def with_day_partition(
        transform: Callable[[DataFrame], DataFrame],
    ) -> Callable[[DataFrame], DataFrame]:
        return lambda df: transform(df).withColumn(
            "epoch_day", floor_div(col(BUCKET_MS), DAY_MS)
        )

    rewrite_matching_files(
        series_table, rollup.has_aged(), with_day_partition(rollup.thin)
    )
    readings = filter_timestamped_readings(SENSOR_READINGS.read(spark, data_dir), "seq")
    load_in_order(
        series_table,
        readings,
        "seq",
        prepare=with_day_partition(rollup.summarize),
        is_merged=True,
        whole_files=True,
    )
    return measures.finish(series_table.read_merged()).select(
        *SENSOR_KEY,
        timestamp_millis(BUCKET_MS).alias("bucket_start"),
        (col(WIDTH_MS) / 1000).cast("int").alias("width_s"),
        *measures.names,
    )


def _read_minute_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ONE_MINUTE.assign(
        filter_timestamped_readings(SENSOR_READINGS.read(spark, data_dir), "seq")
    )


def _median_and_mode(readings: DataFrame) -> DataFrame:
    return (
        value_counts(readings, SENSOR_WINDOW_KEY, "temperature")
        .groupBy(*SENSOR_WINDOW_KEY)
        .agg(
            F.sum(FREQUENCY).alias("n_readings"),
            median("temperature").alias("median_temperature"),
            mode("temperature").alias("mode_temperature"),
        )
        .select(
            *SENSOR_KEY,
            window_start(),
            "n_readings",
            "median_temperature",
            "mode_temperature",
        )
    )


def _average_retained_readings(readings: DataFrame) -> DataFrame:
    is_retained = col(IS_RETAINED)
    measures = Measures(
        n_readings=count(),
        n_kept=count(is_retained),
        avg_temperature=mean(when(is_retained, col("temperature"))),
    )
    return measures.aggregate(readings, SENSOR_WINDOW_KEY).select(
        *SENSOR_KEY, window_start(), *measures.names
    )
