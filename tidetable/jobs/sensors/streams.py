"""Per-sensor streaming aggregations. Each window is written once, when it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.datasource import DataSource

from tidetable.functions.measures import Measures, maximum, minimum
from tidetable.jobs.datasets import SENSOR_READINGS
from tidetable.jobs.sensors.readings import (
    WATERMARK_DELAY,
    ONE_MINUTE,
    SENSOR_KEY,
    average_measures,
    min_max_measures,
    filter_valid_readings,
    filter_timestamped_readings,
)
from tidetable.operators.routing import tag_outputs
from tidetable.operators.windows import Windows, window_start
from tidetable.options import RunOptions
from tidetable.sources.ascending import AscendingSource
from tidetable.streaming.job import LateRowSpec, MicroBatch, StreamJob
from tidetable.streaming.series import compare_across_windows

ONE_SECOND = Windows("1 second")
FIFTEEN_SECONDS = Windows("15 seconds")
PAST_HOUR = Windows("1 hour", slide="15 minutes")


def sensor_min_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Stream each sensor's minimum temperature per 15-second window."""
    measures = Measures(min_temperature=minimum("temperature"))
    return _aggregate_fifteen_second_windows(
        StreamJob(spark, options), data_dir, measures, delay
    )


def sensor_average_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Stream each sensor's average temperature per 15-second window."""
    return _aggregate_fifteen_second_windows(
        StreamJob(spark, options), data_dir, average_measures(), delay
    )


def sensor_sliding_average(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Stream each sensor's average temperature over 1-hour windows that slide every 15 minutes.

    On live input, readings that are late for all their windows are written to the ``late`` table.
    """
    job = StreamJob(spark, options)
    readings = _stream_readings(job, data_dir, delay)
    averages = _aggregate_by_window(readings, PAST_HOUR, average_measures())
    return job.result_with_late(
        "windows", averages, LateRowSpec(readings, PAST_HOUR.closes_ms())
    )


def sensor_high_low_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Stream each sensor's min and max temperature per 5-second window, with the window end time."""
    job = StreamJob(spark, options)
    windows = Windows("5 seconds")
    measures = min_max_measures()
    readings = _stream_readings(job, data_dir, delay)
    end_ms = windows.end_ms().alias("end_ms")
    ranges = windows.aggregate(readings, SENSOR_KEY, measures).select(
        *SENSOR_KEY, *measures.names, end_ms
    )
    return job.result(
        "windows", ranges, late=LateRowSpec(readings, windows.closes_ms())
    )


def sensor_source_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    source: type[DataSource] = AscendingSource,
) -> DataFrame:
    """Average per second from a custom source with ascending event times, so no watermark delay is needed."""
    job = StreamJob(spark, options)
    readings = job.stream_from(
        source,
        "sensor_id string, event_ms bigint, temperature double",
        path=SENSOR_READINGS.path(data_dir),
        time_column="event_ms",
    )
    watermarked_readings = job.on_event_time(
        filter_timestamped_readings(readings), in_order=True
    )
    return job.result(
        "windows",
        _aggregate_by_window(watermarked_readings, ONE_SECOND, average_measures()),
    )


def sensor_processing_time_windows(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    clock: str | None = "arrival_ts",
) -> DataFrame:
    """Average readings over 1-second tumbling and 1-hour sliding processing-time windows.

    ``clock`` names the column holding the recorded processing time. If None, the system clock is used.
    """
    job = StreamJob(spark, options)
    readings = job.on_processing_time(
        filter_valid_readings(job.stream(SENSOR_READINGS, data_dir), "arrival_ts"),
        clock,
    )
    tumbling, sliding = (
        _aggregate_by_window(readings, windows, average_measures()).select(
            lit(kind).alias("window_kind"), "*"
        )
        for kind, windows in (("tumbling", ONE_SECOND), ("sliding", PAST_HOUR))
    )
    return job.result("windows", tumbling.unionByName(sliding))


def sensor_tagged_outputs(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    hot_above: float = 80.0,
    swing_above: float = 5.25,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Route each minute's temperature range to ``main`` and, above their thresholds, to ``hot`` and ``swing``.

    The output is partitioned by tag, and all partitions are written in a single commit.
    """
    job = StreamJob(spark, options)
    min_temp = col("min_temperature")
    max_temp = col("max_temperature")
    tag_conditions = {
        "main": lit(True),
        "hot": max_temp > hot_above,
        "swing": max_temp - min_temp > swing_above,
    }
    ranges = _aggregate_by_window(
        _stream_readings(job, data_dir, delay), ONE_MINUTE, min_max_measures()
    )
    return job.result(
        "windows",
        tag_outputs(ranges, "output_tag", tag_conditions),
        partition_by=["output_tag"],
    )


def sensor_keyed_state(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Compare each sensor's maximum per 15-second window with its previous and running maximums."""
    measures = Measures(high=maximum("temperature"))

    def process_batch(batch: MicroBatch) -> DataFrame:
        return compare_across_windows(
            batch.state, batch.rows, SENSOR_KEY, measures
        ).select(
            "sensor_id",
            window_start(),
            "window_no",
            col("current.high").alias("max_temperature"),
            col("previous.high").alias("previous_max"),
            col("running.high").alias("record_max"),
            expr("earlier.high IS NULL OR current.high > earlier.high").alias(
                "is_record"
            ),
        )

    job = StreamJob(spark, options)
    partial_aggregates = FIFTEEN_SECONDS.partials(
        _stream_readings(job, data_dir, delay), SENSOR_KEY, measures
    )
    return job.stepwise_result("windows", partial_aggregates, process_batch, ends=False)


def _stream_readings(job: StreamJob, data_dir: str, delay: str) -> DataFrame:
    return job.on_event_time(
        filter_timestamped_readings(job.stream(SENSOR_READINGS, data_dir)), delay
    )


def _aggregate_fifteen_second_windows(
    job: StreamJob, data_dir: str, measures: Measures, delay: str
) -> DataFrame:
    readings = _stream_readings(job, data_dir, delay)
    results = _aggregate_by_window(readings, FIFTEEN_SECONDS, measures)
    return job.result(
        "windows", results, late=LateRowSpec(readings, FIFTEEN_SECONDS.closes_ms())
    )


def _aggregate_by_window(
    readings: DataFrame, windows: Windows, measures: Measures
) -> DataFrame:
    results = windows.aggregate(readings, SENSOR_KEY, measures)
    return results.select(*SENSOR_KEY, window_start(), *measures.names)
