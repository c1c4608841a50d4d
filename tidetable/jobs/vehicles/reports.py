"""Top speed per distance segment and timestamp normalization for vehicle reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, when

from tidetable.functions.measures import Measures, count, maximum
from tidetable.functions.time import format_minute, year_month, parse_minute, utc_date
from tidetable.functions.values import is_finite
from tidetable.jobs.datasets import VEHICLE_REPORTS
from tidetable.options import RunOptions
from tidetable.streaming.conditions import IncreaseRule
from tidetable.streaming.job import MicroBatch, StreamJob
from tidetable.streaming.thresholds import emit_threshold_panes


def vehicle_top_speed_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    stretch_m: float = 10_000.0,
) -> DataFrame:
    """Emit a vehicle's top speed for the segment each time it covers more than ``stretch_m`` meters."""
    rule = IncreaseRule("distance_m", stretch_m)
    measures = Measures(
        n_reports=count(), top_speed=maximum(when(is_finite("speed"), col("speed")))
    )

    def process_batch(batch: MicroBatch) -> DataFrame:
        segments = emit_threshold_panes(
            batch.state, batch.rows, ["vehicle_id"], "seq", rule, measures
        )
        return segments.selectExpr(
            "vehicle_id",
            "pane_no AS stretch_no",
            "row.seq",
            "row.distance_m",
            *measures.names,
        )

    job = StreamJob(spark, options)
    reports = job.stream(VEHICLE_REPORTS, data_dir).select(
        "vehicle_id", "seq", "distance_m", "speed"
    )
    valid_reports = reports.filter(
        col("vehicle_id").isNotNull() & is_finite("distance_m")
    )
    return job.stepwise_result("stretches", valid_reports, process_batch, ends=False)


def report_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``report_time`` as UTC and derive the time columns, which are all null if parsing fails."""
    event_ms = col("event_ms")
    reports = VEHICLE_REPORTS.read(spark, data_dir)
    return reports.withColumn("event_ms", parse_minute(col("report_time"))).select(
        "seq",
        timestamp_millis(event_ms).alias("event_ts"),
        event_ms,
        format_minute(event_ms).alias("minute_label"),
        year_month(utc_date(event_ms)).alias("event_month"),
    )
