"""Arrival lag monitoring for user events, and early results from incomplete windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    nullif,
    struct,
    timestamp_millis,
    unix_millis,
)

from tidetable.functions.measures import Measures, approx_quantiles, count
from tidetable.functions.time import (
    HOUR_MS,
    MINUTE_MS,
    START_OF_TIME_MS,
    floor_to,
    is_valid_event_time,
)
from tidetable.jobs.datasets import USER_EVENTS
from tidetable.jobs.users.events import (
    WATERMARK_DELAY,
    FIVE_MINUTES,
    batch_ts,
    filter_complete_arrival_minutes,
    filter_valid_events,
)
from tidetable.operators.quantiles import FREQUENCY, percentile, value_counts
from tidetable.operators.windows import WINDOW_MS, window_start
from tidetable.options import RunOptions
from tidetable.plans.materialize import broadcast_if_small
from tidetable.streaming.arrivals import BATCH_MS, WATERMARK_MS, WatermarkTimeline
from tidetable.streaming.state import State
from tidetable.tables.loading import load_in_order
from tidetable.tables.table import Layout, Table

LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def watermark_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and arrival time for each arrival minute."""
    events = filter_complete_arrival_minutes(
        State(), _with_lag(USER_EVENTS.read(spark, data_dir))
    )
    watermarked_events = WatermarkTimeline.of(State(), events, WATERMARK_DELAY).stamp(
        events
    )
    n_behind = count_if(col("event_ms") < col(WATERMARK_MS)).alias("n_behind")
    minute_stats = (
        value_counts(watermarked_events, [BATCH_MS, WATERMARK_MS], "lag_ms", n_behind)
        .groupBy(BATCH_MS, WATERMARK_MS)
        .agg(
            F.sum(FREQUENCY).alias("n_rows"),
            percentile("lag_ms", 50).alias("median_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.sum("n_behind").alias("n_behind"),
        )
        .withColumn(WATERMARK_MS, nullif(WATERMARK_MS, lit(START_OF_TIME_MS)))
    )
    skew = (col(BATCH_MS) - col(WATERMARK_MS)).alias("skew_ms")
    return minute_stats.select(
        batch_ts(),
        "n_rows",
        WATERMARK_MS,
        skew,
        "median_lag_ms",
        "max_lag_ms",
        "n_behind",
    )


def approx_lag_quantiles(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Estimate hourly arrival lag percentiles by merging stored 5-minute quantile sketches."""
    measures = Measures(
        n_rows=count(), lags=approx_quantiles("lag_ms", list(LAG_QUANTILES.values()))
    )
    layout = Layout(sort_by=["period_ms"], merge=measures.merge)
    sketches_table = Table(spark, f"{options.output_folder(spark)}/sketches", layout)
    period = floor_to(unix_millis("arrival_ts"), 5 * MINUTE_MS).alias("period_ms")
    events = _with_lag(USER_EVENTS.read(spark, data_dir))
    load_in_order(
        sketches_table,
        events,
        "seq",
        prepare=lambda df: measures.start(df, [period]),
        whole_files=True,
    )

    hour_start = timestamp_millis(floor_to(col("period_ms"), HOUR_MS)).alias(
        "hour_start"
    )
    quantiles = [
        col("lags")[index].alias(name) for index, name in enumerate(LAG_QUANTILES)
    ]
    return measures.combine(sketches_table.read(), [hour_start]).select(
        "hour_start", "n_rows", *quantiles
    )


def abuse_watch_percentile(
    spark: SparkSession, data_dir: str, *, percent: int = 95
) -> DataFrame:
    """Find each 5-minute window's most active user at the time ``percent``% of its events had arrived."""
    events = FIVE_MINUTES.assign(
        filter_valid_events(USER_EVENTS.read(spark, data_dir), "arrival_ts")
    )
    trigger_times = (
        value_counts(events, [WINDOW_MS], "arrival_ts")
        .groupBy(WINDOW_MS)
        .agg(percentile("arrival_ts", percent).alias("fire_ts"))
    )
    user_counts = (
        events.join(broadcast_if_small(trigger_times), WINDOW_MS)
        .groupBy(WINDOW_MS, "fire_ts", "user_id")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(arrival_ts <= fire_ts) AS n_early"),
        )
    )
    window_stats = user_counts.groupBy(WINDOW_MS, "fire_ts").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_early").alias("n_early"),
        F.min(struct(-col("n_early"), "user_id"))["user_id"].alias("top_user_id"),
        F.max("n_early").alias("top_user_rows"),
    )
    return window_stats.select(
        window_start(), "n_rows", "fire_ts", "n_early", "top_user_id", "top_user_rows"
    )


def _with_lag(events: DataFrame) -> DataFrame:
    lag = (unix_millis("arrival_ts") - col("event_ms")).alias("lag_ms")
    return events.filter(is_valid_event_time("event_ms")).select(
        "seq", "event_ms", "arrival_ts", lag
    )
