"""Aggregations of user events over time windows, session windows and count windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, unix_millis

from tidetable.functions.measures import Measures, count, maximum, minimum, total
from tidetable.functions.time import duration_ms, format_minute
from tidetable.jobs.datasets import USER_EVENTS
from tidetable.jobs.users.events import (
    WATERMARK_DELAY,
    FIVE_MINUTES,
    USER_KEY,
    filter_events_with_user,
    event_total_measures,
    is_valid_event,
    count_and_total_measures,
    filter_valid_events,
)
from tidetable.operators.sessions import timestamp_bounds
from tidetable.operators.windows import EVENT_TIME, WINDOW_MS, Windows, window_start
from tidetable.options import RunOptions
from tidetable.streaming.counting import aggregate_count_windows
from tidetable.streaming.job import LateRowSpec, MicroBatch, StreamJob
from tidetable.streaming.sessions import SESSION_SHIFT_MS, aggregate_closed_sessions
from tidetable.streaming.state import State


def user_count_window_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Sum each user's event counts over 5-minute event-time windows, writing each window once.

    A window closes when event time is ``delay`` past its end, and later rows for it are dropped.
    Events without a user ID or event time go to the ``rejected`` output.
    """
    job = StreamJob(spark, options)
    events = job.stream(USER_EVENTS, data_dir)
    watermarked_events = job.on_event_time(filter_valid_events(events), delay)
    totals = FIVE_MINUTES.aggregate(
        watermarked_events, USER_KEY, event_total_measures()
    )
    label = format_minute(col(WINDOW_MS)).alias("window_label")
    job.write(
        "totals",
        totals.select(label, "user_id", "total"),
        late=LateRowSpec(watermarked_events, FIVE_MINUTES.closes_ms()),
    )
    job.write("rejected", events.filter(~is_valid_event()))
    return job.run().read("totals")


def unkeyed_time_windows(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate traffic across the whole stream in 10-second tumbling windows."""
    job = StreamJob(spark, options)
    windows = Windows("10 seconds")
    events = job.on_event_time(
        job.stream(USER_EVENTS, data_dir).select("event_ms", "event_count"), delay
    )
    traffic = windows.aggregate(events, [], count_and_total_measures()).select(
        window_start(), "n_rows", "total"
    )
    return job.result("traffic", traffic, late=LateRowSpec(events, windows.closes_ms()))


def chained_hourly_peaks(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Roll up per-user 5-minute totals into an hourly count, maximum and sum."""
    job = StreamJob(spark, options)
    events = job.on_event_time(
        filter_valid_events(job.stream(USER_EVENTS, data_dir)), delay
    )
    totals = FIVE_MINUTES.as_events(
        FIVE_MINUTES.aggregate(events, USER_KEY, event_total_measures())
    )
    measures = Measures(
        n_user_windows=count(), peak_total=maximum("total"), total=total("total")
    )
    hourly_stats = Windows("1 hour").aggregate(totals, [], measures)
    peaks = hourly_stats.select(window_start("hour_start"), *measures.names)
    return job.result(
        "hours", peaks, late=LateRowSpec(events, FIVE_MINUTES.closes_ms())
    )


def user_staggered_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate per user in 5-minute windows, offset by user ID so that few windows close at once."""
    windows = Windows("5 minutes", offset_ms=pmod("user_id", lit(300)) * 1000)
    totals = windows.aggregate(
        filter_valid_events(USER_EVENTS.read(spark, data_dir)),
        USER_KEY,
        count_and_total_measures(),
    )
    return totals.select("user_id", window_start(), "n_rows", "total")


def user_sessions(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    gap: str = "30 minutes",
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Sessionize each user's events, ending a session after more than ``gap`` of inactivity.

    On live input, events that arrive too late for their session go to the ``late`` table.
    """
    job = StreamJob(spark, options)
    events = job.on_event_time(
        filter_valid_events(job.stream(USER_EVENTS, data_dir), "seq"),
        delay,
        shift_ms=SESSION_SHIFT_MS,
    )
    closed_sessions = aggregate_closed_sessions(
        events, USER_KEY, gap, count_and_total_measures()
    )
    sessions = closed_sessions.select(
        "user_id", *timestamp_bounds("session"), "n_rows", "total"
    )
    return job.result_with_late(
        "sessions",
        sessions,
        LateRowSpec(events, unix_millis(EVENT_TIME) + duration_ms(gap)),
    )


def user_tumbling_row_windows(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    size: int = 100,
) -> DataFrame:
    """Emit per-user totals over tumbling count windows of ``size`` events."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        measures = Measures(first_seq=minimum("seq"), total=total("event_count"))
        windows = aggregate_count_windows(
            batch.state, batch.rows, USER_KEY, "seq", measures, size
        )
        return windows.selectExpr(
            "user_id", "window_no", "first_seq", "seq AS last_seq", "total"
        )

    job = StreamJob(spark, options)
    events = filter_events_with_user(job.stream(USER_EVENTS, data_dir), "seq")
    return job.stepwise_result("windows", events, process_batch, ends=False)


def user_sliding_row_windows(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    size: int = 100,
    slide: int = 10,
) -> DataFrame:
    """Emit per-user totals over a sliding window of the last ``size`` events, every ``slide`` events."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        windows = aggregate_count_windows(
            batch.state,
            batch.rows,
            USER_KEY,
            "seq",
            count_and_total_measures(),
            size,
            slide,
        )
        return windows.selectExpr(
            "user_id", "window_no", "seq AS last_seq", "n_rows", "total"
        )

    job = StreamJob(spark, options)
    events = filter_events_with_user(job.stream(USER_EVENTS, data_dir), "seq")
    return job.stepwise_result("windows", events, process_batch, ends=False)


def unkeyed_row_windows(
    spark: SparkSession, data_dir: str, *, size: int = 20, slide: int = 10
) -> DataFrame:
    """Emit global totals over a sliding window of the last ``size`` events, every ``slide`` events."""
    events = USER_EVENTS.read(spark, data_dir).select("seq", "event_count")
    windows = aggregate_count_windows(
        State(), events, [], "seq", count_and_total_measures(), size, slide
    )
    return windows.selectExpr("window_no", "seq AS last_seq", "n_rows", "total")
