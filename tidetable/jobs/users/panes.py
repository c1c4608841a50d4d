"""Window panes for user events: early and periodic results, late updates and retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length, timestamp_millis

from tidetable.functions.measures import Measures, count, total
from tidetable.functions.time import duration_ms
from tidetable.jobs.datasets import USER_EVENTS
from tidetable.jobs.users.events import (
    ARRIVAL_PERIOD,
    WATERMARK_DELAY,
    FIVE_MINUTES,
    TWO_MINUTES,
    USER_KEY,
    filter_events_with_user,
    batch_ts,
    filter_complete_arrival_minutes,
    event_total_measures,
    is_valid_event,
    filter_valid_events,
)
from tidetable.operators.sessions import timestamp_bounds
from tidetable.operators.windows import WINDOW_MS, window_start
from tidetable.options import RunOptions
from tidetable.streaming.arrivals import BATCH_MS
from tidetable.streaming.conditions import (
    PredicateCondition,
    PatternCondition,
    VolumeCondition,
)
from tidetable.streaming.counting import emit_count_panes
from tidetable.streaming.job import MicroBatch, StreamJob
from tidetable.streaming.panes import (
    TICK_MS,
    batch_panes,
    event_time_panes,
    timed_panes,
    with_retractions,
)
from tidetable.streaming.sessions import (
    emit_session_changes,
    emit_timed_session_changes,
)
from tidetable.streaming.thresholds import emit_threshold_panes
from tidetable.streaming.views import AggregateView

USER_WINDOW_KEY = (*USER_KEY, WINDOW_MS)


def user_count_continuous_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    every: str = "2 minutes",
) -> DataFrame:
    """Emit each 5-minute window's cumulative total at event-time intervals to provide early results."""
    return _emit_periodic_totals(
        StreamJob(spark, options), data_dir, every, purge=False
    )


def user_count_purging_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    every: str = "2 minutes",
) -> DataFrame:
    """Emit each 5-minute window's increment at event-time intervals, purging the window each time."""
    return _emit_periodic_totals(StreamJob(spark, options), data_dir, every, purge=True)


def _emit_periodic_totals(
    job: StreamJob, data_dir: str, interval: str, purge: bool
) -> DataFrame:
    def process_batch(batch: MicroBatch) -> DataFrame:
        events = filter_complete_arrival_minutes(batch.state, batch.rows)
        panes = event_time_panes(
            batch.state,
            events,
            USER_KEY,
            "seq",
            FIVE_MINUTES,
            event_total_measures(),
            WATERMARK_DELAY,
            interval,
            purge=purge,
        )
        tick_ts = timestamp_millis(TICK_MS).alias("tick_ts")
        return panes.select("user_id", window_start(), tick_ts, "total")

    events = filter_valid_events(job.stream(USER_EVENTS, data_dir), "seq", "arrival_ts")
    return job.stepwise_result("panes", events, process_batch)


def user_periodic_panes(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Emit each active user's increment and running total after every arrival minute."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        events = filter_complete_arrival_minutes(batch.state, batch.rows)
        return batch_panes(
            batch.state, events, USER_KEY, event_total_measures()
        ).select(
            "user_id",
            timestamp_millis(col(BATCH_MS) + duration_ms(ARRIVAL_PERIOD)).alias(
                "fire_ts"
            ),
            col("pane.total").alias("pane_total"),
            col("running.total").alias("running_total"),
        )

    job = StreamJob(spark, options)
    events = filter_events_with_user(job.stream(USER_EVENTS, data_dir), "arrival_ts")
    return job.stepwise_result("panes", events, process_batch)


def user_count_trigger_panes(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    every: int = 2,
) -> DataFrame:
    """Emit a pane each time a user's 5-minute window receives ``every`` rows, regardless of time."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        events = FIVE_MINUTES.assign(batch.rows)
        return emit_count_panes(
            batch.state, events, USER_WINDOW_KEY, "seq", event_total_measures(), every
        ).select(
            "user_id",
            window_start(),
            "pane_no",
            "seq",
            col("pane.total").alias("pane_total"),
            col("running.total").alias("running_total"),
        )

    job = StreamJob(spark, options)
    return job.stepwise_result(
        "panes",
        filter_valid_events(job.stream(USER_EVENTS, data_dir), "seq"),
        process_batch,
        ends=False,
    )


def user_early_ontime_late_panes(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Emit early estimates, one on-time result and late corrections for each 2-minute window."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        events = filter_complete_arrival_minutes(batch.state, batch.rows)
        panes = timed_panes(
            batch.state, events, USER_KEY, TWO_MINUTES, event_total_measures(), delay
        )
        return panes.select("user_id", window_start(), batch_ts(), "timing", "total")

    job = StreamJob(spark, options)
    events = filter_valid_events(job.stream(USER_EVENTS, data_dir), "arrival_ts")
    return job.stepwise_result("panes", events, process_batch)


def user_window_retractions(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Emit 2-minute window totals as a changelog in which each update retracts the previous total.

    Downstream stages can regroup the results by any key without double counting events.
    """

    def process_batch(batch: MicroBatch) -> DataFrame:
        events = TWO_MINUTES.assign(
            filter_complete_arrival_minutes(batch.state, batch.rows)
        )
        changes = with_retractions(
            batch_panes(batch.state, events, USER_WINDOW_KEY, event_total_measures())
        )
        return changes.select("user_id", window_start(), batch_ts(), "sign", "total")

    job = StreamJob(spark, options)
    events = filter_valid_events(job.stream(USER_EVENTS, data_dir), "arrival_ts")
    return job.stepwise_result("changes", events, process_batch)


def user_activity_levels(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Maintain a histogram of users by number of events (1, 2-3, 4-7, ...) per 5-minute window.

    A late event can move a user to a higher bucket. Retracting their previous result removes them
    from the old bucket, so each user is counted once. ``min_events`` is the bucket's lower bound.
    """
    job = StreamJob(spark, options)
    levels_view = AggregateView(
        job, "levels", [WINDOW_MS, "min_events"], Measures(n_users=total("sign"))
    )

    def process_batch(batch: MicroBatch) -> None:
        # The view does not depend on batch boundaries, so treat each micro-batch as one arrival batch.
        events = FIVE_MINUTES.assign(batch.rows).withColumn(BATCH_MS, batch.revision)
        changes = with_retractions(
            batch_panes(batch.state, events, USER_WINDOW_KEY, Measures(n_rows=count()))
        )
        levels_view.add(
            batch,
            changes.withColumn(
                "min_events", expr("shiftleft(1L, length(bin(n_rows)) - 1)")
            ),
        )

    job.for_each_batch(
        filter_valid_events(job.stream(USER_EVENTS, data_dir)),
        process_batch,
        ends=False,
    ).run()
    return (
        levels_view.read()
        .filter("n_users > 0")
        .select(window_start(), "min_events", "n_users")
    )


def user_session_retractions(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    gap: str = "1 minute",
) -> DataFrame:
    """Emit session totals every minute, retracting sessions that new or late rows extend or merge."""

    def process_batch(batch: MicroBatch) -> DataFrame:
        events = filter_complete_arrival_minutes(batch.state, batch.rows)
        sum_columns = {"n_rows": lit(1), "total": col("event_count")}
        changes = emit_session_changes(batch.state, events, USER_KEY, gap, sum_columns)
        return changes.select(
            "user_id", batch_ts(), *timestamp_bounds("session"), *sum_columns, "sign"
        )

    job = StreamJob(spark, options)
    events = filter_valid_events(job.stream(USER_EVENTS, data_dir), "arrival_ts")
    return job.stepwise_result("changes", events, process_batch)


def user_session_timed_retractions(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    gap: str = "1 minute",
    lateness: str = "10 minutes",
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Emit early, on-time and late session totals with retractions, within the allowed ``lateness``.

    After that, the session's state is evicted and further events for it go to the ``late`` table.
    """
    job = StreamJob(spark, options)
    late_table = job.table("late")

    def process_batch(batch: MicroBatch) -> DataFrame:
        events = filter_complete_arrival_minutes(batch.state, batch.rows)
        sum_columns = {"n_rows": lit(1), "total": col("event_count")}
        changes, late_events = emit_timed_session_changes(
            batch.state, events, USER_KEY, gap, sum_columns, delay, lateness
        )
        batch.emit(
            late_table,
            late_events.drop(BATCH_MS).withColumnRenamed("_arrived", "arrival_ts"),
        )
        return changes.select(
            "user_id",
            batch_ts(),
            *timestamp_bounds("session"),
            "timing",
            *sum_columns,
            "sign",
        )

    events = (
        job.stream(USER_EVENTS, data_dir)
        .filter(is_valid_event())
        .withColumn("_arrived", col("arrival_ts"))
    )
    return job.stepwise_result("changes", events, process_batch)


def user_data_driven_panes(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    max_bytes: int = 1024,
) -> DataFrame:
    """Emit a user's pending pane on a logout, two consecutive errors or ``max_bytes`` of ``detail`` data."""
    is_error = col("event_kind") == "error"
    trigger_condition = (
        PredicateCondition("marker", col("event_kind") == "logout")
        | PatternCondition("pattern", is_error, is_error)
        | VolumeCondition("bytes", "size", max_bytes)
    )
    measures = Measures(
        n_rows=count(), n_bytes=total("size"), total=total("event_count")
    )

    def process_batch(batch: MicroBatch) -> DataFrame:
        panes = emit_threshold_panes(
            batch.state, batch.rows, USER_KEY, "seq", trigger_condition, measures
        )
        return panes.selectExpr(
            "user_id", "pane_no", "row.seq AS last_seq", "reason", *measures.names
        )

    job = StreamJob(spark, options)
    detail_bytes = octet_length("detail").alias("size")
    events = filter_events_with_user(
        job.stream(USER_EVENTS, data_dir), "seq", "event_kind", detail_bytes
    )
    return job.stepwise_result("panes", events, process_batch, ends=False)
