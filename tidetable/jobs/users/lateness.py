"""Strategies for handling user events that arrive after their 5-minute window has closed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tidetable.functions.measures import Measures, count, total
from tidetable.jobs.datasets import USER_EVENTS
from tidetable.jobs.users.events import (
    WATERMARK_DELAY,
    FIVE_MINUTES,
    USER_KEY,
    filter_complete_arrival_minutes,
    event_total_measures,
    filter_valid_events,
)
from tidetable.operators.reconcile import keep_latest
from tidetable.operators.windows import WINDOW_MS, Windows, window_start
from tidetable.options import RunOptions
from tidetable.plans.materialize import materialize
from tidetable.streaming.arrivals import WATERMARK_MS, WatermarkTimeline
from tidetable.streaming.closing import closed_windows
from tidetable.streaming.job import MicroBatch, StreamJob
from tidetable.streaming.lateness import is_late, emit_window_updates
from tidetable.streaming.state import State
from tidetable.tables.table import Layout, Load, Table

REVISABLE_WINDOW_LAYOUT = Layout(
    sort_by=(*USER_KEY, WINDOW_MS), merge=partial(keep_latest, order="revision")
)


def allowed_lateness_totals(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    grace: str = "10 minutes",
) -> DataFrame:
    """Update stored window totals with late events within the ``grace`` period, and drop later events."""
    job = StreamJob(spark, options)
    totals_table = job.table("totals", REVISABLE_WINDOW_LAYOUT)
    is_late_event = is_late(FIVE_MINUTES)
    measures = Measures(
        on_time_total=total(when(~is_late_event, col("event_count"))),
        final_total=total("event_count"),
        n_late=count(is_late_event),
    )

    def process_batch(batch: MicroBatch) -> None:
        events = filter_complete_arrival_minutes(batch.state, batch.rows)
        timeline = WatermarkTimeline.of(batch.state, events, WATERMARK_DELAY)
        windowed_events = FIVE_MINUTES.assign(timeline.stamp(events))
        window_updates = emit_window_updates(
            batch.state,
            windowed_events,
            USER_KEY,
            FIVE_MINUTES,
            measures,
            timeline.progress,
            grace,
        )
        batch.emit(
            totals_table,
            window_updates.withColumn("revision", batch.revision),
            is_merged=True,
        )

    job.for_each_batch(
        filter_valid_events(job.stream(USER_EVENTS, data_dir), "arrival_ts"),
        process_batch,
    )
    return job.run().read("totals").select("user_id", window_start(), *measures.names)


def late_rows_side_output(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Aggregate on-time events and route late events to a side output.

    Returns the ``late`` output; window totals are written to ``totals``. Each event goes to
    exactly one of the two.
    """
    job = StreamJob(spark, options)
    totals_table = job.table("totals")
    late_table = job.table("late")
    is_late_event = is_late(FIVE_MINUTES)

    def process_batch(batch: MicroBatch) -> None:
        events = filter_complete_arrival_minutes(batch.state, batch.rows)
        timeline = WatermarkTimeline.of(batch.state, events, WATERMARK_DELAY)
        windowed_events = FIVE_MINUTES.assign(timeline.stamp(events))
        closed_totals = closed_windows(
            batch.state,
            windowed_events.filter(~is_late_event),
            USER_KEY,
            FIVE_MINUTES,
            event_total_measures(),
            timeline.progress,
        )
        batch.emit(
            totals_table, closed_totals.select("user_id", window_start(), "total")
        )
        columns = ["seq", "user_id", "event_ms", "event_count", WATERMARK_MS]
        batch.emit(late_table, windowed_events.filter(is_late_event).select(*columns))

    job.for_each_batch(
        filter_valid_events(job.stream(USER_EVENTS, data_dir), "seq", "arrival_ts"),
        process_batch,
    )
    return job.run().read("late")


def stream_batch_reconcile(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Reconcile streaming totals with batch totals that include late events, and report per hour.

    The ``serving`` table is seeded with the on-time totals a streaming job would have produced.
    Only missing or incorrect windows are upserted, so a rerun finds no differences and changes
    nothing.
    """
    serving_table = Table(
        spark, f"{options.output_folder(spark)}/serving", REVISABLE_WINDOW_LAYOUT
    )
    events = filter_valid_events(USER_EVENTS.read(spark, data_dir), "arrival_ts")
    if not serving_table.parts():
        initial_totals = _on_time_totals(events).withColumn(
            "revision", lit(0).cast("long")
        )
        serving_table.append(initial_totals, Load("stream", 0), is_merged=True)

    serving_totals = serving_table.read_merged().select(
        *USER_KEY, WINDOW_MS, col("total").alias("fast")
    )
    comparison = materialize(
        FIVE_MINUTES.assign(events)
        .unionByName(serving_totals, allowMissingColumns=True)
        .groupBy(*USER_KEY, WINDOW_MS)
        .agg(
            F.max("fast").alias("fast"),
            coalesce(F.sum("event_count"), lit(0)).alias("total"),
        )
    )
    corrections = comparison.filter("fast IS DISTINCT FROM total").drop("fast")
    revision = lit(serving_table.snapshot().version)
    serving_table.append(corrections.withColumn("revision", revision), is_merged=True)
    serving_table.compact_small_parts()

    report_measures = Measures(
        n_windows=count(),
        n_missing=count(col("fast").isNull()),
        n_wrong=count(col("fast") != col("total")),
        fast_total=total("fast"),
        full_total=total("total"),
    )
    hourly_report = Windows("1 hour").aggregate(
        FIVE_MINUTES.as_events(comparison), [], report_measures
    )
    return hourly_report.select(window_start("hour_start"), *report_measures.names)


def _on_time_totals(events: DataFrame) -> DataFrame:
    batched_events = filter_complete_arrival_minutes(State(), events)
    windowed_events = FIVE_MINUTES.assign(
        WatermarkTimeline.of(State(), batched_events, WATERMARK_DELAY).stamp(
            batched_events
        )
    )
    return event_total_measures().aggregate(
        windowed_events.filter(~is_late(FIVE_MINUTES)), [*USER_KEY, WINDOW_MS]
    )
