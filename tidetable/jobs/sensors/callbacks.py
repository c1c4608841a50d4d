"""Sensor jobs that implement window logic with Python callbacks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from operator import attrgetter
from statistics import fmean, median_low
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidetable.functions.measures import Measures, count, maximum
from tidetable.jobs.datasets import SENSOR_READINGS
from tidetable.jobs.sensors.readings import (
    WATERMARK_DELAY,
    ONE_MINUTE,
    SENSOR_KEY,
    filter_timestamped_readings,
)
from tidetable.operators.callbacks import (
    Aggregator,
    WindowBounds,
    aggregate_with,
    apply_to_windows,
    evaluate_panes_with_eviction,
)
from tidetable.operators.evictors import IS_RETAINED, keep_newest
from tidetable.operators.windows import WINDOW_MS, Windows, window_start
from tidetable.options import RunOptions
from tidetable.streaming.arrivals import (
    BATCH_MS,
    WATERMARK_MS,
    WatermarkTimeline,
    arrival_batches,
)
from tidetable.streaming.closing import emit_closed_window_rows, is_late_for_all_windows
from tidetable.streaming.job import LateRowSpec, MicroBatch, StreamJob
from tidetable.streaming.triggers import (
    END_MS,
    DeltaTrigger,
    PurgingTrigger,
    aggregate_windows_with,
    emit_triggered_panes,
)

ONE_HOUR = Windows("1 hour")
N_PEAKS = 3
MIN_RUN = 3
OUTLIER_DEGREES = 5.25
N_CARRIED_OVER = 3

PeakAccumulator = tuple[int, list[float]]
"""The reading count and the top ``N_PEAKS`` temperatures."""


def merge_peaks(first: PeakAccumulator, second: PeakAccumulator) -> PeakAccumulator:
    """Merge two accumulators, summing their counts and keeping the top ``N_PEAKS`` temperatures."""
    return first[0] + second[0], sorted(first[1] + second[1])[-N_PEAKS:]


PEAK_MEAN = Aggregator(
    create=lambda: (0, []),
    add=lambda acc, reading: merge_peaks(acc, (1, [reading.temperature])),
    merge=merge_peaks,
    result=lambda acc: (acc[0], fmean(acc[1])),
    schema="n_readings bigint, peak_mean double",
)


def sensor_custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each sensor's three highest temperatures per hour using a mergeable aggregator."""
    readings = ONE_HOUR.assign(
        filter_timestamped_readings(SENSOR_READINGS.read(spark, data_dir))
    ).drop("event_ms")
    peak_means = aggregate_with(readings, [*SENSOR_KEY, WINDOW_MS], PEAK_MEAN)
    return peak_means.select(*SENSOR_KEY, window_start(), "n_readings", "peak_mean")


def sensor_coldest_reading(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Stream each sensor's hourly minimum temperature and its event time using a pairwise reduce."""
    min_aggregator = Aggregator.from_reduce(
        min, "temperature double, event_ms bigint, seq bigint"
    )
    job = StreamJob(spark, options)
    readings = job.on_event_time(
        filter_timestamped_readings(job.stream(SENSOR_READINGS, data_dir), "seq"), delay
    )
    min_readings = aggregate_windows_with(
        readings, SENSOR_KEY, ONE_HOUR, min_aggregator
    )
    results = min_readings.select(*SENSOR_KEY, END_MS, "temperature", "event_ms", "seq")
    return job.result_with_late(
        "windows", results, LateRowSpec(readings, ONE_HOUR.closes_ms())
    )


def sensor_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    degrees: float = 2.0,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Alert when the temperature rises or falls by more than ``degrees`` within a 1-minute window.

    The baseline is the first reading to arrive in the window and is reset on each alert.
    """
    drift_trigger = PurgingTrigger(
        DeltaTrigger(
            attrgetter("temperature"), lambda old, new: abs(new - old), degrees
        )
    )
    latest_aggregator = Aggregator(
        create=tuple,
        add=lambda _, reading: (reading.seq, reading.temperature),
        merge=max,
        result=tuple,
        schema="seq bigint, temperature double",
    )
    job = StreamJob(spark, options)
    readings = job.on_event_time(
        filter_timestamped_readings(job.stream(SENSOR_READINGS, data_dir), "seq"), delay
    )
    panes = emit_triggered_panes(
        readings, SENSOR_KEY, "seq", ONE_MINUTE, drift_trigger, latest_aggregator
    )
    alerts = panes.select(*SENSOR_KEY, window_start(), "pane_no", "seq", "temperature")
    return job.result_with_late(
        "alerts", alerts, LateRowSpec(readings, ONE_MINUTE.closes_ms())
    )


def rising_runs(
    key: tuple, window: WindowBounds, readings: Iterator[Any]
) -> Iterator[tuple]:
    """Yield the first ``seq``, length and endpoints of each strictly increasing run of at least ``MIN_RUN`` readings."""
    first = last = next(readings)
    run_length = 1
    for reading in chain(readings, [None]):
        if reading and reading.temperature > last.temperature:
            last, run_length = reading, run_length + 1
            continue
        if run_length >= MIN_RUN:
            yield first.seq, run_length, first.temperature, last.temperature
        first, last, run_length = reading, reading, 1


def sensor_custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of increasing temperature in each 1-minute window using a full-window function."""
    readings = filter_timestamped_readings(SENSOR_READINGS.read(spark, data_dir), "seq")
    schema = "first_seq bigint, n_readings bigint, first_temperature double, last_temperature double"
    runs = apply_to_windows(
        readings, SENSOR_KEY, ONE_MINUTE, ["event_ms", "seq"], rising_runs, schema
    )
    return runs.select(
        *SENSOR_KEY,
        window_start(),
        "first_seq",
        "n_readings",
        "first_temperature",
        "last_temperature",
    )


def range_and_largest_step(
    key: tuple, window: WindowBounds, readings: Iterator[Any]
) -> Iterator[tuple]:
    """Yield the min and max temperature and the largest absolute change between consecutive readings."""
    temperatures = [reading.temperature for reading in readings]
    yield min(temperatures), max(temperatures), max(
        (abs(new - old) for old, new in pairwise(temperatures)), default=None
    )


def sensor_full_window_job(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    windows: Windows = Windows("1 minute", slide="10 seconds"),
    evict: Callable[[DataFrame, Sequence[str]], DataFrame] = partial(
        keep_newest, order="seq", n_rows=10
    ),
    function: Callable[
        [tuple, WindowBounds, Iterator[Any]], Iterable[tuple]
    ] = range_and_largest_step,
    schema: str = "min_temperature double, max_temperature double, max_step double",
    delay: str = "2 minutes",
) -> DataFrame:
    """Evict readings from each sliding window as it closes, then apply a function to the retained rows.

    ``evict`` is any callable that flags the rows to retain, such as those in ``operators.evictors``. The
    watermark advances per 1-minute arrival batch. Results are written to the ``main`` table, and readings
    that are late for all their windows to ``late``. Returns the union of both, labeled by ``output_tag``.
    """
    job = StreamJob(spark, options)
    group_keys = [*SENSOR_KEY, WINDOW_MS]
    main_table = job.table("main")
    late_table = job.table("late")

    def process_batch(batch: MicroBatch) -> None:
        readings = arrival_batches(batch.state, batch.rows, "_arrival", "1 minute")
        timeline = WatermarkTimeline.of(batch.state, readings, delay)
        watermarked_rows = batch.state.cache(timeline.stamp(readings).drop(BATCH_MS))
        batch.emit(
            late_table,
            watermarked_rows.filter(is_late_for_all_windows(windows)).drop(
                WATERMARK_MS
            ),
        )

        closed_window_rows = emit_closed_window_rows(
            batch.state, watermarked_rows.drop("arrival_ts"), windows, timeline.progress
        )
        retained_rows = (
            evict(closed_window_rows, group_keys).filter(IS_RETAINED).drop(IS_RETAINED)
        )
        results = apply_to_windows(
            retained_rows, SENSOR_KEY, windows, ["event_ms", "seq"], function, schema
        )
        joined = (
            Measures(seq=maximum("seq"), n_readings=count())
            .aggregate(closed_window_rows, group_keys)
            .join(results, group_keys)
        )
        batch.emit(
            main_table,
            joined.select(
                *SENSOR_KEY, window_start(), *joined.columns[len(group_keys) :]
            ),
        )

    readings = filter_timestamped_readings(
        job.stream(SENSOR_READINGS, data_dir), "seq", "arrival_ts"
    )
    job.for_each_batch(
        readings.withColumn("_arrival", col("arrival_ts")), process_batch
    ).run()
    late_rows = late_table.read().selectExpr("'late' AS output_tag", *SENSOR_KEY, "seq")
    return (
        main_table.read()
        .selectExpr("'main' AS output_tag", "*")
        .unionByName(late_rows, allowMissingColumns=True)
    )


def without_outliers(readings: list) -> list:
    """Return the readings within ``OUTLIER_DEGREES`` of the low median temperature."""
    median_temperature = median_low(reading.temperature for reading in readings)
    return [
        reading
        for reading in readings
        if abs(reading.temperature - median_temperature) <= OUTLIER_DEGREES
    ]


def sensor_custom_evictor(
    spark: SparkSession, data_dir: str, *, every: int = 10
) -> DataFrame:
    """Average each 1-minute window once per ``every`` readings.

    Outliers are evicted before averaging; the latest ``N_CARRIED_OVER`` readings are kept for the next pane.
    """
    panes = evaluate_panes_with_eviction(
        filter_timestamped_readings(SENSOR_READINGS.read(spark, data_dir), "seq"),
        SENSOR_KEY,
        ONE_MINUTE,
        "seq",
        every,
        evaluate=lambda buffer: (
            len(buffer),
            fmean([reading.temperature for reading in buffer]),
        ),
        schema="n_kept bigint, avg_temperature double",
        evict_before=without_outliers,
        evict_after=lambda buffer: buffer[-N_CARRIED_OVER:],
    )
    return panes.select(
        *SENSOR_KEY, window_start(), "pane_no", "n_kept", "avg_temperature"
    )
