"""Tumbling, sliding and staggered time windows for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
    when,
    window,
    window_time,
)

from tidetable.functions.measures import Measures
from tidetable.functions.time import duration_ms, floor_to

EVENT_MS = "event_ms"
"""Event time in epoch milliseconds. Every time-based operator reads this column."""

EVENT_TIME = "_event_time"
"""The timestamp column on which a stream's watermark is defined."""

WINDOW_MS = "window_ms"
"""The start of a row's window, in epoch milliseconds."""

CLOSING_WINDOW = "_closing_window"
"""The window column that Spark uses to finalize a streaming aggregate and evict its state."""


def event_time(time_ms: Column) -> Column:
    """Convert epoch milliseconds to the timestamp used for watermarking.

    Spark's watermark starts at the epoch, so older rows would be late before the job started.
    Their timestamps are clamped to 1 ms after the epoch, which does not affect window assignment.
    """
    return timestamp_millis(greatest(time_ms, lit(1)))


@dataclass(frozen=True)
class Windows:
    """Half-open windows of length ``size`` that start every ``slide``, aligned to the epoch.

    Attributes:
        slide: defaults to ``size``. If it is larger, rows in the gaps between windows are dropped.
        offset_ms: shifts the window boundaries, for example by a per-key offset.
    """

    size: str
    slide: str | None = None
    offset_ms: Column | None = None

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.slide_ms <= 0:
            raise ValueError("A window's size and slide must be positive")

    @property
    def size_ms(self) -> int:
        """The window duration in milliseconds."""
        return duration_ms(self.size)

    @property
    def slide_ms(self) -> int:
        """The interval between consecutive window starts, in milliseconds."""
        return duration_ms(self.slide or self.size)

    def end_ms(self) -> Column:
        """Return the exclusive end of a row's assigned window."""
        return col(WINDOW_MS) + self.size_ms

    def last_end_ms(self, time_ms: Column) -> Column:
        """Return the end of the last window that starts at or before ``time_ms``."""
        offset = lit(0) if self.offset_ms is None else self.offset_ms
        return floor_to(time_ms - offset, self.slide_ms) + offset + self.size_ms

    def closes_ms(self) -> Column:
        """Return the watermark at which a streaming row becomes late for all of its windows."""
        return self.last_end_ms(unix_millis(EVENT_TIME))

    def assign(self, df: DataFrame) -> DataFrame:
        """Emit each row once per window that contains it, with the window start in ``WINDOW_MS``.

        Input that already has windows assigned is returned unchanged.
        """
        if WINDOW_MS in df.columns:
            return df
        time_ms = col(EVENT_MS)
        size = self.size_ms
        slide = self.slide_ms
        lookback_ms = (size - 1) // slide * slide
        if self.offset_ms is None:
            last_start = floor_to(time_ms, slide)
        elif EVENT_TIME in df.columns:
            raise ValueError(
                "Spark cannot close shifted windows; use timed_panes or closed_windows"
            )
        else:
            last_start = floor_to(time_ms - self.offset_ms, slide) + self.offset_ms
        first_start = last_start - lookback_ms

        if EVENT_TIME in df.columns:
            closing_window = window(
                EVENT_TIME,
                f"{lookback_ms + slide} milliseconds",
                f"{slide} milliseconds",
            )
            df = df.withColumn(CLOSING_WINDOW, closing_window).drop(EVENT_TIME)
            if lookback_ms:
                # F.window already emits one row per window. Windows that end at or before the epoch
                # close together with the first window that ends after it.
                start = unix_millis(f"{CLOSING_WINDOW}.start")
                first_start = when(start == -lookback_ms, first_start).otherwise(start)
                last_start = least(start, last_start)
        window_starts = explode(
            when(
                first_start <= last_start, sequence(first_start, last_start, lit(slide))
            )
        )
        windowed_df = df.withColumn(
            WINDOW_MS, window_starts if lookback_ms else last_start
        )
        return (
            windowed_df.filter(time_ms < self.end_ms()) if size % slide else windowed_df
        )

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], measures: Measures
    ) -> DataFrame:
        """Aggregate by key and window, or by window alone without keys. Empty windows are omitted.

        A watermarked stream emits each window once, after the watermark passes its end, and
        keeps only partial aggregates in state until then.
        """
        return measures.finish(self.partials(df, keys, measures))

    def partials(
        self, df: DataFrame, keys: Sequence[str], measures: Measures
    ) -> DataFrame:
        """Like :meth:`aggregate`, but return partial aggregates that can be merged further."""
        windowed_df = self.assign(df)
        return measures.start(windowed_df, [*keys, *window_columns(windowed_df)])

    def as_events(self, results_df: DataFrame) -> DataFrame:
        """Set each result's event time to its window's last instant, so it can be windowed again."""
        events_df = results_df.withColumn(EVENT_MS, self.end_ms() - 1)
        if CLOSING_WINDOW in results_df.columns:
            events_df = events_df.withColumn(EVENT_TIME, window_time(CLOSING_WINDOW))
        return events_df.drop(WINDOW_MS, CLOSING_WINDOW)


def window_columns(windowed_df: DataFrame) -> list[str]:
    """Return the names of the columns that identify a row's assigned window."""
    return [name for name in (WINDOW_MS, CLOSING_WINDOW) if name in windowed_df.columns]


def window_start(name: str = "window_start") -> Column:
    """Return the start of a row's assigned window as a timestamp."""
    return timestamp_millis(WINDOW_MS).alias(name)
