"""Shared helpers for the user jobs. Events are not deduplicated, and a null ``event_count`` counts as 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_millis

from tidetable.functions.measures import Measures, count, total
from tidetable.functions.time import is_valid_event_time
from tidetable.operators.windows import Windows
from tidetable.streaming.arrivals import BATCH_MS, arrival_batches
from tidetable.streaming.state import State

USER_KEY = ("user_id",)
FIVE_MINUTES = Windows("5 minutes")
TWO_MINUTES = Windows("2 minutes")

WATERMARK_DELAY = "2 minutes"
"""How long, in event time, the jobs wait for out-of-order rows."""

ARRIVAL_PERIOD = "1 minute"


def is_valid_event() -> Column:
    """Return whether an event has a non-null user ID and a valid event time."""
    return col("user_id").isNotNull() & is_valid_event_time("event_ms")


def filter_valid_events(events: DataFrame, *columns: str) -> DataFrame:
    """Keep valid events, selecting the user ID, event time, event count and ``columns``."""
    return events.filter(is_valid_event()).select(
        "user_id", "event_ms", "event_count", *columns
    )


def filter_events_with_user(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Keep events with a user ID regardless of event time, selecting the ID, event count and ``columns``."""
    return events.filter("user_id IS NOT NULL").select(
        "user_id", "event_count", *columns
    )


def filter_complete_arrival_minutes(state: State, events: DataFrame) -> DataFrame:
    """Return the events whose 1-minute arrival batch is complete."""
    return arrival_batches(state, events, "arrival_ts", ARRIVAL_PERIOD)


def batch_ts() -> Column:
    """Return the start timestamp of a row's 1-minute arrival batch."""
    return timestamp_millis(BATCH_MS).alias("batch_ts")


def event_total_measures() -> Measures:
    """Return a measure that sums ``event_count`` as ``total``."""
    return Measures(total=total("event_count"))


def count_and_total_measures() -> Measures:
    """Return measures for the row count (``n_rows``) and the sum of ``event_count`` (``total``)."""
    return Measures(n_rows=count(), total=total("event_count"))
