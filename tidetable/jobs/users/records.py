"""Row-level validation, enrichment, splitting and sampling of user events."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros

from tidetable.functions.time import DAY_MS, floor_div
from tidetable.jobs.datasets import USER_DIRECTORY, USER_EVENTS, VIDEO_PLAYS
from tidetable.operators.callbacks import flat_map
from tidetable.operators.joins import lookup_join, split_by_membership
from tidetable.operators.keyed import sample_by_key
from tidetable.operators.routing import OUTCOME, Check, apply_checks, build_check_report
from tidetable.options import RunOptions
from tidetable.plans.salting import HotKeys
from tidetable.streaming.job import StreamJob


def event_checks() -> list[Check]:
    """Return the data quality checks for user events.

    A valid event has a user ID, an event time and a non-negative count, and arrives no earlier
    than its event time and at most one day after it.
    """
    event_ms = col("event_ms")
    arrival_us = unix_micros("arrival_ts")
    is_future = event_ms > floor_div(arrival_us, 1000)
    is_stale = event_ms < floor_div(arrival_us + 999, 1000) - DAY_MS
    return [
        Check("user", col("user_id").isNull()),
        Check("time", event_ms.isNull()),
        Check("count", expr("event_count IS NULL OR event_count < 0")),
        Check("clock", is_future | is_stale),
    ]


def user_event_checks(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Validate events and report pass and fail counts for each check.

    The ``checked`` output has one partition for valid events and one for each check's failures.
    All partitions are written in a single commit, so their row counts always sum to the input's.
    """
    job = StreamJob(spark, options)
    checks = event_checks()
    checked_events = apply_checks(job.stream(USER_EVENTS, data_dir), checks)
    return build_check_report(
        job.result("checked", checked_events, partition_by=[OUTCOME]), checks
    )


def user_event_lookup(
    spark: SparkSession, data_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    """Enrich the event stream with name and age band from the user directory; ``listed`` flags matches."""
    job = StreamJob(spark, options)
    hot_keys = HotKeys.find(USER_EVENTS.read(spark, data_dir), "user_id")
    events = job.stream(USER_EVENTS, data_dir).select(
        "seq", "user_id", "event_ms", "event_count"
    )
    enriched_events = lookup_join(
        events, USER_DIRECTORY.read(spark, data_dir), hot_keys, "listed"
    )
    return job.result(
        "enriched",
        enriched_events.select(*events.columns, "listed", "user_name", "age_band"),
    )


def user_event_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each event with ``in_set``, which indicates whether its user has played a video."""
    events = USER_EVENTS.read(spark, data_dir).select("seq", "user_id", "event_count")
    split = split_by_membership(
        events, VIDEO_PLAYS.read(spark, data_dir), HotKeys.find(events, "user_id")
    )
    return split.flagged.select(*events.columns, "in_set")


def user_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1
) -> DataFrame:
    """Return all events for a deterministic sample of users."""
    events = USER_EVENTS.read(spark, data_dir).select(
        "seq", "user_id", "event_ms", "event_count"
    )
    return sample_by_key(events, "user_id", fraction)


def address_parameters(view: Any) -> Iterator[tuple]:
    """Yield ``(seq, param_no, name, value)`` for each query parameter of a viewed URL, without decoding."""
    params = filter(None, view.detail.partition("?")[2].split("&"))
    for param_no, param in enumerate(params, 1):
        name, separator, value = param.partition("=")
        yield view.seq, param_no, name, value if separator else None


def event_custom_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode viewed URLs into their query parameters using a row-level Python function."""
    view_events = USER_EVENTS.read(spark, data_dir).filter(
        "event_kind = 'view' AND contains(detail, '?')"
    )
    schema = "seq bigint, param_no int, param_name string, param_value string"
    return flat_map(view_events.select("seq", "detail"), address_parameters, schema)
