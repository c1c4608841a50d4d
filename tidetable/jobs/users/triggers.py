"""Custom Python triggers for windows and sessions of user events.

On live input, events that arrive after their window has closed go to the ``late`` table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from tidetable.functions.time import duration_ms
from tidetable.jobs.datasets import USER_EVENTS
from tidetable.jobs.users.events import (
    WATERMARK_DELAY,
    FIVE_MINUTES,
    USER_KEY,
    filter_valid_events,
)
from tidetable.operators.callbacks import Aggregator
from tidetable.operators.windows import window_start
from tidetable.options import RunOptions
from tidetable.streaming.job import LateRowSpec, StreamJob
from tidetable.streaming.triggers import (
    END_MS,
    TriggerAction,
    EventTimeTrigger,
    Trigger,
    TriggerContext,
    emit_triggered_panes,
    emit_triggered_sessions,
)

NO_SEQ = -(2**63)

EVENT_TOTALS = Aggregator(
    create=lambda: (0, 0, NO_SEQ),
    add=lambda acc, row: (
        acc[0] + 1,
        acc[1] + (row.event_count or 0),
        max(acc[2], row.seq),
    ),
    merge=lambda left, right: (
        left[0] + right[0],
        left[1] + right[1],
        max(left[2], right[2]),
    ),
    result=tuple,
    schema="n_rows bigint, total bigint, last_seq bigint",
)


class PurchaseTrigger(EventTimeTrigger):
    """Fires on a purchase and at window end, purges on an error, and fires and purges on a logout."""

    ACTIONS = {
        "buy": TriggerAction.FIRE,
        "error": TriggerAction.PURGE,
        "logout": TriggerAction.FIRE_AND_PURGE,
    }

    def on_row(self, row: Any, context: TriggerContext) -> TriggerAction:
        context.cause = row.event_kind
        return self.ACTIONS.get(row.event_kind, super().on_row(row, context))


class VisitTrigger(EventTimeTrigger):
    """Fires every five events and at session end, and fires and purges the session on a logout."""

    EVERY = 5
    reports = "n_new bigint"

    def on_merge(
        self, merged: Sequence[TriggerContext], context: TriggerContext
    ) -> None:
        context.state["counter"] = sum(session.state["counter"] for session in merged)

    def on_row(self, row: Any, context: TriggerContext) -> TriggerAction:
        super().on_row(row, context)
        context.state["n_new"] = context.state["counter"] = (
            context.state.get("counter", 0) + 1
        )
        if row.event_kind == "logout":
            context.cause = "logout"
            return TriggerAction.FIRE_AND_PURGE
        if context.state["counter"] < self.EVERY:
            return TriggerAction.CONTINUE
        context.state["counter"], context.cause = 0, "count"
        return TriggerAction.FIRE

    def on_event_time(self, time_ms: int, context: TriggerContext) -> TriggerAction:
        context.state["n_new"] = context.state["counter"]
        return super().on_event_time(time_ms, context)


def user_custom_trigger(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    trigger: Trigger = PurchaseTrigger(),
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Fire or purge 5-minute windows with a custom trigger evaluated on each event and timer."""
    job = StreamJob(spark, options)
    events = _stream_events(job, data_dir, trigger, delay)
    panes = emit_triggered_panes(
        events, USER_KEY, "seq", FIVE_MINUTES, trigger, EVENT_TOTALS
    )
    results = panes.select(
        "user_id", window_start(), "pane_no", "cause", "n_rows", "total"
    )
    return job.result_with_late(
        "panes", results, LateRowSpec(events, FIVE_MINUTES.closes_ms())
    )


def user_merging_custom_trigger(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = RunOptions(),
    *,
    trigger: Trigger = VisitTrigger(),
    gap: str = "1 minute",
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Fire or purge user sessions with a custom trigger, merging trigger state when sessions merge."""
    job = StreamJob(spark, options)
    events = _stream_events(job, data_dir, trigger, delay)
    panes = emit_triggered_sessions(events, USER_KEY, "seq", gap, trigger, EVENT_TOTALS)
    bounds = window_start("session_start"), timestamp_millis(END_MS).alias(
        "session_end"
    )
    pane_columns = panes.columns[panes.columns.index("cause") : -1]
    results = panes.select("user_id", *bounds, "last_seq", *pane_columns)
    return job.result_with_late(
        "panes", results, LateRowSpec(events, col("event_ms") + duration_ms(gap))
    )


def _stream_events(
    job: StreamJob, data_dir: str, trigger: Trigger, delay: str
) -> DataFrame:
    if trigger.uses_clock:
        job.follow_clock()
    return job.on_event_time(
        filter_valid_events(job.stream(USER_EVENTS, data_dir), "seq", "event_kind"),
        delay,
    )
