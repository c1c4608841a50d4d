"""Test user-defined window triggers on real streaming queries."""

import math
import sys
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from tests.support.compare import assert_rows, collect_rows
from tests.support.odd_data import write_rows
from tests.support.row_by_row import assert_matches_reference
from tests.support.rows import at, ms
from tidetable.jobs.datasets import USER_EVENTS
from tidetable.jobs.users.triggers import (
    EVENT_TOTALS,
    PurchaseTrigger,
    VisitTrigger,
    user_custom_trigger,
    user_merging_custom_trigger,
)
from tidetable.operators.callbacks import Aggregator
from tidetable.operators.windows import Windows
from tidetable.options import RunOptions, RunUntil
from tidetable.session import overridden
from tidetable.streaming.job import StreamJob
from tidetable.streaming.settings import STATE_SETTINGS
from tidetable.streaming.triggers import (
    TriggerAction,
    PurgingTrigger,
    Trigger,
    emit_triggered_panes,
)
from tidetable.tables.table import Table


def make_events(*timed_counts):
    return [(n, 1, ms(ts), n, "view", None, at("13:00")) for ts, n in timed_counts]


def test_trigger_retains_state_and_timers_until_window_closes(spark, tmp_path):
    class DelayedTrigger(Trigger):
        """Fire 10 ms after a window's first row in processing time, and one minute into the window in event time."""

        uses_clock = True

        def on_row(self, row, context):
            if not context.state:
                context.state["first"] = row.seq
                context.processing_timers.add(context.clock_ms + 10)
                context.event_timers.update(
                    [context.start_ms + 60_000, context.end_ms + 1]
                )
            return TriggerAction.CONTINUE

        def on_processing_time(self, time_ms, context):
            context.cause = f"clock since {context.state['first']}"
            return TriggerAction.FIRE

        def on_event_time(self, time_ms, context):
            context.cause = f"event {time_ms - context.start_ms}"
            return TriggerAction.FIRE

    options = RunOptions(str(tmp_path / "output"), until=RunUntil.CAUGHT_UP, live=True)
    for rows, until in [
        (make_events(("12:00:05", 1), ("12:00:06", 2)), RunUntil.CAUGHT_UP),
        (make_events(("12:00:07", 4), ("12:07", 8)), RunUntil.CAUGHT_UP),
        (make_events(("12:00:08", 16)), RunUntil.END_OF_INPUT),
    ]:
        data_dir = write_rows(tmp_path, USER_EVENTS, rows)
        panes_df = user_custom_trigger(
            spark,
            data_dir,
            replace(options, until=until),
            trigger=PurgingTrigger(DelayedTrigger()),
        )
    expected = [
        (1, at("12:00"), 1, "clock since 1", 2, 3),
        (1, at("12:00"), 2, "event 60000", 1, 4),
        (1, at("12:05"), 1, "clock since 8", 1, 8),
    ]
    assert_rows(panes_df, expected)
    assert collect_rows(
        Table(spark, f"{options.output}/late").read().select("seq")
    ) == [(16,)]


def test_trigger_counters_are_summed_when_sessions_merge(spark, tmp_path):
    rows = make_events(
        ("12:00", 1),
        ("12:00:10", 2),
        ("12:02", 3),
        ("12:02:10", 4),
        ("12:01:05", 5),
        ("12:01", 6),
    )
    panes_df = user_merging_custom_trigger(
        spark, write_rows(tmp_path, USER_EVENTS, rows)
    )
    session = 1, at("12:00"), at("12:03:10")
    assert_rows(
        panes_df, [(*session, 5, "count", 5, 5, 15), (*session, 6, "timer", 1, 6, 21)]
    )


def test_session_windows_reject_trigger_without_on_merge(spark, odd_dir):
    with pytest.raises(ValueError, match="on_merge"):
        user_merging_custom_trigger(
            spark, odd_dir, trigger=PurgingTrigger(PurchaseTrigger())
        )


def test_open_windows_share_state_store_entries_and_resume_after_restart(
    spark, tmp_path
):
    actions = ["view", "buy", "tap", "error", None, "logout", "view"]
    rows = [
        (
            n,
            n % 6000,
            ms("12:00") + n % 2 * 300_000,
            n,
            actions[n % 7],
            None,
            at("13:00"),
        )
        for n in range(15_000)
    ]
    options = RunOptions(str(tmp_path / "output"))
    data_dir = write_rows(tmp_path, USER_EVENTS, rows[:12_000])
    user_custom_trigger(spark, data_dir, replace(options, until=RunUntil.CAUGHT_UP))
    state_reader = spark.read.format("statestore").option(
        "stateVarName", "open_windows"
    )
    with overridden(spark, STATE_SETTINGS):
        assert (
            0
            < state_reader.load(f"{options.output}/checkpoint/sinks/steps").count()
            < 3000
        )

    write_rows(tmp_path, USER_EVENTS, rows[12_000:])
    assert_matches_reference(
        "user_custom_trigger", user_custom_trigger(spark, data_dir, options), data_dir
    )
    with overridden(spark, STATE_SETTINGS):
        assert (
            state_reader.load(f"{options.output}/checkpoint/sinks/steps").count() == 0
        )


@pytest.mark.parametrize(
    ("job", "too_late", "in_time"),
    [
        (user_custom_trigger, "13:14:59.999", "13:15"),
        (user_merging_custom_trigger, "13:18", "13:18:00.001"),
    ],
)
def test_live_row_is_processed_or_written_to_late_table(
    spark, tmp_path, job, too_late, in_time
):
    options = RunOptions(str(tmp_path / "output"))
    data_dir = write_rows(
        tmp_path, USER_EVENTS, make_events(("13:00", 1), ("13:20", 2))
    )
    panes_df = job(
        spark,
        data_dir,
        replace(options, until=RunUntil.CAUGHT_UP, live=True),
        delay="1 minute",
    )
    assert_rows(panes_df.select("total"), [(1,)])
    write_rows(tmp_path, USER_EVENTS, make_events((too_late, 4), (in_time, 8)))
    assert_rows(
        job(spark, data_dir, options, delay="1 minute").select("total"),
        [(1,), (2,), (8,)],
    )
    assert_rows(Table(spark, f"{options.output}/late").read().select("seq"), [(4,)])


def test_timestamp_keyed_window_resumes_in_different_time_zone(spark, tmp_path):
    for n, time_zone, until in [
        (1, "UTC", RunUntil.CAUGHT_UP),
        (2, "Asia/Tokyo", RunUntil.END_OF_INPUT),
    ]:
        with overridden(spark, {"spark.sql.session.timeZone": time_zone}):
            job = StreamJob(spark, RunOptions(str(tmp_path / "output"), until=until))
            events = job.on_event_time(
                job.stream(
                    USER_EVENTS,
                    write_rows(tmp_path, USER_EVENTS, make_events(("12:00", n))),
                )
            )
            panes = emit_triggered_panes(
                events,
                ["arrival_ts"],
                "seq",
                Windows("5 minutes"),
                PurchaseTrigger(),
                EVENT_TOTALS,
            )
            result_df = job.result("panes", panes)
    assert_rows(
        result_df.select("arrival_ts", "n_rows", "total"), [(at("13:00"), 2, 3)]
    )


def test_values_round_trip_through_trigger_unchanged(spark, tmp_path):
    class AlwaysFireTrigger(Trigger):
        def on_row(self, row, context):
            return TriggerAction.FIRE

    def add(acc, row):
        acc[0].append(row["large"])
        return acc[0], row.asDict()["ratio"]

    aggregator = Aggregator(
        lambda: ([], None), add, max, tuple, "seen array<bigint>, ratio double"
    )
    job = StreamJob(spark)
    data_dir = write_rows(
        tmp_path, USER_EVENTS, make_events(("12:00", 1), ("12:01", 2))
    )
    edge_case_cols = {
        name: when(col("seq") == 1, value)
        for name, value in {"large": 2**62 + 1, "ratio": math.nan}.items()
    }
    events = job.on_event_time(
        job.stream(USER_EVENTS, data_dir).withColumns(
            edge_case_cols | {"key": array("user_id")}
        )
    )
    panes_df = job.result(
        "panes",
        emit_triggered_panes(
            events,
            ["key"],
            "seq",
            Windows("5 minutes"),
            AlwaysFireTrigger(),
            aggregator,
        ),
    )
    first, second = panes_df.orderBy("pane_no").collect()
    assert (first.key, first.seen, math.isnan(first.ratio)) == ([1], [2**62 + 1], True)
    assert (second.key, second.seen, second.ratio) == ([1], [2**62 + 1, None], None)


def test_hot_key_is_processed_in_order_without_buffering_rows_or_panes(spark, tmp_path):
    class MemoryTrackingTrigger(VisitTrigger):
        """Visit trigger that also reports the task's peak number of allocated memory blocks above its baseline."""

        reports = "n_new bigint, n_objects bigint"

        def __init__(self):
            self.at_first = sys.getallocatedblocks()
            self.most = 0

        def __reduce__(self):
            return type(self), ()

        def on_row(self, row, context):
            if row.seq % 10_000 == 0:
                self.most = max(self.most, sys.getallocatedblocks() - self.at_first)
            context.state["n_objects"] = self.most
            return super().on_row(row, context)

    n_rows = 350_000
    start_ms = ms("12:00")
    arrival_ts = at("13:00")
    shuffled_seqs = (n * 7919 % n_rows for n in range(n_rows))
    rows = [
        (
            n,
            1,
            start_ms + n % 7 * 50_000,
            n,
            "view" if n % 97 else "logout",
            None,
            arrival_ts,
        )
        for n in shuffled_seqs
    ]
    data_dir = write_rows(tmp_path, USER_EVENTS, rows)
    panes_df = user_merging_custom_trigger(
        spark, data_dir, trigger=MemoryTrackingTrigger()
    )
    assert 0 < panes_df.agg(F.max("n_objects")).first()[0] < n_rows
    assert_matches_reference(
        "user_merging_custom_trigger", panes_df.drop("n_objects"), data_dir
    )
