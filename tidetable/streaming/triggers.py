"""Custom Python triggers that control when a streaming window fires and when it is purged.

Triggers run in ``transformWithStateInPandas``. Spark advances the watermark, drops late rows and stores
the open windows. A state store call costs far more than processing a row, so keys are hashed into buckets
that each have one state value and one timer. A bucket is processed only when it has input rows or an
expired timer. Each window holds a single accumulator regardless of row count. A hot key's rows are sorted
on disk and its panes are emitted as they fire, so task memory grows only with one bucket's open windows.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left, bisect_right
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass, field, fields, replace
from datetime import UTC
from enum import Flag
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import Any, ClassVar

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, pmod, xxhash64
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType, TimestampType

from tidetable.functions.time import END_OF_TIME_MS, START_OF_TIME_MS, duration_ms
from tidetable.operators.callbacks import Aggregator, accumulate, flat_map
from tidetable.operators.python_rows import (
    parse_schema,
    chunks,
    python_values,
    external_sort,
)
from tidetable.operators.windows import EVENT_MS, EVENT_TIME, WINDOW_MS, Windows

END_MS = "end_ms"

# State is keyed by bucket, so changing this value breaks existing checkpoints.
N_BUCKETS = 2048

PANES_PER_VALUE = 64
VALUES_PER_FRAME = 256

_IMMUTABLE_TYPES = frozenset([type(None), bool, int, float, str, bytes])


class TriggerAction(Flag):
    """The action to apply to a window. Firing an empty window emits nothing."""

    CONTINUE = 0
    FIRE = 1
    PURGE = 2
    FIRE_AND_PURGE = FIRE | PURGE


@dataclass
class TriggerContext:
    """The state of one open window for one key, evicted when the watermark reaches ``end_ms``.

    Attributes:
        state: trigger-specific state, which must be picklable.
        event_timers: event-time timers in epoch milliseconds, which fire when the watermark reaches them.
        processing_timers: the processing-time equivalent, for triggers that set ``uses_clock``.
        cause: a label for the firing that the trigger is about to request.
    """

    start_ms: int
    end_ms: int
    watermark_ms: int = START_OF_TIME_MS
    clock_ms: int = 0
    state: dict = field(default_factory=dict)
    event_timers: set[int] = field(default_factory=set)
    processing_timers: set[int] = field(default_factory=set)
    cause: str | None = None
    accumulator: Any = None
    is_empty: bool = True
    n_panes: int = 0


_get_context_values = attrgetter(
    *[context_field.name for context_field in fields(TriggerContext)]
)
_start_ms = attrgetter("start_ms")
_end_ms = attrgetter("end_ms")


class Trigger:
    """Base class for window triggers. Subclasses override the callbacks they need.

    Attributes:
        uses_clock: enable processing-time timers. Every open window is then processed in every
            micro-batch, and micro-batches run even while the stream is idle.
        reports: the schema of the trigger state entries to include as columns in every pane.
    """

    uses_clock: ClassVar[bool] = False
    reports: ClassVar[str | None] = None

    @property
    def can_merge(self) -> bool:
        """Whether the trigger implements ``on_merge``, which session windows require."""
        return type(self).on_merge is not Trigger.on_merge

    def on_row(self, row: Any, context: TriggerContext) -> TriggerAction:
        """Called after a row is added to the window."""
        return TriggerAction.CONTINUE

    def on_event_time(self, time_ms: int, context: TriggerContext) -> TriggerAction:
        """Called for an expired event-time timer, after the micro-batch's rows are processed."""
        return TriggerAction.CONTINUE

    def on_processing_time(
        self, time_ms: int, context: TriggerContext
    ) -> TriggerAction:
        """Called for an expired processing-time timer, after the micro-batch's rows are processed."""
        return TriggerAction.CONTINUE

    def on_merge(
        self, merged: Sequence[TriggerContext], context: TriggerContext
    ) -> None:
        """Initialize a new session's state and timers from the sessions merged into it."""
        raise NotImplementedError


class EventTimeTrigger(Trigger):
    """Fires once, when the watermark reaches the window's end."""

    def on_row(self, row: Any, context: TriggerContext) -> TriggerAction:
        context.event_timers.add(context.end_ms)
        return TriggerAction.CONTINUE

    def on_event_time(self, time_ms: int, context: TriggerContext) -> TriggerAction:
        context.cause = "timer"
        return TriggerAction.FIRE


@dataclass
class PurgingTrigger(Trigger):
    """Purges the window whenever the wrapped trigger fires."""

    inner: Trigger

    uses_clock = property(attrgetter("inner.uses_clock"))
    reports = property(attrgetter("inner.reports"))
    can_merge = property(attrgetter("inner.can_merge"))

    def on_row(self, row: Any, context: TriggerContext) -> TriggerAction:
        return _with_purge(self.inner.on_row(row, context))

    def on_event_time(self, time_ms: int, context: TriggerContext) -> TriggerAction:
        return _with_purge(self.inner.on_event_time(time_ms, context))

    def on_processing_time(
        self, time_ms: int, context: TriggerContext
    ) -> TriggerAction:
        return _with_purge(self.inner.on_processing_time(time_ms, context))

    def on_merge(
        self, merged: Sequence[TriggerContext], context: TriggerContext
    ) -> None:
        self.inner.on_merge(merged, context)


@dataclass
class DeltaTrigger(Trigger):
    """Fires when ``delta`` from the ``value`` of the row that last fired exceeds ``threshold``.

    A window's first row sets the initial baseline. For a simple increase over a global window,
    ``IncreaseRule`` is faster.
    """

    value: Callable[[Any], Any]
    delta: Callable[[Any, Any], float]
    threshold: float

    def on_row(self, row: Any, context: TriggerContext) -> TriggerAction:
        value = self.value(row)
        if (
            not self.delta(context.state.setdefault("baseline", value), value)
            > self.threshold
        ):
            return TriggerAction.CONTINUE
        context.state["baseline"], context.cause = value, "delta"
        return TriggerAction.FIRE


def emit_triggered_panes(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    windows: Windows,
    trigger: Trigger,
    aggregator: Aggregator,
) -> DataFrame:
    """Emit one row per window firing of a watermarked stream, with its ``pane_no``, ``cause`` and result."""
    windowed_df = windows.assign(df.drop(EVENT_TIME))
    processor = _FixedWindowProcessor(trigger, aggregator, order, windows.size_ms)
    return processor.panes(
        windowed_df, keys, [WINDOW_MS], _end_after_epoch(windows), df
    )


def emit_triggered_sessions(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    gap: str,
    trigger: Trigger,
    aggregator: Aggregator,
) -> DataFrame:
    """Emit one row per session window firing, like :func:`emit_triggered_panes`.

    Each session spans ``WINDOW_MS`` to ``END_MS``. Purging deletes the session.
    """
    if not trigger.can_merge:
        raise ValueError(
            "A rule for sessions must say in on_merge how its states merge"
        )
    processor = _SessionProcessor(trigger, aggregator, order, duration_ms(gap))
    return processor.panes(df, keys, [], F.col(EVENT_MS) + duration_ms(gap), df)


def aggregate_windows_with(
    df: DataFrame, keys: Sequence[str], windows: Windows, aggregator: Aggregator
) -> DataFrame:
    """Apply a custom aggregator to each window of a watermarked stream. Only accumulators are shuffled."""
    partials_df = accumulate(
        windows.assign(df.drop(EVENT_TIME)), [*keys, WINDOW_MS], aggregator
    )
    combiner = replace(
        aggregator,
        add=lambda acc, row: aggregator.merge(acc, cloudpickle.loads(row.accumulator)),
    )
    processor = _FixedWindowProcessor(
        EventTimeTrigger(), combiner, WINDOW_MS, windows.size_ms
    )
    panes_df = processor.panes(
        partials_df, keys, [WINDOW_MS], _end_after_epoch(windows), df
    )
    return panes_df.drop("pane_no", "cause")


def _end_after_epoch(windows: Windows) -> Column:
    return greatest(windows.end_ms(), lit(windows.slide_ms))


class _TriggerProcessor(StatefulProcessor):
    """Dispatches each key's rows and expired timers to a trigger.

    For each key with open windows, a bucket stores the key, its earliest timer and the windows.
    A single Spark timer is registered for the earliest timer in the bucket.
    Keys are compared by ``repr``, which also works for arrays, structs and NaN.
    """

    def __init__(
        self, trigger: Trigger, aggregator: Aggregator, order: str, length_ms: int
    ) -> None:
        self._trigger = trigger
        self._aggregator = aggregator
        self._order = order
        self._length_ms = length_ms
        self._reported = parse_schema(trigger.reports or StructType())

    def panes(
        self,
        df: DataFrame,
        keys: Sequence[str],
        window_cols: Sequence[str],
        end_ms: Column,
        watermarked_df: DataFrame,
    ) -> DataFrame:
        """Run the trigger for each group of ``keys`` and ``window_cols``, and return the fired panes.

        A row is late once the watermark of ``watermarked_df`` reaches the row's ``end_ms``.
        Rows and panes are pickled because pandas would conflate nulls with NaN and lose integer precision.
        """
        pane_schema = parse_schema(
            f"{WINDOW_MS} bigint, {END_MS} bigint, pane_no bigint, cause string"
        )
        columns = [
            *[df.schema[key] for key in keys],
            *pane_schema,
            *self._reported,
            *parse_schema(self._aggregator.schema),
        ]
        df, group_cols = df.drop(EVENT_TIME), [*keys, *window_cols]
        self._n_keys, self._columns = len(keys), df.columns
        self._key_values = [_make_key_reader(df.schema, name) for name in group_cols]
        bucket = pmod(xxhash64(lit(0), *group_cols), lit(N_BUCKETS)).cast("int")
        closes_us = greatest(least(end_ms, lit(END_OF_TIME_MS)), lit(1)) * 1000
        bucketed_df = df.select(
            "*", bucket.alias("_bucket"), closes_us.alias("_closes_us")
        )
        pickled_df = bucketed_df.mapInArrow(
            _pickle_rows, "row binary, bucket int, closes_us bigint"
        )
        grouped = pickled_df.withMetadata(
            "closes_us", watermarked_df.schema[EVENT_TIME].metadata
        ).groupBy("bucket")
        time_mode = "ProcessingTime" if self._trigger.uses_clock else "EventTime"
        panes_df = grouped.transformWithStateInPandas(
            self, "panes binary", "Append", time_mode
        )
        return flat_map(
            panes_df, lambda row: pickle.loads(row.panes), StructType(columns)
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._saved = handle.getValueState(
            "open_windows", "wake_ms bigint, windows binary"
        )
        self._as_row = _make_row_factory(self._columns)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        self._set_times(timerValues)
        sorted_rows = external_sort(self._sortable(rows), key=itemgetter(0, 1))
        return _pickle_panes(self._visit_bucket(sorted_rows, is_woken=False))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        self._set_times(timerValues)
        return _pickle_panes(self._visit_bucket([], is_woken=True))

    def _window_for(
        self, key: tuple, row: Row, windows: list[TriggerContext]
    ) -> TriggerContext:
        """Return the row's window, creating or merging entries of ``windows`` in place as needed."""
        raise NotImplementedError

    def _purge(self, window: TriggerContext, windows: list[TriggerContext]) -> None:
        window.accumulator, window.is_empty = self._aggregator.create(), True

    def _set_times(self, timer_values: TimerValues) -> None:
        # Spark reports a watermark of 0 until it first advances.
        self._watermark_ms = (
            max(timer_values.getCurrentWatermarkInMs(), 0) or START_OF_TIME_MS
        )
        self._clock_ms = timer_values.getCurrentProcessingTimeInMs()

    def _sortable(self, pdfs: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        """Yield ``(key repr, sort value, key, row values)`` for each row that is not late."""
        get_sort_value = itemgetter(self._columns.index(self._order))
        for pdf in pdfs:
            # Spark drops late rows only in EventTime mode.
            on_time_pdf = (
                pdf[pdf["closes_us"] > self._watermark_ms * 1000]
                if self._trigger.uses_clock
                else pdf
            )
            rows = list(map(pickle.loads, on_time_pdf["row"].tolist()))
            keys = list(
                zip(*[map(key_reader, rows) for key_reader in self._key_values])
            ) or [()] * len(rows)
            yield from zip(map(repr, keys), map(get_sort_value, rows), keys, rows)

    def _visit_bucket(
        self, sorted_rows: Iterable[tuple], *, is_woken: bool
    ) -> Iterator[tuple]:
        pending_timer_ms, pickled_state = self._saved.get() or (None, None)
        stored_state = pickle.loads(pickled_state) if pickled_state else {}
        updated_state = {}
        for key_id, group in groupby(sorted_rows, itemgetter(0)):
            windows = (
                [TriggerContext(*values) for values in stored_state.pop(key_id)[2]]
                if key_id in stored_state
                else []
            )
            for _, _, key, values in group:
                row = self._as_row(values)
                window = self._window_for(key, row, windows)
                window.accumulator, window.is_empty = (
                    self._aggregator.add(window.accumulator, row),
                    False,
                )
                if pane := self._ask(self._trigger.on_row, row, key, window, windows):
                    yield pane
            yield from self._finish_key(key_id, key, windows, updated_state)
        now_ms = self._clock_ms if self._trigger.uses_clock else self._watermark_ms
        for key_id in [
            key_id
            for key_id, (_, next_timer_ms, _) in stored_state.items()
            if next_timer_ms <= now_ms
        ]:
            key, _, window_states = stored_state.pop(key_id)
            yield from self._finish_key(
                key_id,
                key,
                [TriggerContext(*values) for values in window_states],
                updated_state,
            )
        self._save(stored_state | updated_state, None if is_woken else pending_timer_ms)

    def _finish_key(
        self,
        key_id: str,
        key: tuple,
        windows: list[TriggerContext],
        updated_state: dict,
    ) -> Iterator[tuple]:
        """Process a key's expired timers and store its remaining open windows in ``updated_state``."""
        trigger = self._trigger
        watermark_ms = self._watermark_ms
        for window in list(windows):
            for callback, timers, now_ms in (
                (trigger.on_processing_time, window.processing_timers, self._clock_ms),
                (
                    trigger.on_event_time,
                    window.event_timers,
                    min(watermark_ms, window.end_ms),
                ),
            ):
                while timers and (time_ms := min(timers)) <= now_ms:
                    timers.remove(time_ms)
                    if pane := self._ask(callback, time_ms, key, window, windows):
                        yield pane
        if open_windows := [
            window for window in windows if window.end_ms > watermark_ms
        ]:
            earliest_ms = min(
                [min([window.end_ms, *window.event_timers]) for window in open_windows]
            )
            next_timer_ms = (
                self._clock_ms + 1 if trigger.uses_clock else max(earliest_ms, 1)
            )
            updated_state[key_id] = (
                key,
                next_timer_ms,
                list(map(_get_context_values, open_windows)),
            )

    def _ask(
        self,
        callback: Callable[[Any, TriggerContext], TriggerAction],
        row_or_time: Any,
        key: tuple,
        window: TriggerContext,
        windows: list[TriggerContext],
    ) -> tuple | None:
        """Invoke a trigger callback, apply its action, and return the pane if the window fired."""
        window.watermark_ms, window.clock_ms, window.cause = (
            self._watermark_ms,
            self._clock_ms,
            None,
        )
        action = callback(row_or_time, window)
        if action is TriggerAction.CONTINUE:
            return None
        pane = (
            self._pane(key, window)
            if TriggerAction.FIRE in action and not window.is_empty
            else None
        )
        if TriggerAction.PURGE in action:
            self._purge(window, windows)
        return pane

    def _pane(self, key: tuple, window: TriggerContext) -> tuple:
        window.n_panes += 1
        pane_metadata = window.start_ms, window.end_ms, window.n_panes, window.cause
        results = *map(
            window.state.get, self._reported.names
        ), *self._aggregator.result(window.accumulator)
        if not _IMMUTABLE_TYPES.issuperset(map(type, results)):
            # Later rows may mutate the accumulator while this pane is still buffered.
            results = deepcopy(results)
        return *key[: self._n_keys], *pane_metadata, *results

    def _save(self, state_by_key: dict, pending_timer_ms: int | None) -> None:
        next_timer_ms = min(map(itemgetter(1), state_by_key.values()), default=None)
        if state_by_key:
            self._saved.update((next_timer_ms, cloudpickle.dumps(state_by_key)))
        else:
            self._saved.clear()
        if pending_timer_ms not in (None, next_timer_ms):
            self._handle.deleteTimer(pending_timer_ms)
        if next_timer_ms not in (None, pending_timer_ms):
            self._handle.registerTimer(next_timer_ms)


class _FixedWindowProcessor(_TriggerProcessor):
    """Processes fixed-size windows. Each group has one window, whose start time is the last key column."""

    def _window_for(
        self, key: tuple, row: Row, windows: list[TriggerContext]
    ) -> TriggerContext:
        if not windows:
            windows.append(
                TriggerContext(
                    key[-1],
                    key[-1] + self._length_ms,
                    accumulator=self._aggregator.create(),
                )
            )
        return windows[0]


class _SessionProcessor(_TriggerProcessor):
    """Processes session windows, keeping each key's sessions sorted by time."""

    def _window_for(
        self, key: tuple, row: Row, windows: list[TriggerContext]
    ) -> TriggerContext:
        start_ms = getattr(row, EVENT_MS)
        end_ms = start_ms + self._length_ms
        start_index = bisect_left(windows, start_ms, key=_end_ms)
        end_index = bisect_right(windows, end_ms, start_index, key=_start_ms)
        overlapping = windows[start_index:end_index]
        if (
            overlapping
            and overlapping[0].start_ms <= start_ms
            and end_ms <= overlapping[0].end_ms
        ):
            return overlapping[0]
        session = TriggerContext(
            start_ms, end_ms, accumulator=self._aggregator.create()
        )
        for existing in overlapping:
            session.start_ms, session.end_ms = min(
                session.start_ms, existing.start_ms
            ), max(end_ms, existing.end_ms)
            session.accumulator = self._aggregator.merge(
                session.accumulator, existing.accumulator
            )
            session.n_panes += existing.n_panes
        if overlapping:
            self._trigger.on_merge(overlapping, session)
        windows[start_index:end_index] = [session]
        return session

    def _purge(self, window: TriggerContext, windows: list[TriggerContext]) -> None:
        del windows[bisect_left(windows, window.start_ms, key=_start_ms)]
        window.event_timers.clear()
        window.processing_timers.clear()


def _with_purge(action: TriggerAction) -> TriggerAction:
    return TriggerAction.FIRE_AND_PURGE if TriggerAction.FIRE in action else action


def _pickle_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pickle each row into one binary value, passing the last two columns through. Structs become dicts."""
    for batch in batches:
        *columns, bucket, closes_us = batch.columns
        values = [
            col.to_pylist() if pa.types.is_struct(col.type) else python_values(col)
            for col in columns
        ]
        rows = pa.array(list(map(pickle.dumps, zip(*values))), pa.binary())
        yield pa.record_batch([rows, bucket, closes_us], ["row", "bucket", "closes_us"])


def _pickle_panes(panes: Iterable[tuple]) -> Iterator[pd.DataFrame]:
    for values in chunks(
        map(cloudpickle.dumps, chunks(panes, PANES_PER_VALUE)), VALUES_PER_FRAME
    ):
        yield pd.DataFrame({"panes": values})


def _make_key_reader(schema: StructType, name: str) -> Callable[[tuple], Any]:
    """Return a getter for a key column. Timestamps are normalized to UTC so keys match across time zones."""
    index = schema.names.index(name)
    if isinstance(schema[name].dataType, TimestampType):
        return lambda values: values[index] and values[index].astimezone(UTC)
    return itemgetter(index)


def _make_row_factory(columns: Sequence[str]) -> Callable[[tuple], Row]:
    """Return a factory for rows whose attribute access is as fast as a named tuple's."""
    bases = namedtuple("Row", columns, rename=True), Row
    return partial(tuple.__new__, type("Row", bases, {"__fields__": list(columns)}))
