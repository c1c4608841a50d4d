"""Streaming sessionization: emit sessions once on close, or immediately with later retractions."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, session_window, timestamp_millis
from pyspark.sql.types import StructType

from tidetable.functions.measures import Measures, total
from tidetable.functions.time import END_OF_TIME_MS, duration_ms, floor_to
from tidetable.operators.joins import (
    Defaults,
    label_joint_sessions,
    join_within_sessions,
)
from tidetable.operators.python_rows import GroupFunction, parse_schema, map_groups
from tidetable.operators.reconcile import keep_latest
from tidetable.operators.sessions import (
    END_US,
    MERGED_START_US,
    START_US,
    merge_fragments,
    build_session_fragments,
    with_merged_start,
)
from tidetable.operators.windows import EVENT_MS, EVENT_TIME
from tidetable.streaming.arrivals import BATCH_MS, WatermarkTimeline
from tidetable.streaming.panes import EARLY, LATE, ON_TIME
from tidetable.streaming.state import HistoryTable, Progress, State

SESSION_SHIFT_MS = 90_000_000_000_000
"""Spark's watermark starts at 1970. Shifting event time by 2,850 years keeps pre-epoch sessions separate."""


class ResultWithLateRows(NamedTuple):
    """An operator's results and the late rows excluded from them."""

    results: DataFrame
    late: DataFrame


def aggregate_closed_sessions(
    df: DataFrame, keys: Sequence[str], gap: str, measures: Measures
) -> DataFrame:
    """Emit each session once, when the watermark passes its end. Callers must shift time by ``SESSION_SHIFT_MS``.

    Each task merges its rows locally before the shuffle. A row is late only if a session containing
    just that row would have closed, so one among the latest rows of an open session is always included.
    """
    gap_ms = duration_ms(gap)
    bounds = [
        (F.min(EVENT_MS) * 1000).alias(START_US),
        ((F.max(EVENT_MS) + gap_ms) * 1000).alias(END_US),
    ]
    grouped = df.groupBy(*keys, session_window(EVENT_TIME, f"{gap_ms} milliseconds"))
    return measures.finish(
        grouped.agg(*bounds, *measures.started()).drop("session_window")
    )


def join_closed_sessions(
    state: State,
    tagged_df: DataFrame,
    keys: Sequence[str],
    gap: str,
    right_values: Sequence[str],
    watermark: Progress,
    defaults: Defaults | None = None,
) -> ResultWithLateRows:
    """Apply ``session_join`` to the output of ``union_tagged_sides``, for newly closed sessions.

    A row is late if its session, after merging with the open sessions, ends before the previous watermark.
    """
    combined_df = state.with_held("open_sessions", tagged_df)
    labelled_df = state.cache(label_joint_sessions(combined_df, keys, gap))
    was_closed, is_closed = (col(END_US) < time_ms * 1000 for time_ms in watermark)
    state.hold(
        "open_sessions", labelled_df.filter(~is_closed).select(*combined_df.columns)
    )
    joined_df = join_within_sessions(
        labelled_df.filter(is_closed & ~was_closed), keys, right_values, defaults
    )
    return ResultWithLateRows(
        joined_df, labelled_df.filter(was_closed).select(*combined_df.columns)
    )


def emit_session_revisions(
    state: State,
    fragments: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    per: Sequence[str] = (),
) -> DataFrame:
    """Emit the previous (``sign`` -1) and current (+1) sessions for the keys in ``fragments``.

    A signed sum over these rows keeps a session statistic up to date, however late the data arrives.
    """
    merge = partial(merge_fragments, keys=keys, measures=measures, per=per)
    history = HistoryTable("sessions", keys, shrink=merge)
    fragments = state.shared(fragments)
    previous_df = state.recall(history, fragments)
    state.remember(history, merge(fragments))
    if previous_df is None:
        return measures.finish(merge(fragments)).withColumn("sign", lit(1))
    current_df = merge(fragments.unionByName(previous_df)).withColumn("sign", lit(1))
    return measures.finish(
        current_df.unionByName(previous_df.withColumn("sign", lit(-1)))
    )


def emit_session_changes(
    state: State,
    batched_df: DataFrame,
    keys: Sequence[str],
    gap: str,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Emit a changelog of sessions and their ``sums`` per arrival batch, with unlimited allowed lateness.

    After each arrival batch, extended or merged sessions are retracted with ``sign`` -1 and their
    old values, and new sessions are emitted with +1. Only stored sessions that overlap the time range
    of a key's new rows are read.
    """

    def get_latest_sessions(stored_df: DataFrame) -> DataFrame:
        # A session spans every session it replaced, so they share a merged start.
        latest_df = keep_latest(
            with_merged_start(stored_df, keys), [*keys, MERGED_START_US], "_revision"
        )
        return latest_df.select(*stored_df.columns)

    history = HistoryTable(
        "sessions", keys, shrink=get_latest_sessions, span=(START_US, END_US)
    )
    fragments = state.shared(_build_fragments(batched_df, keys, gap, sums))
    combined_df = state.with_recalled(history, fragments).select(*fragments.columns)
    merged_df = merge_fragments(combined_df, keys, _build_sum_measures(sums))
    state.remember(
        history, merged_df.withColumn("_revision", lit(state.batch_id).cast("long"))
    )
    return _replay_fragments(combined_df, keys, _generate_changes)


def emit_timed_session_changes(
    state: State,
    batched_df: DataFrame,
    keys: Sequence[str],
    gap: str,
    sums: Mapping[str, Column],
    delay: str,
    lateness: str,
) -> ResultWithLateRows:
    """Like :func:`emit_session_changes`, but with a ``timing`` per pane and state eviction.

    Each session also gets an on-time pane, even if unchanged, in the batch whose watermark reaches its
    end. Once the watermark is ``lateness`` past that, the session is evicted, and rows that would form
    an expired session are late.
    """
    timeline = WatermarkTimeline.of(state, batched_df, delay)
    fragments = _build_fragments(batched_df, keys, gap, sums).withColumn(
        "timing", lit(None).cast("string")
    )
    replay_fn = _TimedChangeGenerator(
        timeline.listed(), timeline.progress.now, duration_ms(lateness)
    )
    replayed_df = state.cache(
        _replay_fragments(state.with_held("open_sessions", fragments), keys, replay_fn)
    )
    state.hold("open_sessions", replayed_df.filter("sign = 0").drop("sign"))

    gap_us = duration_ms(gap) * 1000
    dropped_df = replayed_df.filter("sign IS NULL").withColumn(
        "_cell", floor_to(col(START_US), gap_us)
    )
    bucketed_df = batched_df.withColumn("_cell", floor_to(col(EVENT_MS) * 1000, gap_us))
    late_df = bucketed_df.join(
        dropped_df, [*keys, BATCH_MS, "_cell"], "left_semi"
    ).select(*batched_df.columns)
    return ResultWithLateRows(replayed_df.filter("sign != 0"), late_df)


def _build_sum_measures(sums: Mapping[str, Column]) -> Measures:
    return Measures(
        **{name: total(coalesce(value, lit(0))) for name, value in sums.items()}
    )


def _build_fragments(
    batched_df: DataFrame, keys: Sequence[str], gap: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Aggregate session bounds and sums by key, arrival batch and gap-sized time bucket."""
    return build_session_fragments(
        batched_df,
        [*keys, BATCH_MS],
        timestamp_millis(EVENT_MS),
        gap,
        _build_sum_measures(sums),
    )


def _replay_fragments(
    fragments: DataFrame, keys: Sequence[str], replay_fn: GroupFunction
) -> DataFrame:
    """Replay each merged session's fragments in batch order. Fragments with a null batch come first."""
    schema = StructType([*fragments.drop(*keys).schema, *parse_schema("sign int")])
    group_keys = [*keys, MERGED_START_US]
    changes_df = map_groups(
        with_merged_start(fragments, keys),
        group_keys,
        [BATCH_MS, START_US],
        replay_fn,
        schema,
    )
    return changes_df.drop(MERGED_START_US)


def _merge_into_sessions(
    sessions: list[tuple], fragments: Iterable[tuple]
) -> dict[tuple, list[tuple]]:
    """Merge ``(start, end, *sums)`` fragments into sorted sessions in place. Map new sessions to those replaced."""
    replaced: dict[tuple, list[tuple]] = {}
    for fragment in fragments:
        lo = bisect_left(sessions, fragment[0], key=itemgetter(1))
        hi = bisect_right(sessions, fragment[1], key=itemgetter(0))
        starts, ends, *values = zip(fragment, *sessions[lo:hi])
        session = (min(starts), max(ends), *map(sum, values))
        replaced[session] = [
            old
            for existing in sessions[lo:hi]
            for old in replaced.pop(existing, [existing])
        ]
        sessions[lo:hi] = [session]
    return replaced


def _generate_changes(_: tuple, fragments: Iterator[tuple]) -> Iterator[tuple]:
    sessions: list[tuple] = []
    for batch_ms, batch_rows in groupby(fragments, itemgetter(0)):
        for session, replaced in _merge_into_sessions(
            sessions, (fragment[1:] for fragment in batch_rows)
        ).items():
            if batch_ms is not None:
                yield from ((batch_ms, *old, -1) for old in replaced)
                yield batch_ms, *session, 1


class _TimedChangeGenerator:
    """Yields panes with ``sign`` 1 or -1, sessions to retain with 0, and dropped fragments with null."""

    def __init__(
        self,
        timeline: Sequence[tuple[int, int, int]],
        watermark_ms: int,
        lateness_ms: int,
    ) -> None:
        self._batches = [batch_ms for batch_ms, _, _ in timeline]
        self._met_us = {
            batch_ms: before_ms * 1000 for batch_ms, before_ms, _ in timeline
        }
        self._left_us = [after_ms * 1000 for _, _, after_ms in timeline]
        self._final_us = watermark_ms * 1000
        self._lateness_us = lateness_ms * 1000

    def __call__(self, _: tuple, fragments: Iterator[tuple]) -> Iterator[tuple]:
        open_sessions: dict[tuple, str] = {}
        for batch_ms, batch_rows in groupby(fragments, itemgetter(0)):
            if batch_ms is None:
                open_sessions = {row[1:-1]: row[-1] for row in batch_rows}
            else:
                yield from self._pass_time(
                    open_sessions, batch_ms, self._met_us[batch_ms]
                )
                yield from self._take(
                    open_sessions, batch_ms, [row[1:-1] for row in batch_rows]
                )
        yield from self._pass_time(open_sessions, END_OF_TIME_MS, self._final_us)
        yield from (
            (None, *session, timing, 0) for session, timing in open_sessions.items()
        )

    def _closing_batch(self, session: tuple) -> int:
        index = bisect_left(self._left_us, session[1])
        return self._batches[index] if index < len(self._batches) else END_OF_TIME_MS

    def _pass_time(
        self, open_sessions: dict[tuple, str], until_ms: int, watermark_us: int
    ) -> Iterator[tuple]:
        for session, timing in list(open_sessions.items()):
            if (
                timing == EARLY
                and (closing_ms := self._closing_batch(session)) < until_ms
            ):
                open_sessions[session] = ON_TIME
                yield from [
                    (closing_ms, *session, EARLY, -1),
                    (closing_ms, *session, ON_TIME, 1),
                ]
            if session[1] + self._lateness_us <= watermark_us:
                del open_sessions[session]

    def _take(
        self, open_sessions: dict[tuple, str], batch_ms: int, batch_rows: list[tuple]
    ) -> Iterator[tuple]:
        watermark_us = self._met_us[batch_ms]
        for session, replaced in _merge_into_sessions(
            sorted(open_sessions), batch_rows
        ).items():
            start_us, end_us = session[:2]
            if end_us + self._lateness_us <= watermark_us:
                yield from (
                    (batch_ms, *row, None, None)
                    for row in batch_rows
                    if start_us <= row[0] <= end_us
                )
                continue
            yield from [
                (batch_ms, *old, open_sessions.pop(old), -1) for old in replaced
            ]
            is_closing_batch = self._closing_batch(session) == batch_ms
            open_sessions[session] = (
                LATE
                if end_us <= watermark_us
                else ON_TIME if is_closing_batch else EARLY
            )
            yield batch_ms, *session, open_sessions[session], 1
