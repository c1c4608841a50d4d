"""Row-by-row Python reference implementations for user event jobs that SQL cannot express."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from tests.support.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.support.rows import group_by_key
from tidetable.jobs.catalog import all_jobs, get_reference_sql

MINUTE = 60_000
EVENTS_SQL = """
    SELECT epoch_ms(arrival_ts) // 60000 * 60000, user_id, event_ms, coalesce(event_count, 0), seq, event_kind
    FROM user_events WHERE user_id IS NOT NULL AND event_ms IS NOT NULL ORDER BY seq
"""


def timed_session_panes(events: list[tuple]) -> Iterator[tuple]:
    """Yield the expected early, on-time and late session panes and their retractions.

    Session state is (user, start, end, row count, total, latest panes, new row count).
    """
    batches = sorted(group_by_key(events).items())
    state = []
    watermark = -math.inf
    for batch_ms, rows in batches:
        prev_watermark = watermark
        watermark = (
            math.inf
            if batch_ms == batches[-1][0]
            else max(watermark, max(row[2] for row in rows) - 2 * MINUTE)
        )
        merged = []
        for session in sorted(
            state + [(user, t, t + MINUTE, 1, n, [], 1) for _, user, t, n, *_ in rows]
        ):
            if (
                merged
                and (prev := merged[-1])[0] == session[0]
                and session[1] <= prev[2]
            ):
                merged[-1] = (
                    *prev[:2],
                    max(prev[2], session[2]),
                    *(a + b for a, b in zip(prev[3:], session[3:])),
                )
            else:
                merged.append(session)
        state = []
        for user, start, end, n_rows, total, panes, n_new_rows in merged:
            timing = (
                "late"
                if end <= prev_watermark
                else "on_time" if end <= watermark else "early"
            )
            if end + 10 * MINUTE > prev_watermark and (
                n_new_rows or timing == "on_time"
            ):
                yield from (
                    (user, _ms_to_datetime(batch_ms), *pane, -1) for pane in panes
                )
                panes = [
                    (
                        _ms_to_datetime(start),
                        _ms_to_datetime(end),
                        timing,
                        n_rows,
                        total,
                    )
                ]
                yield user, _ms_to_datetime(batch_ms), *panes[0], 1
            if end + 10 * MINUTE > watermark:
                state.append((user, start, end, n_rows, total, panes, 0))


def visit_panes(events: list[tuple]) -> Iterator[tuple]:
    """Yield the expected session panes fired by the logout, count and timer triggers.

    Session state is (start, end, last seq, trigger counter, row count, total).
    """
    sessions = defaultdict(list)
    for _, user, t, n, seq, kind in events:
        overlapping = [
            session
            for session in sessions[user]
            if session[0] <= t + MINUTE and t <= session[1]
        ]
        sessions[user] = [
            session for session in sessions[user] if session not in overlapping
        ]
        starts, ends, _, *partials = zip((t, t + MINUTE, seq, 1, 1, n), *overlapping)
        counter, *aggregates = map(sum, partials)
        trigger = "logout" if kind == "logout" else "count" if counter >= 5 else None
        if trigger:
            yield user, _ms_to_datetime(min(starts)), _ms_to_datetime(
                max(ends)
            ), seq, trigger, counter, *aggregates
        if trigger != "logout":
            sessions[user].append(
                (min(starts), max(ends), seq, 0 if trigger else counter, *aggregates)
            )
    for user, open_sessions in sessions.items():
        yield from (
            (user, _ms_to_datetime(start), _ms_to_datetime(end), seq, "timer", *rest)
            for start, end, seq, *rest in open_sessions
        )


PYTHON_REFERENCES = {
    "user_session_timed_retractions": timed_session_panes,
    "user_merging_custom_trigger": visit_panes,
}
SQL_REFERENCES = {
    name: sql for name, job in all_jobs().items() if (sql := get_reference_sql(job))
}
EXACT_RESULT_JOBS = sorted([*SQL_REFERENCES, *PYTHON_REFERENCES])


def assert_matches_reference(
    job_name: str, result_df: DataFrame, data_dir: str | Path
) -> None:
    """Assert that a job's result matches its SQL reference, or its Python reference if it has no SQL."""
    if job_name in SQL_REFERENCES:
        assert_matches_sql(result_df, data_dir, SQL_REFERENCES[job_name])
    else:
        assert_rows(
            result_df,
            PYTHON_REFERENCES[job_name](collect_rows(run_sql(data_dir, EVENTS_SQL))),
        )


def _ms_to_datetime(time_ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=time_ms)
