"""Buffer windows in state until the watermark of a ``WatermarkTimeline`` closes them.

That watermark advances with the recorded arrival time, even within a micro-batch, so Spark's
built-in operators cannot use it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tidetable.functions.measures import Measures
from tidetable.operators.windows import EVENT_MS, WINDOW_MS, Windows
from tidetable.streaming.arrivals import WATERMARK_MS
from tidetable.streaming.state import Progress, State


def is_late_for_all_windows(windows: Windows) -> Column:
    """Return whether all of a row's windows had closed when it arrived. Requires ``WATERMARK_MS``."""
    return windows.last_end_ms(col(EVENT_MS)) <= col(WATERMARK_MS)


def emit_closed_window_rows(
    state: State, watermarked_df: DataFrame, windows: Windows, watermark: Progress
) -> DataFrame:
    """Return the rows assigned to each newly closed window that arrived while it was open.

    This lets operations that need complete windows run on a stream: evictors and user-defined
    window or cogroup functions. Each row is stored once, until its last window closes.
    """
    buffered_df = state.shared(state.with_held("open_rows", watermarked_df))
    state.hold(
        "open_rows",
        buffered_df.filter(windows.last_end_ms(col(EVENT_MS)) > watermark.now),
    )
    was_open = windows.end_ms() > greatest(WATERMARK_MS, lit(watermark.before))
    return (
        windows.assign(buffered_df)
        .filter(was_open & (windows.end_ms() <= watermark.now))
        .drop(WATERMARK_MS)
    )


def closed_windows(
    state: State,
    windowed_df: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    measures: Measures,
    watermark: Progress,
) -> DataFrame:
    """Aggregate on-time rows and return the newly closed windows. State holds only partial aggregates."""
    group_cols = [*keys, WINDOW_MS]
    partials_df = state.shared(
        state.with_held("open_windows", measures.start(windowed_df, group_cols))
    )
    is_closed = windows.end_ms() <= watermark.now
    state.hold("open_windows", partials_df.filter(~is_closed))
    return measures.combine(partials_df.filter(is_closed), group_cols)
