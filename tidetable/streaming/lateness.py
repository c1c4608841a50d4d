"""Detect late rows and allow them to update a window during its grace period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidetable.functions.measures import Measures
from tidetable.functions.time import duration_ms
from tidetable.operators.windows import WINDOW_MS, Windows
from tidetable.streaming.arrivals import WATERMARK_MS
from tidetable.streaming.state import Progress, State

NO_GRACE = "0 seconds"


def is_late(windows: Windows, grace: str = NO_GRACE) -> Column:
    """Return whether a row arrived after its window's grace period. Requires ``WINDOW_MS`` and ``WATERMARK_MS``."""
    return windows.end_ms() + duration_ms(grace) <= col(WATERMARK_MS)


def emit_window_updates(
    state: State,
    watermarked_df: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    measures: Measures,
    watermark: Progress,
    grace: str = NO_GRACE,
) -> DataFrame:
    """Return the current aggregates of windows that accepted new rows, to upsert over earlier results.

    A window accepts rows until the watermark is ``grace`` past its end, then is evicted from state.
    """
    group_cols = [*keys, WINDOW_MS]
    new_partials_df = measures.start(
        watermarked_df.filter(~is_late(windows, grace)), group_cols
    )
    partials_df = state.with_held(
        "open_windows", new_partials_df.withColumn("_changed", lit(True))
    )
    has_changed = F.max("_changed").alias("_changed")
    merged_df = state.shared(
        partials_df.groupBy(*group_cols).agg(*measures.merged(), has_changed)
    )
    is_open = windows.end_ms() + duration_ms(grace) > watermark.now
    state.hold("open_windows", merged_df.filter(is_open).drop("_changed"))
    return measures.finish(merged_df.filter("_changed").drop("_changed"))
