"""Data-driven windows: sessionization and merging of overlapping or adjacent intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, timestamp_micros, unix_micros, when

from tidetable.functions.measures import Measures
from tidetable.functions.time import duration_ms, floor_to
from tidetable.plans.materialize import materialize
from tidetable.plans.pieces import (
    RANGE_ID,
    WindowFrame,
    RangePartitioner,
    RunningAggregate,
)

# Bounds are in epoch microseconds to preserve full timestamp precision.
START_US = "start_us"
END_US = "end_us"
MERGED_START_US = "_merged_start_us"


def sessions(
    df: DataFrame, keys: Sequence[str], timestamp: Column, gap: str, measures: Measures
) -> DataFrame:
    """Sessionize by ``timestamp``, returning one row per key and session from ``START_US`` to ``END_US``.

    Only inactivity longer than ``gap`` starts a new session. A session ends ``gap`` after its last row.
    """
    fragments = build_session_fragments(df, keys, timestamp, gap, measures)
    return measures.finish(merge_fragments(fragments, keys, measures))


def build_session_fragments(
    df: DataFrame, keys: Sequence[str], timestamp: Column, gap: str, measures: Measures
) -> DataFrame:
    """Compute partial aggregates per key and time bucket of width ``gap``.

    Rows in the same bucket always share a session. Aggregating them before the shuffle limits even
    the hottest key to one fragment per bucket.
    """
    time_us = unix_micros(timestamp)
    gap_us = duration_ms(gap) * 1000
    bounds = [F.min(time_us).alias(START_US), (F.max(time_us) + gap_us).alias(END_US)]
    bucket = floor_to(time_us, gap_us).alias("_cell")
    return df.groupBy(*keys, bucket).agg(*bounds, *measures.started()).drop("_cell")


def merge_fragments(
    fragments: DataFrame,
    keys: Sequence[str],
    measures: Measures,
    per: Sequence[str] = (),
    pieces: RangePartitioner | None = None,
) -> DataFrame:
    """Merge each key's fragments into sessions. The result can be merged again with later fragments.

    Args:
        per: extra grouping columns. Groups share the session start, but each has its own end time.
        pieces: a range partitioner for hot keys, for when time does not bound the fragment count.
    """
    return (
        with_merged_start(fragments, keys, pieces)
        .groupBy(*keys, *per, col(MERGED_START_US).alias(START_US))
        .agg(F.max(END_US).alias(END_US), *measures.merged())
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], intervals: Column, measures: Measures
) -> DataFrame:
    """Transitively merge each key's overlapping or adjacent intervals.

    Args:
        intervals: an array of zero or more ``struct<start, end>`` of timestamps for each row.
    """
    bounds = {
        START_US: unix_micros("_interval.start"),
        END_US: unix_micros("_interval.end"),
    }
    exploded_df = df.withColumn("_interval", explode(intervals)).withColumns(bounds)
    fragments = exploded_df.groupBy(*keys, START_US).agg(
        F.max(END_US).alias(END_US), *measures.started()
    )
    # Materialize the fragments because sampling and both scans read them.
    fragments = materialize(fragments)
    partitioner = RangePartitioner.find(fragments, keys, START_US)
    return measures.finish(
        merge_fragments(fragments, keys, measures, pieces=partitioner)
    )


def with_merged_start(
    intervals_df: DataFrame, keys: Sequence[str], pieces: RangePartitioner | None = None
) -> DataFrame:
    """Add ``MERGED_START_US``, the start of the merged window containing each interval."""
    pieces = pieces or RangePartitioner(keys, START_US)
    max_end_df = pieces.scan(
        pieces.label(intervals_df),
        _reached=RunningAggregate(F.max, END_US, WindowFrame.BEFORE),
    )
    is_new_window = col("_reached").isNull() | (col("_reached") < col(START_US))
    window_start = RunningAggregate(F.max, when(is_new_window, col(START_US)))
    return pieces.scan(max_end_df, **{MERGED_START_US: window_start}).drop(
        "_reached", RANGE_ID
    )


def timestamp_bounds(prefix: str) -> list[Column]:
    """Return the window bounds as timestamp columns ``<prefix>_start`` and ``<prefix>_end``."""
    return [
        timestamp_micros(START_US).alias(f"{prefix}_start"),
        timestamp_micros(END_US).alias(f"{prefix}_end"),
    ]
