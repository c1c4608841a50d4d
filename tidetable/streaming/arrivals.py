"""Watermarks and triggers driven by the recorded arrival time of rows.

Spark advances its watermark once per micro-batch, so which rows are late depends on micro-batch
boundaries. This module groups rows into *arrival batches*, one per period of arrival time, so that
a live run, a restart and a single-step backfill of a whole year all produce the same results.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    greatest,
    lit,
    unix_millis,
    when,
)

from tidetable.functions.time import END_OF_TIME_MS, duration_ms, floor_to
from tidetable.operators.windows import EVENT_MS
from tidetable.plans.materialize import broadcast_if_small
from tidetable.plans.pieces import WindowFrame, RangePartitioner, RunningAggregate
from tidetable.streaming.state import Progress, State

BATCH_MS = "batch_ms"
"""The start of a row's arrival batch, in epoch milliseconds."""

WATERMARK_MS = "watermark_ms"
"""The watermark when a row arrived: the maximum event time of earlier batches, minus the delay."""


def arrival_batches(
    state: State,
    rows: DataFrame,
    arrival: str,
    period: str,
    inputs: Sequence[Column] = (),
) -> DataFrame:
    """Return the rows of completed arrival batches, with ``BATCH_MS`` replacing ``arrival``.

    The latest batch is buffered in state until a later one starts or the input ends. A row delivered
    after its batch has completed is assigned to the open batch.

    Args:
        inputs: predicates that identify the rows of each input when there are several. A batch is
            then buffered until every input has started a later one.
    """
    batch_start = floor_to(unix_millis(arrival), duration_ms(period))
    input_batches = [when(predicate, batch_start) for predicate in inputs] or [
        batch_start
    ]
    latest_batch = _min_progress(
        state.advance(f"arrival_batch_{i}", rows, batch)
        for i, batch in enumerate(input_batches)
    )
    batched_df = rows.withColumn(
        BATCH_MS, greatest(batch_start, lit(latest_batch.before))
    ).drop(arrival)
    batched_df = state.with_held("open_batch", batched_df)
    state.hold("open_batch", batched_df.filter(col(BATCH_MS) >= latest_batch.now))
    return batched_df.filter(col(BATCH_MS) < latest_batch.now)


@dataclass(frozen=True)
class WatermarkTimeline:
    """The global watermark at each arrival batch.

    Attributes:
        batches: ``BATCH_MS``, ``WATERMARK_MS`` and the watermark after the batch.
        progress: the watermark before the first of these batches and after the last.
    """

    batches: DataFrame
    progress: Progress

    @classmethod
    def of(
        cls,
        state: State,
        batched_df: DataFrame,
        delay: str,
        inputs: Sequence[Column] = (),
    ) -> WatermarkTimeline:
        """Compute the watermark timeline for the output of :func:`arrival_batches`.

        Args:
            inputs: predicates that identify the rows of each input when there are several. The
                watermark is then the minimum across inputs.
        """
        delayed_ms = col(EVENT_MS) - duration_ms(delay)
        aggs = {
            f"_reach_{i}": F.max(when(predicate, delayed_ms))
            for i, predicate in enumerate(inputs or [lit(True)])
        }
        batch_max_df = broadcast_if_small(
            batched_df.groupBy(BATCH_MS).agg(*[aggs[name].alias(name) for name in aggs])
        )
        input_progress = {
            name: state.advance(name, batch_max_df, col(name)) for name in aggs
        }
        progress = _min_progress(input_progress.values())
        # One row per period regardless of data volume: about 500k rows for a year of one-minute periods.
        scanned_df = RangePartitioner([], BATCH_MS).scan(
            batch_max_df,
            _last=RunningAggregate(F.max, BATCH_MS, WindowFrame.WHOLE),
            **{
                f"_earlier{name}": RunningAggregate(F.max, name, WindowFrame.BEFORE)
                for name in aggs
            },
        )
        input_watermarks = {
            name: greatest(f"_earlier{name}", lit(input_progress[name].before))
            for name in aggs
        }
        watermark_before = array_min(array(*input_watermarks.values()))
        advanced_watermark = array_min(
            array(*[greatest(input_watermarks[name], name) for name in aggs])
        )
        is_final_batch = lit(state.input_ended) & (col(BATCH_MS) == col("_last"))
        watermark_after = when(is_final_batch, END_OF_TIME_MS).otherwise(
            advanced_watermark
        )
        batches = scanned_df.select(
            BATCH_MS,
            watermark_before.alias(WATERMARK_MS),
            watermark_after.alias("_watermark_after"),
        )
        return cls(batches, progress)

    def listed(self) -> list[tuple[int, int, int]]:
        """Collect sorted (batch, watermark before, watermark after) tuples. The time range bounds their number."""
        return sorted(zip(*self.batches.toArrow().to_pydict().values()))

    def stamp(self, batched_df: DataFrame) -> DataFrame:
        """Add the ``WATERMARK_MS`` column, which is ``START_OF_TIME_MS`` for the very first batch."""
        return batched_df.join(self.batches.select(BATCH_MS, WATERMARK_MS), BATCH_MS)

    def first_batch_past(
        self, timestamps_df: DataFrame, time_col: str, output_col: str
    ) -> DataFrame:
        """For each distinct timestamp, find the first batch that advances the watermark to or past it."""
        distinct_df = timestamps_df.select(time_col).distinct()
        watermarks_df = self.batches.select(
            col("_watermark_after").alias(time_col), BATCH_MS
        )
        first_batch = RunningAggregate(F.min, BATCH_MS, WindowFrame.ONWARD)
        combined_df = distinct_df.unionByName(watermarks_df, allowMissingColumns=True)
        # The timestamps are window ends, so as with batches, the time range bounds their number.
        scanned_df = RangePartitioner([], time_col).scan(
            combined_df, **{output_col: first_batch}
        )
        return broadcast_if_small(
            scanned_df.filter(col(BATCH_MS).isNull()).drop(BATCH_MS)
        )


def _min_progress(inputs: Iterable[Progress]) -> Progress:
    return Progress(*map(min, zip(*inputs)))
